"""Model persistence: ``columns.json`` stores the input columns and ``model.json`` the parameters.

Both are plain JSON, so loading a model never executes code. ``model.json`` may also be a model
saved by XGBoost.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from importlib import resources

from pyspark.sql import SparkSession

from loanloom.models.base import Model
from loanloom.models.inputs import Input
from loanloom.models.linear import LinearModel
from loanloom.models.trees import TreeEnsemble
from loanloom.models.xgboost_json import from_xgboost
from loanloom.sources.files import Folder

_COLUMNS_FILE = "columns.json"
_MODEL_FILE = "model.json"
_MODEL_CLASSES = {"linear": LinearModel, "trees": TreeEnsemble}


def save_inputs(spark: SparkSession, inputs: Sequence[Input], model_dir: str) -> None:
    """Save the input columns to a directory that does not already contain ``columns.json``."""
    columns_json = json.dumps([asdict(model_input) for model_input in inputs], indent=1)
    Folder(spark, model_dir).create_text(_COLUMNS_FILE, columns_json)


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model and its input columns to a directory that does not already contain a model."""
    kind = next(
        name
        for name, model_class in _MODEL_CLASSES.items()
        if isinstance(model, model_class)
    )
    parameters = {
        name: value for name, value in asdict(model).items() if name != "inputs"
    }
    save_inputs(spark, model.inputs, model_dir)
    Folder(spark, model_dir).create_text(
        _MODEL_FILE, json.dumps({"kind": kind, **parameters})
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model and its input columns from a directory."""
    return _read_model(Folder(spark, model_dir).read_text)


def supplied_model(name: str = "scorecard") -> Model:
    """Load a bundled model: 'scorecard' (the default for jobs) or 'boosted_trees'."""
    model_dir = resources.files(__package__) / "supplied" / name
    return _read_model(
        lambda filename: (model_dir / filename).read_text(encoding="utf-8")
    )


def _read_inputs(read_text: Callable[[str], str]) -> tuple[Input, ...]:
    return tuple(Input(**entry) for entry in json.loads(read_text(_COLUMNS_FILE)))


def _read_model(read_text: Callable[[str], str]) -> Model:
    parameters = json.loads(read_text(_MODEL_FILE))
    if "learner" in parameters:
        return from_xgboost(parameters["learner"], _read_inputs(read_text))
    return _MODEL_CLASSES[parameters.pop("kind")](_read_inputs(read_text), **parameters)
