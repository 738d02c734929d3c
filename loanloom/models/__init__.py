"""Early-warning models: input features, persistence, scoring and training."""

from loanloom.models.base import Model
from loanloom.models.files import load_model, save_model, supplied_model
from loanloom.models.inputs import Input
from loanloom.models.linear import LinearModel
from loanloom.models.trees import TreeEnsemble

__all__ = [
    "Input",
    "LinearModel",
    "Model",
    "TreeEnsemble",
    "load_model",
    "save_model",
    "supplied_model",
]
