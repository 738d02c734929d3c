import json
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import lit

from loanloom.models import (
    Input,
    LinearModel,
    TreeEnsemble,
    load_model,
    save_model,
    supplied_model,
)
from loanloom.models.files import save_inputs
from loanloom.models.fitting import TrainingSet
from loanloom.models.inputs import count_indicators, encode, fit_inputs
from loanloom.sources.schemas import create_literal_df
from tests.comparing import values


def test_encoding_does_not_depend_on_the_scoring_batch(spark):
    training_df = create_literal_df(
        spark, [("A",), ("B",), ("C",), (None,)], "code string"
    )
    inputs = fit_inputs(training_df, ["size", "absent"], ["code"])
    batch_df = create_literal_df(
        spark, [(1, "B"), (2, "unseen"), (None, None)], "size int, code string"
    )
    assert values(batch_df.select(*encode(batch_df, inputs))) == [
        (None, 0, 0, 0, 1),
        (1, 0, 1, 0, 0),
        (2, 0, 0, 0, 0),
    ]


def test_high_cardinality_feature_supports_encoding_training_and_scoring(spark):
    examples_df = spark.range(0, 25_000, numPartitions=2).selectExpr(
        "id", "format_string('v%05d', id) AS code", "int(id % 3 = 0) AS label"
    )
    training_set = TrainingSet(examples_df, [], ["code"])
    sample_df = examples_df.filter("id IN (0, 1, 24999)")
    vectors = values(
        sample_df.select("id", encode(sample_df, training_set.inputs).as_array())
    )
    assert [
        (len(vector), np.flatnonzero(vector).tolist()) for _, vector in vectors
    ] == [
        (25_000, []),
        (25_000, [0]),
        (25_000, [24_998]),
    ]
    assert len(training_set.vectors.take(2)[1].features.indices) == 1
    scored_df = training_set.fit_linear().score(examples_df.filter("id > 0"))
    assert scored_df.filter("int(probability > 50) != label").isEmpty()


def test_exceeding_cardinality_limit_raises_instead_of_truncating(spark):
    df = spark.range(9).selectExpr("string(id) AS code", "'x' AS kind")
    assert len(count_indicators(df, ["code", "kind"], most_values=10)) == 10
    with pytest.raises(ValueError, match="'code': 9, 'kind': 1"):
        count_indicators(df, ["code", "kind"], most_values=9)


@pytest.mark.parametrize("name", ["scorecard", "boosted_trees"])
def test_saved_models_round_trip_and_are_never_overwritten(spark, out, name):
    save_model(spark, supplied_model(name), out)
    assert load_model(spark, out) == supplied_model(name)
    with pytest.raises(FileExistsError):
        save_model(spark, supplied_model(name), out)


def test_rejects_malformed_models():
    with pytest.raises(ValueError):
        LinearModel([Input("a")], 0.0, [1.0, 2.0], [0.0, 0.0])
    with pytest.raises(ValueError):
        TreeEnsemble(
            [Input("a")],
            [[dict(input=0, below=1, yes=0, no=1, missing=1), dict(leaf=1)]],
        )


def test_xgboost_model_evaluates_splits_in_single_precision(spark, tmp_path):
    # Handwritten in XGBoost's documented format: one split on "rate"; missing values go left.
    tree = dict(
        left_children=[1, -1, -1],
        right_children=[2, -1, -1],
        split_indices=[0, 0, 0],
        split_conditions=[45.1, 0.0, math.log(4)],
        default_left=[1, 0, 0],
        split_type=[0, 0, 0],
    )
    learner = {
        "objective": {"name": "binary:logistic"},
        "learner_model_param": {"base_score": "[2E-1]", "num_feature": "1"},
        "gradient_booster": {"name": "gbtree", "model": {"trees": [tree]}},
    }
    (tmp_path / "model.json").write_text(json.dumps({"learner": learner}))
    save_inputs(spark, [Input("rate")], tmp_path)
    rates_df = create_literal_df(
        spark, [(None,), (45.09,), (45.099999,), (45.1,)], "rate double"
    )
    assert values(load_model(spark, tmp_path).score(rates_df), "probability") == [
        20,
        20,
        50,
        50,
    ]


def generate_random_tree(rng: random.Random, num_splits: int) -> list[dict]:
    nodes = [{"leaf": 0.0}]
    for _ in range(num_splits):
        leaf_index = rng.choice(
            [i for i, node in enumerate(nodes) if "leaf" in node][-2:]
        )
        yes, no = len(nodes), len(nodes) + 1
        missing = rng.choice([yes, no])
        nodes[leaf_index] = dict(
            input=rng.randrange(3),
            below=rng.randrange(6),
            yes=yes,
            no=no,
            missing=missing,
        )
        nodes += [{"leaf": rng.uniform(-1, 1)} for _ in range(2)]
    return nodes


@pytest.mark.parametrize(
    "splits", [[], [0, 3, 9], [90], [0, 1500, *[20] * 40]], ids=len
)
def test_ensembles_of_any_size_and_depth_match_reference_traversal(spark, splits):
    rng = random.Random(2)
    model = TreeEnsemble(
        [Input(name) for name in "abc"],
        [generate_random_tree(rng, n) for n in splits],
        0.1,
    )
    rows = [tuple(rng.choice([None, *range(6)]) for _ in "abc") for _ in range(40)]

    def traverse(tree: list[dict], row: tuple) -> float:
        node = tree[0]
        while "leaf" not in node:
            value = row[node["input"]]
            node = tree[
                node[
                    (
                        "missing"
                        if value is None
                        else "yes" if value < node["below"] else "no"
                    )
                ]
            ]
        return node["leaf"]

    for *row, probability in model.score(
        create_literal_df(spark, rows, "a int, b int, c int")
    ).collect():
        margin = 0.1 + sum(traverse(tree, row) for tree in model.trees)
        assert probability == pytest.approx(100 / (1 + math.exp(-margin)), abs=0.00501)


def test_converted_trees_match_mllib_scores(spark):
    examples_df = spark.range(0, 400, numPartitions=1).selectExpr(
        "if(id % 9 = 0, NULL, id % 13) AS size",
        "string(id % 3) AS code",
        "int(id % 13 > 8 OR id % 3 = 1 AND id % 5 > 0) AS label",
    )
    training_set = TrainingSet(examples_df, ["size"], ["code"])
    actual = values(
        training_set.fit_trees(count=3, depth=3, step=0.3).score(examples_df),
        "probability",
    )
    mllib_model = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.3, seed=0).fit(
        training_set.vectors
    )
    expected_df = mllib_model.transform(training_set.vectors).select(
        vector_to_array("probability")[1].alias("p")
    )
    assert np.allclose(actual, np.array(values(expected_df, "p")) * 100, atol=0.00501)


def test_single_class_training_set_yields_constant_model(spark):
    examples_df = spark.range(99).select(
        "id", lit("A").alias("code"), lit(0).alias("label")
    )
    training_set = TrainingSet(examples_df, ["id"], ["code"])
    for model in (training_set.fit_linear(), training_set.fit_trees()):
        assert set(values(model.score(examples_df), "probability")) == {0.5}


def test_trees_on_large_training_set_match_mllib_without_per_row_vectors(spark):
    examples_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "if(id % 9 = 0, NULL, hash(id) % 1000) AS size",
        "if(id % 4 = 0, id, 0) AS debt",
        "if(id % 11 = 0, NULL, string(if(id % 2 = 0, id % 3, id % 601))) AS code",
        "int(hash(id) % 1000 + hash(id, 1) % 700 > 400 OR id % 6 = 4 AND id % 5 > 0) AS label",
    )
    training_set = TrainingSet(examples_df, ["size", "debt"], ["code"])
    vectors_df, training_set.vectors = training_set.vectors, None
    actual = values(
        training_set.fit_trees(count=2, depth=3).score(examples_df), "probability"
    )
    mllib_model = GBTClassifier(maxIter=2, maxDepth=3, stepSize=0.5, seed=0).fit(
        vectors_df
    )
    expected_df = mllib_model.transform(vectors_df).select(
        vector_to_array("probability")[1].alias("p")
    )
    assert np.allclose(actual, np.array(values(expected_df, "p")) * 100, atol=0.00501)
