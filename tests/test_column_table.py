"""Test feature encoding with a model's input columns stored in a lookup table."""

from dataclasses import astuple

from loanloom.models.column_table import (
    to_dense_array,
    fit_column_table,
    with_sparse_inputs,
)
from loanloom.models.inputs import encode, fit_inputs
from tests.comparing import values
from tests.conditions import simulate_large_tables

CATEGORIES = ["trade", "single", "unknown"]


def make_skewed_df(spark, num_trades: int):
    """Build a DataFrame where a third of the rows share one trade and a third have a null trade."""
    return spark.range(3 * num_trades).selectExpr(
        "id",
        "nullif(id % 5, 0) AS size",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('é', id) END AS trade",
        "'x' AS single",
        "string(null) AS unknown",
    )


def test_column_table_encoding_matches_input_list_encoding(spark):
    training_df = make_skewed_df(spark, 20)
    scoring_df = make_skewed_df(spark, 30)
    inputs = fit_inputs(training_df, ["size"], CATEGORIES)
    with simulate_large_tables(spark):
        columns_df = fit_column_table(training_df, ["size"], CATEGORIES)
        assert values(columns_df) == [
            (n, *astuple(feature)) for n, feature in enumerate(inputs)
        ]
        encoded_df, num_features = with_sparse_inputs(scoring_df, columns_df)
        dense_rows = values(
            encoded_df.select("id", to_dense_array(encoded_df.inputs, num_features))
        )
    assert dense_rows == values(
        scoring_df.select("id", encode(scoring_df, inputs).as_array())
    )


def test_query_plan_size_does_not_grow_with_cardinality(spark, tmp_path, capsys):
    def get_plan_size(num_trades: int) -> int:
        df = make_skewed_df(spark, num_trades)
        path = str(tmp_path / f"{num_trades:06d}")
        fit_column_table(df, ["size"], CATEGORIES).write.parquet(path)
        encoded_df, num_features = with_sparse_inputs(df, spark.read.parquet(path))
        assert (
            num_features == num_trades + 4
            and encoded_df.filter("size(inputs) > 3").isEmpty()
        )
        encoded_df.explain("formatted")
        return len(capsys.readouterr().out)

    assert get_plan_size(50_000) < 1.1 * get_plan_size(5)
