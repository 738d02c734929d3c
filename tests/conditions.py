"""Running small data under other conditions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import star


@contextmanager
def override_sql_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def simulate_large_tables(spark: SparkSession) -> Iterator[None]:
    """Plans as large tables get them: no broadcasts by size, many partitions, and salted keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_sql_conf(spark, settings), patch.multiple(
        star, _HOT_ROWS=10, _SAMPLED_SHARE=0.5
    ):
        yield


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as text:
        rows.explain()
    return text.getvalue()
