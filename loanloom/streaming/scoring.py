"""Compute early-warning scores for snapshot rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loanloom.models import Model, supplied_model
from loanloom.plans.warning.alerts import alerts_in
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import open_tables, stream_table
from loanloom.streaming.runner import (
    UNTIL_IDLE,
    StreamOptions,
    run_stream,
    merge_periods,
)

PERIOD_ALERTS = TableSpec(
    "period_alerts",
    "period string, note_id string, probability double, alert_rows bigint",
    partition_by="period",
)


def warning_score_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Maintain alerts per note and period, accepting arbitrarily late snapshot rows.

    No watermark could safely evict streaming state here, so the output table is the only state.
    Each micro-batch rewrites only the periods in which it raised an alert.
    """
    tables, store, model = (
        open_tables(spark, source),
        Store(spark, out),
        model or supplied_model(),
    )
    alerts_table = store.table(PERIOD_ALERTS)

    def score_batch(snapshots: DataFrame, batch_id: int) -> None:
        merge_periods(
            alerts_table,
            alerts_in(snapshots, tables, model, settings),
            batch_id,
            _merge_alerts,
        )

    stream = stream_table(spark, source, "loan_months", options.files_per_batch)
    run_stream(stream, score_batch, store, PERIOD_ALERTS.name, options)
    return alerts_table.read()


def _merge_alerts(stored: DataFrame, raised: DataFrame) -> DataFrame:
    return (
        stored.unionByName(raised.drop("scored_on").withColumn("alert_rows", lit(1)))
        .groupBy("period", "note_id")
        .agg(
            F.max("probability").alias("probability"),
            F.sum("alert_rows").alias("alert_rows"),
        )
    )
