"""Bucketing of the two large tables up front, for days when many reports read them."""

import uuid

from loanloom.operators.sizing import BUCKETED
from loanloom.sources.store import Store
from loanloom.sources.tables import Tables

_PARTITION_COLUMNS = {"loan_months": ["period"], "loans": []}


def bucket_by_note(tables: Tables, store: Store, num_buckets: int) -> Tables:
    """Return ``tables`` with copies of loans and snapshots bucketed by the trimmed ``note_id``.

    On these copies, deduplicating snapshots, windowing over a note's months and joining to loans
    by note need no shuffle. All rows for a note land in the same bucket, so do not use this when
    a table is heavily skewed on ``note_id``.
    """
    bucketed_dfs = {}
    for name, partition_cols in _PARTITION_COLUMNS.items():
        table_name = f"{name}_by_note_{uuid.uuid4().hex}"
        writer = (
            tables[name]
            .repartition(num_buckets, "note_id")
            .write.bucketBy(num_buckets, "note_id")
        )
        table_path = store.new_folder(f"{name}_by_note")
        writer.saveAsTable(
            table_name, "parquet", partitionBy=partition_cols, path=table_path
        )
        bucketed_dfs[name] = store.spark.table(table_name).withMetadata(
            "note_id", {BUCKETED: True}
        )
    return Tables(tables.__getitem__, clean=bucketed_dfs)
