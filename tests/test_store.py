"""Test that writes to stored tables are atomic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, get, lit, raise_error, when

from loanloom.settings import DEFAULTS
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.schemas import create_empty_df, create_literal_df
from loanloom.sources.store import Store, TableSpec
from tests.comparing import get_file_mtimes, values

UNPARTITIONED_SPEC = TableSpec("plain", "key string, n int")
PARTITIONED_SPEC = TableSpec("by_key", UNPARTITIONED_SPEC.schema, partition_by="key")


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, UNPARTITIONED_SPEC.schema)


def test_missing_table_reads_as_empty_with_schema(store):
    table = store.table(UNPARTITIONED_SPEC)
    assert not table.exists and table.notes == {}
    assert (
        table.read().dtypes == [("key", "string"), ("n", "int")]
        and table.read().isEmpty()
    )


def test_table_can_be_overwritten_by_query_that_reads_it(store, rows):
    table = store.table(UNPARTITIONED_SPEC)
    assert table.replace(rows(("01", 1))) == 1
    original_df = table.read()
    table.replace(original_df.withColumn("n", col("n") + 1), mark="a")
    assert table.append(rows(("02", 5), ("02", 5))) == 2
    assert values(store.table(UNPARTITIONED_SPEC).read()) == [
        ("01", 2),
        ("02", 5),
        ("02", 5),
    ]
    assert values(original_df) == [("01", 1)] and table.notes == {"mark": "a"}


def test_failed_write_leaves_data_and_metadata_unchanged(
    store, rows, stop_before_commit
):
    table = store.table(UNPARTITIONED_SPEC)
    table.replace(rows(("a", 1)), mark="old")
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            rows(("b", 2)).withColumn("n", raise_error("bad row")), mark="new"
        )
    with stop_before_commit("plain"), pytest.raises(OSError):
        table.replace(rows(("b", 2)), mark="new")
    assert values(table.read()) == [("a", 1)] and table.notes == {"mark": "old"}


def test_partitions_are_overwritten_or_cleared_independently(spark, store, rows):
    edge_case_key = "nov/ñ 😀=" * 60
    table = store.table(PARTITIONED_SPEC)
    table.replace(rows(("01", 1), ("02", 2), (edge_case_key, 3), ("", 4)))
    table.replace_partitions(rows((edge_case_key, 30)), ["02"])
    assert values(table.read()) == [("", 4), ("01", 1), (edge_case_key, 30)]
    assert values(table.read([edge_case_key, "02", "never"]), "n") == [30]
    assert (
        table.replace(
            create_empty_df(spark, UNPARTITIONED_SPEC.schema), unless_empty=True
        )
        == 0
    )
    assert table.read().count() == 3


def test_date_partitions_use_iso_format(spark, store):
    table = store.table(TableSpec("dated", "day date", partition_by="day"))
    table.append(
        create_literal_df(spark, [("2026-11-16",), ("2026-11-17",)], "day date")
    )
    assert table.partitions == ["2026-11-16", "2026-11-17"]
    assert values(table.read([date(2026, 11, 17)]), "day") == [date(2026, 11, 17)]


def test_all_readers_see_latest_commit(store):
    writer = store.table(UNPARTITIONED_SPEC)
    reader = store.table(UNPARTITIONED_SPEC)
    for version in range(1, 19):
        writer.record(number=version)
        assert store.table(UNPARTITIONED_SPEC).notes == {"number": version}
        assert version % 5 or reader.notes == {"number": version}


def test_cleanup_removes_only_superseded_directories_from_current_run(store, rows):
    previous_run = store.table(UNPARTITIONED_SPEC)
    current_run = store.table(UNPARTITIONED_SPEC)
    previous_run.replace(rows(("a", 1)))
    previous_paths = previous_run.paths()
    current_run.replace(rows(("a", 2)))
    current_run.replace(rows(("a", 3)))
    current_run.discard_superseded()
    assert current_run.superseded() == previous_paths and values(
        current_run.read(), "n"
    ) == [3]


@pytest.mark.usefixtures("many_partitions")
def test_branch_sheets_preserve_row_order_and_round_trip_text(spark, store):
    # Synthetic strings covering CSV quoting, escaping and encoding edge cases.
    texts = ["", None, ' Peña, "Tito" ', "a\r\nb", "c\rd", "\\", '""', "007", "😀"]
    input_df = spark.range(300).select(
        when(col("id") < 290, "01").otherwise("98").alias("branch"),
        "id",
        get(lit(texts), (col("id") % len(texts)).cast("int")).alias("text"),
    )
    spec = TableSpec("sheets", "branch string, line bigint, id bigint, text string")
    sheets = BranchSheets(store, spec, DEFAULTS)
    sheets.publish(input_df.withColumn("branch", lit("02")), ["id"])
    assert sheets.publish(input_df, [desc("id")]) == 290

    assert values(sheets.read()) == [
        ("01", 290 - n, n, texts[n % 9]) for n in range(289, -1, -1)
    ]
    partition_dirs = [Path(path) for path in sheets.paths()]
    assert [path.name for path in partition_dirs] == [
        f"branch={code}" for code in DEFAULTS.branches
    ]
    csv_files = sorted(
        path for path in get_file_mtimes(store.path) if path.suffix == ".csv"
    )
    assert len(csv_files) > 1 and {path.parent for path in csv_files} == {
        partition_dirs[0]
    }
    records = [
        row
        for path in csv_files
        for row in csv.DictReader(path.open(newline="", encoding="utf-8"))
    ]
    assert [int(record["line"]) for record in records] == list(range(1, 291))
    assert "branch" not in records[0]


def test_compaction_rewrites_only_fragmented_partitions(spark, out):
    table = Store(spark, out).table(TableSpec("log", "kind string, id bigint", "kind"))
    for kind in "aaab":
        table.append(spark.range(1).selectExpr("id", f"'{kind}' AS kind"))
    unfragmented_paths = table.paths(["b"])
    table.compact(most_folders=2)
    assert len(table.paths(["a"])) == 1 and table.paths(["b"]) == unfragmented_paths
    assert values(table.read(), "kind") == list("aaab")
