"""Test that shuffle partition counts scale with row counts without changing results."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from loanloom import jobs
from loanloom.operators import ordering, sizing
from loanloom.plans.loanbook import deduplicate_snapshots
from tests.comparing import values
from tests.conditions import simulate_large_tables, get_query_plan
from tests.test_worked_examples import OVERDUE_FIELDS


def patch_rows_per_task(count: int):
    return patch.object(sizing, "_ROWS_PER_TASK", count)


def get_shuffle_partition_counts(plan: str) -> set[int]:
    """Return the distinct partition counts of the shuffles in a query plan."""
    return set(
        map(int, re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), [A-Z]", plan))
    )


@pytest.fixture
def sixty_loans(bank):
    loans = (dict(note_id=f"n{n}", balance=n + 1) for n in range(60))
    return bank.staffed().lend(*loans)


def test_deduplication_scales_partitions_and_prunes_hot_keys_before_shuffle(spark):
    snapshots_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "CASE WHEN id % 2 = 0 THEN string(id) WHEN id % 4 = 1 THEN 'hot' END AS note_id",
        "'202611' AS period",
        "id AS balance",
    )
    expected = values(deduplicate_snapshots(snapshots_df))
    with simulate_large_tables(spark), patch_rows_per_task(200):
        deduplicated_df = deduplicate_snapshots(snapshots_df)
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", get_query_plan(deduplicated_df)
        )
        assert (
            max(values(deduplicated_df.groupBy(spark_partition_id()).count(), "count"))
            < 200
        )
        assert values(deduplicated_df) == expected


def test_borrower_concentration_shuffles_scale_with_loan_count(spark, bank):
    bank.add(
        "loan_months",
        *(
            dict(note_id=f"n{n}", account_id=str(n % 41), balance=n % 7 + 1)
            for n in range(60)
        ),
    )
    expected = values(jobs.borrower_concentration(spark, bank))
    materialize_patch = patch.object(
        ordering, "materialize", wraps=ordering.materialize
    )
    with simulate_large_tables(spark), patch_rows_per_task(
        3
    ), materialize_patch as materialize_spy:
        report_df = jobs.borrower_concentration(spark, bank)
        assert get_shuffle_partition_counts(
            get_query_plan(*materialize_spy.call_args.args)
        ) == {20}
        assert re.search(
            r"hashpartitioning\(_slice#\d+, 20\)", get_query_plan(report_df)
        )
        assert values(report_df) == expected


@pytest.mark.parametrize("notes", [30, 60])
def test_coverage_join_partitions_scale_linearly_with_history(spark, bank, notes):
    note_ids = [f"n{n}" for n in range(notes)]
    bank.staffed().lend(
        *(dict(note_id=note_id, **OVERDUE_FIELDS) for note_id in note_ids)
    )
    history_rows = (
        dict(note_id=note_id, period="202609", overdue=3, dpd=4) for note_id in note_ids
    )
    with simulate_large_tables(spark), patch_rows_per_task(3):
        report_df = jobs.warning_coverage(spark, bank.add("loan_months", *history_rows))
        assert re.search(
            rf"hashpartitioning\(account_id.*, {notes // 3}\)",
            get_query_plan(report_df),
        )
        assert values(report_df) == [
            ("01", notes, 500 * notes, notes, 500 * notes, 1, 48)
        ]


def test_coverage_does_not_broadcast_salted_officers(spark, bank, configure):
    bank.add("members", {}).add(
        "officers", *(dict(officer_id=f"o{n}") for n in range(100))
    )
    loans = [
        dict(note_id=f"n{n}", officer_id=f"o{n % 100}", **OVERDUE_FIELDS)
        for n in range(2000)
    ]
    history_rows = (
        loan | dict(period="202609", overdue=3, dpd=4) for loan in loans[:500]
    )
    bank.lend(*loans).add("loan_months", *history_rows)
    # The officers table exceeds the broadcast threshold, but not once pruned to the two columns used.
    officers_bytes = sum(
        file.stat().st_size for file in (bank.folder / "officers.parquet").iterdir()
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": str(officers_bytes // 2)})

    report_df = jobs.warning_coverage(spark, bank)
    assert report_df.collect() == [("01", 2000, 1_000_000, 500, 250_000, 0.25, 48)]
    join_strategies = re.findall(
        r"(\w+Join) \[officer_id#\d+, _salt_officer_id", get_query_plan(report_df)
    )
    assert set(join_strategies) == {"SortMergeJoin"}
