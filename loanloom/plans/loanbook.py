"""Shared views of the loan book used by downstream jobs.

Every table except ``products`` grows with the business, so no broadcast hints are used: Spark
broadcasts a join side automatically when it is small enough. Otherwise the rows are shuffled, with
duplicates reduced beforehand or hot keys salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lead, lit, struct, trim, when

from loanloom.functions.branches import (
    OTHER_BRANCH,
    branch_label,
    is_known_branch,
    resolve_branch_code,
)
from loanloom.functions.dates import period_to_month_index, to_period
from loanloom.functions.members import PHONE_COLUMNS, borrower_name
from loanloom.functions.money import sum_money, total
from loanloom.functions.reuse import cache_column_builder
from loanloom.functions.text import equals_ignore_case, contains_ignore_case
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.operators.sizing import repartition_by_keys, estimate_partitions
from loanloom.operators.star import JoinSide, is_hot_key, join_dimension, star_join
from loanloom.settings import Settings
from loanloom.sources.tables import Tables

# Note numbers are reused, so all three columns are needed to uniquely identify a loan.
LOAN_KEY = ["note_id", "account_id", "granted_at"]

LOAN_TERMS = [
    "amount",
    "instalment",
    "term",
    "rate",
    "frequency",
    "kind",
    "n_rescheduled",
    "refinanced",
]

_DEDUP_ORDER = (
    "balance",
    "dpd",
    "overdue",
    "officer_id",
    "account_id",
    "product_code",
    "granted_at",
)


def build_officer_roster(officers: DataFrame, settings: Settings) -> DataFrame:
    """Return each officer's resolved branch and the three role flags that reports filter on."""
    renamed_df = officers.withColumnRenamed("name", "officer")
    derived_columns = _officer_columns(settings)
    return renamed_df.withColumns(derived_columns).select(
        "officer_id", "user_id", "officer", *derived_columns
    )


@cache_column_builder
def _officer_columns(settings: Settings) -> dict[str, Column]:
    user_id = col("user_id")
    branch = resolve_branch_code(col("raw_branch"), user_id, settings)
    is_active = col("flag") == "A"
    is_eligible = (
        is_active & user_id.isNotNull() & ~user_id.isin(*settings.excluded_users)
    )
    has_analyst_title = contains_ignore_case(col("title"), settings.analyst_title)
    roles = {
        "active": is_active,
        "credit_officer": is_eligible
        & equals_ignore_case(trim("group_name"), settings.credit_group),
        "analyst": is_eligible
        & has_analyst_title
        & ~user_id.isin(*settings.excluded_analysts),
    }
    role_flags = {
        role: coalesce(condition, lit(False)) for role, condition in roles.items()
    }
    return {"branch_id": branch, "branch": branch_label(branch, settings), **role_flags}


def with_officer(rows: DataFrame, officers: DataFrame, how: str = "inner") -> DataFrame:
    """Join officers to deduplicated or pre-aggregated rows, salting hot officer keys by note."""
    return join_dimension(rows, JoinSide(officers, "officer_id", how))


def with_branch(
    rows: DataFrame, officers: DataFrame, settings: Settings, *, raw: bool = False
) -> DataFrame:
    """Add the officer's branch label, defaulting to ``OTHER_BRANCH`` for rows with no officer.

    ``rows`` holds per-officer aggregates, or unaggregated source rows if ``raw`` is set.
    """
    branch_lookup = JoinSide(
        build_officer_roster(officers, settings).select("officer_id", "branch"),
        "officer_id",
        "left",
    )
    joined_df = star_join(rows, branch_lookup) if raw else rows.join(*branch_lookup)
    return joined_df.fillna({"branch": OTHER_BRANCH})


def with_product(rows: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the ``product`` name, null for an unknown code."""
    return rows.join(
        products_df.withColumnRenamed("name", "product"), "product_code", "left"
    )


def get_member_profiles(members_df: DataFrame) -> DataFrame:
    """Return each account's borrower name (``member``), raw phones, join date and occupation."""
    name = borrower_name().alias("member")
    return members_df.select("account_id", name, *PHONE_COLUMNS, "joined", "activity")


def get_loan_terms(tables: Tables) -> DataFrame:
    """Return each loan's key and contractual terms, excluding the current balance."""
    return tables["loans"].select(*LOAN_KEY, *LOAN_TERMS)


def has_balance() -> Column:
    """Check whether the outstanding balance is positive; null if the balance is null."""
    return col("balance") > 0


def deduplicate_snapshots(snapshots_df: DataFrame, per: str = "period") -> DataFrame:
    """Keep one row per note and snapshot, preferring the highest balance, then days past due."""
    order_by = [name for name in _DEDUP_ORDER if name in snapshots_df.columns]
    keys = ["note_id", per]
    num_partitions = estimate_partitions(snapshots_df)
    # Spark only deduplicates map-side before shuffles it plans itself, so deduplicate hot keys first.
    if num_partitions and (is_hot := is_hot_key(snapshots_df, "note_id")) is not None:
        snapshots_df = snapshots_df.filter(~is_hot).union(
            keep_latest_per_key(snapshots_df.filter(is_hot), keys, order_by)
        )
    return keep_latest_per_key(
        repartition_by_keys(snapshots_df, num_partitions, "note_id"), keys, order_by
    )


def deduplicate_open_snapshots(
    snapshots_df: DataFrame, per: str = "period"
) -> DataFrame:
    """Deduplicate rows with a balance. Filtering first is safe: balance is the leading sort key."""
    return deduplicate_snapshots(snapshots_df.filter(has_balance()), per)


def adjacent_month_row(columns: Sequence[str], month_offset: int) -> Column:
    """Return a struct of the note's row in the next (1) or previous (-1) calendar month.

    The result is null if the note has no row in exactly that month. Requires deduplicated
    snapshots, which have one row per note and month, so window partitions stay small.
    """
    note_window = Window.partitionBy("note_id").orderBy("period")
    month_index = period_to_month_index(col("period"))
    is_adjacent = (
        lead(month_index, month_offset).over(note_window) == month_index + month_offset
    )
    return when(is_adjacent, lead(struct(*columns), month_offset).over(note_window))


def in_grant_month() -> Column:
    """Check whether a row is from its loan's grant month, which shows the originating officer."""
    return col("period") == to_period("granted_at")


def get_grant_month_rows(snapshots_df: DataFrame) -> DataFrame:
    """Return each loan's grant-month officers, counting duplicates as ``copies`` before joins."""
    grant_month_df = snapshots_df.filter(in_grant_month())
    return grant_month_df.groupBy(*LOAN_KEY, "period", "officer_id").agg(
        count("*").alias("copies")
    )


def get_board_officers(officers: DataFrame, settings: Settings) -> DataFrame:
    """Return the credit officers of known branches, with their ``branch``."""
    is_board_officer = col("credit_officer") & is_known_branch(
        col("branch_id"), settings
    )
    return (
        build_officer_roster(officers, settings)
        .filter(is_board_officer)
        .select("officer_id", "branch")
    )


def get_board_placements(
    snapshots_df: DataFrame, officers: DataFrame, settings: Settings
) -> DataFrame:
    """Return the grant-month rows of the board's officers, with their ``branch``."""
    board_officers_df = get_board_officers(officers, settings)
    return with_officer(get_grant_month_rows(snapshots_df), board_officers_df).drop(
        "officer_id"
    )


def has_board_product(settings: Settings) -> Column:
    """Check whether a loan's product code is non-null and not excluded from the board."""
    product = col("product_code")
    return product.isNotNull() & ~product.isin(*settings.off_board_products)


def get_board_loans(tables: Tables, settings: Settings) -> DataFrame:
    """Return the disbursements attributed to a ``branch``; total them with ``board_aggregates``."""
    placements_df = get_board_placements(
        tables["loan_months"], tables["officers"], settings
    )
    loans_df = tables["loans"].filter(has_board_product(settings))
    return loans_df.select(*LOAN_KEY, "posted_at", "amount").join(
        placements_df, LOAN_KEY
    )


def board_aggregates() -> dict[str, Column]:
    """Return the board's count and amount aggregates, counting a loan once per grant-month row."""
    weighted_amount = col("amount") * col("copies")
    return {"loan_count": total("copies"), "loan_amount": sum_money(weighted_amount)}


def get_active_loan_rows(
    snapshots_df: DataFrame, tables: Tables, settings: Settings, *extra_joins: JoinSide
) -> DataFrame:
    """Return analyst-managed snapshot rows with a balance, joined to members and loan terms.

    To match the core system's reports, loans are joined on note number alone, so reused numbers and
    duplicate snapshot rows both fan out the result. ``granted_at`` comes from the loans table.
    """
    loans_df = (
        tables["loans"]
        .filter(has_balance())
        .select("note_id", "granted_at", *LOAN_TERMS)
    )
    # Join loans first so that a filter on the score reduces the row count before the other joins.
    return star_join(
        snapshots_df.filter(has_balance()).drop("granted_at"),
        JoinSide(loans_df, "note_id"),
        JoinSide(
            build_officer_roster(tables["officers"], settings).filter("analyst"),
            "officer_id",
        ),
        JoinSide(get_member_profiles(tables["members"]), "account_id"),
        *extra_joins,
    )


def get_current_snapshot(tables: Tables, settings: Settings) -> DataFrame:
    """Return the snapshot rows for the current period."""
    return tables["loan_months"].filter(col("period") == settings.period)
