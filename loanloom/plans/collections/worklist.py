"""Build and export worklists of overdue loans for collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, trim

from loanloom.functions.branches import with_branch_name
from loanloom.functions.loans import in_potential_arrears, is_late, overdue_amount
from loanloom.functions.members import PHONE_COLUMNS, phone_list, format_phone_list
from loanloom.functions.text import null_to_empty
from loanloom.operators.keyed import top_n_per_key
from loanloom.operators.ordering import with_rank
from loanloom.operators.star import JoinSide
from loanloom.plans.collections.polls import find_first_worklist, get_poll_times
from loanloom.plans.loanbook import (
    LOAN_KEY,
    get_current_snapshot,
    get_active_loan_rows,
    get_member_profiles,
    deduplicate_open_snapshots,
    with_product,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, Tables, open_tables

ARREARS_WORKLIST = TableSpec(
    "arrears_worklist",
    "position bigint, branch string, branch_name string",
    open_ended=True,
)
BRANCH_WORKLISTS = TableSpec(
    "branch_worklists",
    """branch string, line bigint, note_id string, account_id string, member string,
    balance decimal(18,2), dpd int""",
)

_DISPLAY_COLUMNS = (
    "branch",
    "note_id",
    "account_id",
    "member",
    "product",
    "officer",
    "balance",
    "overdue",
    "dpd",
    "instalment",
)


def worklist_rows(
    tables: Tables, settings: Settings, *extra_joins: JoinSide
) -> DataFrame:
    """Return credit officers' active loans currently in potential arrears, with contact details."""
    overdue_df = get_current_snapshot(tables, settings).filter(
        in_potential_arrears(lit(settings.as_of))
    )
    active_df = get_active_loan_rows(overdue_df, tables, settings, *extra_joins).filter(
        "credit_officer"
    )
    return with_product(active_df, tables["products"]).select(
        *_DISPLAY_COLUMNS,
        "officer_id",
        *(null_to_empty(trim(name)).alias(name) for name in PHONE_COLUMNS),
        *(
            name
            for side in extra_joins
            for name in side.rows.columns
            if name != side.key
        ),
    )


def arrears_worklist(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return loans overdue since before this month; ``position`` ranks by descending balance."""
    return _rank_by_priority(worklist_rows(open_tables(spark, source), settings))


def store_arrears_worklist(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the stored worklist with today's, including branch names, and return it."""
    worklist_df = worklist_rows(open_tables(spark, source), settings)
    return store_worklist(worklist_df, Store(spark, out), settings)


def store_worklist(
    worklist_df: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Overwrite the stored worklist with rows from ``worklist_rows`` and return it."""
    table = store.table(ARREARS_WORKLIST)
    table.replace(
        with_branch_name(_rank_by_priority(worklist_df), settings),
        as_of=settings.as_of.isoformat(),
    )
    return table.read()


def _rank_by_priority(df: DataFrame) -> DataFrame:
    display_df = df.select(*_DISPLAY_COLUMNS, *PHONE_COLUMNS)
    priority = struct(-col("balance"), "note_id")
    return with_rank(display_df, priority, "position").select(
        "position", *display_df.columns
    )


def top_debtors_per_officer(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    count: int = 10,
) -> DataFrame:
    """Return each officer's top late notes by balance, with overdue amounts and phone numbers."""
    tables = open_tables(spark, source)
    late_df = deduplicate_open_snapshots(get_current_snapshot(tables, settings)).filter(
        is_late()
    )
    order_by = [desc("balance"), "note_id"]
    return (
        top_n_per_key(
            late_df.dropna(subset="officer_id"),
            ["officer_id"],
            order_by,
            count,
            "position",
        )
        .join(tables["loans"].select(*LOAN_KEY, "instalment"), LOAN_KEY, "left")
        .join(get_member_profiles(tables["members"]), "account_id", "left")
        .select(
            "officer_id",
            "position",
            "note_id",
            "account_id",
            "member",
            "balance",
            "dpd",
            overdue_amount().alias("overdue_amount"),
            format_phone_list(phone_list()).alias("phones"),
        )
    )


def export_worklist(
    worklist_df: DataFrame, members_df: DataFrame, store: Store, settings: Settings
) -> int:
    """Overwrite each branch's worklist with its notes from one poll, largest balance first."""
    export_df = worklist_df.join(
        get_member_profiles(members_df), "account_id", "left"
    ).select(
        "branch",
        "note_id",
        "account_id",
        null_to_empty("member").alias("member"),
        "balance",
        "dpd",
    )
    sheets = BranchSheets(store, BRANCH_WORKLISTS, settings)
    return sheets.publish(export_df, [desc("balance"), "note_id"])


def branch_worklist_export(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite each branch's exported worklist with the latest poll's and read the files back."""
    tables = open_tables(spark, source)
    store = Store(spark, out)
    if worklist := find_first_worklist(
        tables, reversed(get_poll_times(tables)), settings
    ):
        export_worklist(worklist.notes, tables["members"], store, settings)
    return BranchSheets(store, BRANCH_WORKLISTS, settings).read()
