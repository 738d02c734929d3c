"""Branch name lookup from the monthly goals sheet, the only source that contains the names."""

from dataclasses import replace

from pyspark.sql.functions import col, max_by, struct

from loanloom.functions.branches import branch_name, is_known_branch
from loanloom.functions.cells import trimmed_cell
from loanloom.plans.sheets.books import MONTHLY_GOALS
from loanloom.settings import Settings
from loanloom.sources.store import Table
from loanloom.sources.tables import Tables


def resolve_branch_names(tables: Tables, settings: Settings) -> Settings:
    """Return the settings with missing branch names filled from the latest goals sheet entries."""
    goals_df = MONTHLY_GOALS.data_rows(tables["sheet_rows"])
    named_df = goals_df.filter(
        is_known_branch(trimmed_cell(1), settings) & (trimmed_cell(2) != "")
    )
    latest_name = max_by(trimmed_cell(2), struct("read_at", "tab", "row_no"))
    names_by_code = dict(named_df.groupBy(trimmed_cell(1)).agg(latest_name).collect())
    return replace(settings, branch_names=names_by_code | dict(settings.branch_names))


def refresh_branch_names(table: Table, code_column: str, settings: Settings) -> None:
    """Update stale ``branch_name`` values in a table's stored output for the business date."""
    partitions = [settings.as_of] if table.spec.partition_by else None
    df = table.read(partitions)
    expected_name = branch_name(col(code_column), settings)
    if not df.filter(~col("branch_name").eqNullSafe(expected_name)).isEmpty():
        table.replace_partitions(df.withColumn("branch_name", expected_name))
