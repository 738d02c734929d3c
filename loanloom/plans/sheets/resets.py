"""Sheet resets that are applied exactly once per day or month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from loanloom.functions.cells import trimmed_cell, resize_row, raw_cell
from loanloom.functions.text import contains_ignore_case
from loanloom.operators.grids import first_row_no, row_block, with_sheet_aggregates
from loanloom.operators.ordering import with_row_number
from loanloom.plans.sheets.books import MANAGERS, MONTHLY_GOALS, TOTAL_MARKER
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

ROLLED_SHEETS = TableSpec(
    "rolled_sheets",
    """book string, tab string, read_at timestamp_ntz, row_no bigint, cells array<string>,
    rolled boolean""",
)
RESET_PROJECTIONS = TableSpec(
    "reset_projections",
    """tab string, read_at timestamp_ntz, row_no bigint, label string, input1 string,
    input2 string, cleared boolean""",
)

PROJECTIONS = "projections"
INPUT_CELLS = (1, 2)


def roll_month(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll each read of the goals sheet over to the new month, and return the stored rows.

    Clears the goals in the branch rows, and sets the new period on them and on the same number of
    manager rows. Applied once per month. The first run leaves reads that already show the new
    period unchanged, since their goals were entered for that period.
    """
    table = Store(spark, out).table(ROLLED_SHEETS)
    last_rolled_period = table.notes.get("period")
    if last_rolled_period is None or last_rolled_period < settings.period:
        sheet_rows = open_tables(spark, source)["sheet_rows"]
        rolled_df = _roll_over_sheets(
            sheet_rows, settings.period, spare_current=last_rolled_period is None
        )
        table.replace(rolled_df, period=settings.period)
    return table.read()


def reset_projections(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    keep_inputs: bool = False,
) -> DataFrame:
    """Clear the two input cells of the projection sheet's branch rows, and return the stored rows.

    Applied once per day. ``keep_inputs`` skips the clearing, including on later runs that day.
    """
    table = Store(spark, out).table(RESET_PROJECTIONS)
    today = settings.as_of.isoformat()
    if table.notes.get("reset_on", "") < today:
        df = open_tables(spark, source)["sheet_rows"].filter(col("book") == PROJECTIONS)
        df = with_sheet_aggregates(
            df, ["read_at"], end=first_row_no(ends_branch_rows(trimmed_cell(0)))
        )
        is_branch_row = col("end").isNull() | (col("row_no") < col("end"))
        should_clear = is_branch_row & lit(not keep_inputs)
        input_columns = {
            f"input{i}": when(should_clear, "").otherwise(raw_cell(i))
            for i in INPUT_CELLS
        }
        reset_df = df.withColumns(
            {"label": raw_cell(0), **input_columns, "cleared": should_clear}
        )
        table.replace(reset_df, reset_on=today)
    return table.read()


def ends_branch_rows(branch_cell: Column) -> Column:
    """Return whether a row is the blank or total row that follows a sheet's branch rows."""
    return (branch_cell == "") | contains_ignore_case(branch_cell, TOTAL_MARKER)


def new_goal_cells(period: str) -> dict[int, str]:
    """Return the values, by cell index, that reset a goals sheet branch row for a new month."""
    return {0: period} | dict.fromkeys(range(3, MONTHLY_GOALS.width), "")


def _roll_over_sheets(
    sheet_rows: DataFrame, period: str, *, spare_current: bool
) -> DataFrame:
    is_goal = col("book") == MONTHLY_GOALS.name
    df = sheet_rows.filter(col("book").isin(MONTHLY_GOALS.name, MANAGERS.name))
    df = with_row_number(
        df, ["book", "read_at"], ["row_no", "tab"], "line", row_block()
    )
    last_branch_line = F.min(
        when(is_goal & ends_branch_rows(trimmed_cell(1)), col("line") - 1)
    )
    df = with_sheet_aggregates(
        materialize(df),
        ["read_at"],
        branch_rows=coalesce(last_branch_line, count_if(is_goal)),
        is_current=bool_or(is_goal & (col("line") == 1) & (trimmed_cell(0) == period)),
    )
    should_skip = col("is_current") & lit(spare_current)
    should_roll = (col("line") <= col("branch_rows")) & ~should_skip
    cells = (
        when(
            is_goal & should_roll,
            resize_row(MONTHLY_GOALS.width, new_goal_cells(period)),
        )
        .when(is_goal, resize_row(MONTHLY_GOALS.width))
        .when(should_roll, resize_row(MANAGERS.width, {0: period}))
        .otherwise(resize_row(MANAGERS.width))
    )
    return df.withColumns({"cells": cells, "rolled": should_roll})
