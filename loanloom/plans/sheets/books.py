"""Layouts and row validation rules for the three workbooks that are loaded into tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, min_by, when

from loanloom.functions.cells import trimmed_cell
from loanloom.functions.dates import to_day, parse_date
from loanloom.functions.money import parse_entered_amount
from loanloom.functions.text import contains_ignore_case
from loanloom.operators.grids import first_row_no, with_sheet_aggregates
from loanloom.sources.store import TableSpec
from loanloom.sources.tables import Source, open_tables

# Keywords that identify a sheet's total row and the row of the branch managers' supervisor.
TOTAL_MARKER = "TOTAL"
CHIEF_MARKER = "JEFE"

ACCEPTED = "ok"
# Verdicts for well-formed rows whose date or period does not match that of their read.
REJECTED_VERDICTS = ("off_date", "off_period")


@dataclass(frozen=True)
class BookSpec:
    """A workbook's layout and its mapping to the target table.

    ``classify`` adds a ``verdict`` to each row, and a ``target`` with the read's date or period.
    """

    name: str
    width: int
    target: str
    target_type: str
    text_cells: Mapping[str, int]
    number_cells: Mapping[str, int]
    classify: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> TableSpec:
        columns = [
            f"{self.target} {self.target_type}",
            "line int",
            *(f"{name} string" for name in self.text_cells),
            *(f"{name} decimal(18,2)" for name in self.number_cells),
        ]
        return TableSpec(self.name, ", ".join(columns), partition_by=self.target)

    def columns(self) -> dict[str, Column]:
        """Return expressions for the cleaned cell values, keyed by table column name."""
        text_columns = {
            name: trimmed_cell(index) for name, index in self.text_cells.items()
        }
        return text_columns | {
            name: parse_entered_amount(trimmed_cell(i))
            for name, i in self.number_cells.items()
        }

    def classified_rows(self, sheet_rows: DataFrame) -> DataFrame:
        return self.classify(sheet_rows.filter(col("book") == self.name))

    def data_rows(self, sheet_rows: DataFrame) -> DataFrame:
        return self.classified_rows(sheet_rows).filter(is_data_row())


def is_data_row() -> Column:
    """Return whether a classified row contains data, even if its date or period is wrong."""
    return col("verdict").isin(ACCEPTED, *REJECTED_VERDICTS)


def _classify_daily_goals(rows: DataFrame) -> DataFrame:
    verdict = (
        when(trimmed_cell(0) == "", "blank")
        .when(contains_ignore_case(trimmed_cell(0), TOTAL_MARKER), "total")
        .when(
            least(*(trimmed_cell(index) for index in range(1, 6))) == "", "incomplete"
        )
        .when(parse_date(trimmed_cell(0)) == to_day("read_at"), ACCEPTED)
        .otherwise("off_date")
    )
    return rows.withColumns(
        {"verdict": verdict, "target": to_day("read_at").cast("string")}
    )


def _classify_monthly_goals(rows: DataFrame) -> DataFrame:
    # Other tables follow on the same tab, so the total row marks the end of the data.
    total_row_no = first_row_no(contains_ignore_case(trimmed_cell(2), TOTAL_MARKER))
    verdict = (
        when(col("row_no") == col("total_row"), "total")
        .when(col("row_no") > col("total_row"), "below_total")
        .otherwise(_period_verdict())
    )
    rows = _with_verdict_inputs(rows, skipped=when(trimmed_cell(1) == "", "blank"))
    enriched_df = with_sheet_aggregates(
        rows, ["read_at"], total_row=total_row_no, target=_first_period()
    )
    return enriched_df.withColumn("verdict", verdict).drop(
        "total_row", "skipped", "named"
    )


def _classify_managers(rows: DataFrame) -> DataFrame:
    skip_reason = when(trimmed_cell(0) == "", "blank").when(
        contains_ignore_case(trimmed_cell(0), CHIEF_MARKER), "chief"
    )
    enriched_df = with_sheet_aggregates(
        _with_verdict_inputs(rows, skip_reason), ["read_at"], target=_first_period()
    )
    return enriched_df.withColumn("verdict", _period_verdict()).drop("skipped", "named")


def _with_verdict_inputs(rows: DataFrame, skipped: Column) -> DataFrame:
    """Extract the verdict's inputs up front so that ``cells`` can be pruned before the join."""
    return rows.withColumns({"skipped": skipped, "named": trimmed_cell(0)})


def _first_period() -> Column:
    return min_by("named", when(col("skipped").isNull(), col("row_no")))


def _period_verdict() -> Column:
    period_check = when(col("named") == col("target"), ACCEPTED).otherwise("off_period")
    return coalesce("skipped", period_check)


DAILY_GOALS = BookSpec(
    name="daily_goals",
    width=6,
    target="goal_date",
    target_type="date",
    text_cells={"branch_id": 1},
    number_cells={
        "count_goal": 2,
        "count_projection": 3,
        "amount_goal": 4,
        "amount_projection": 5,
    },
    classify=_classify_daily_goals,
)
MONTHLY_GOALS = BookSpec(
    name="monthly_goals",
    width=11,
    target="period",
    target_type="string",
    text_cells={"branch_id": 1},
    number_cells={
        "count_goal": 3,
        "count_adjusted": 4,
        "amount_goal": 5,
        "amount_adjusted": 6,
        "officers_goal": 7,
        "officers_adjusted": 8,
        "growth_adjusted": 10,
    },
    classify=_classify_monthly_goals,
)
MANAGERS = BookSpec(
    name="managers",
    width=15,
    target="period",
    target_type="string",
    text_cells={
        "branch_id": 1,
        "name": 3,
        "mobile": 8,
        "personal_email": 9,
        "work_email": 12,
    },
    number_cells={},
    classify=_classify_managers,
)
BOOKS = (DAILY_GOALS, MONTHLY_GOALS, MANAGERS)


def sheet_row_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each goal and manager row's verdict: accepted, or the reason it cannot be loaded."""
    sheet_rows = open_tables(spark, source)["sheet_rows"]
    classified_df = reduce(
        DataFrame.unionByName, (book.classified_rows(sheet_rows) for book in BOOKS)
    )
    return classified_df.select("book", "tab", "read_at", "row_no", "verdict")
