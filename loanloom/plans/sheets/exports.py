"""CSV export of the cleared goal and projection sheets, ready for manual data entry."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    lit,
    min_by,
    split,
    substring_index,
    when,
)

from loanloom.functions.cells import trimmed_cell, overwrite_cells, drop_trailing_blanks
from loanloom.functions.csv_text import format_csv_record
from loanloom.operators.grids import first_row_no
from loanloom.operators.joins import join_summary
from loanloom.plans.ingest.workbooks import filter_csv_tabs
from loanloom.plans.sheets.books import MANAGERS, MONTHLY_GOALS
from loanloom.plans.sheets.resets import (
    INPUT_CELLS,
    PROJECTIONS,
    ends_branch_rows,
    new_goal_cells,
)
from loanloom.session import materialize_with_metrics
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.csv_files import parse_csv_files, read_csv_files
from loanloom.sources.files import Folder
from loanloom.sources.named_files import encode_folder_name, write_named_files
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

EXPORT_FOLDER = "cleared_sheets"
# Manifest of the files exported for each month or day, with their output paths.
CLEARED_FILES = TableSpec(
    "cleared_files",
    "cleared_for string, file_id bigint, folder string, tab string, path string",
    partition_by="cleared_for",
)


def cleared_sheets_export(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the goal sheets rolled over to this month and the reset projections; read them back.

    Each input file, even if empty, is written to ``cleared_sheets/<month or day>/<workbook>/<file
    id>/<tab>.csv``, and ``ingest_workbook`` can read the workbook folder directly. All other cells
    and lines are preserved. Each file is cleared once per month or day: reruns export only newly
    arrived files, so manual edits to earlier exports are not overwritten.
    """
    store = Store(spark, out)
    partitions = [settings.period, settings.as_of.isoformat()]
    manifest = store.table(CLEARED_FILES)
    export_dir = Folder(spark, f"{store.path}/{EXPORT_FOLDER}")
    files_df = filter_csv_tabs(open_tables(spark, source)["workbook_files"])
    files_df = files_df.filter(
        col("tab").isin(PROJECTIONS, MONTHLY_GOALS.name, MANAGERS.name)
    )

    cleared_for = when(col("tab") == PROJECTIONS, partitions[1]).otherwise(
        partitions[0]
    )
    file_name = concat("tab", lit(".csv"))
    path = concat_ws(
        "/", cleared_for, encode_folder_name(col("folder")), "file_id", file_name
    )
    pending_df = files_df.drop("content").join(
        manifest.read(partitions), "file_id", "left_anti"
    )
    pending_df = pending_df.withColumns({"cleared_for": cleared_for, "path": path})
    pending_df, (pending_count,) = materialize_with_metrics(pending_df, count("*"))
    if pending_count:
        written_count = write_named_files(
            _build_cleared_lines(files_df, pending_df, settings.period), export_dir.path
        )
        manifest.append(pending_df)
        log.info("cleared %d sheets", written_count)

    folders = [
        f"{export_dir.path}/{partition}"
        for partition in partitions
        if export_dir.exists(partition)
    ]
    path_parts = split("path", "/")
    return read_csv_files(spark, folders, r"/[0-9-]+/[^/]+\.csv\z").select(
        element_at(path_parts, -2).try_cast("bigint").alias("file_id"),
        substring_index(element_at(path_parts, -1), ".csv", 1).alias("tab"),
        "row_no",
        drop_trailing_blanks().alias("cells"),
    )


def _build_cleared_lines(
    files_df: DataFrame, pending_df: DataFrame, period: str
) -> DataFrame:
    """Build the cleared CSV lines of the pending files.

    Manager sheets depend on their workbook's goals sheet, which may already have been exported.
    """
    rows_df = parse_csv_files(
        files_df.join(pending_df.select("folder").distinct(), "folder", "left_semi")
    )
    cleared_df = _roll_over_goals(rows_df, period).unionByName(
        _reset_projection_inputs(rows_df)
    )
    lines_df = cleared_df.join(pending_df.select("file_id", "path"), "file_id").select(
        "path",
        col("row_no").alias("line_no"),
        format_csv_record(col("cells")).alias("line"),
    )
    return lines_df.unionByName(pending_df.select("path"), allowMissingColumns=True)


def _reset_projection_inputs(df: DataFrame) -> DataFrame:
    projections_df = df.filter(col("tab") == PROJECTIONS).withColumn(
        "leading", _last_branch_row_no(trimmed_cell(0))
    )
    return _overwrite_leading_cells(projections_df, dict.fromkeys(INPUT_CELLS, ""))


def _roll_over_goals(df: DataFrame, period: str) -> DataFrame:
    """Roll goal and manager sheets over to ``period``.

    A goals sheet that already shows the period was filled in for it, so it is left unchanged.
    """
    is_current = _over_file_window(
        bool_or((col("row_no") == 1) & (trimmed_cell(0) == period))
    )
    leading_row_count = when(is_current, 0).otherwise(
        _last_branch_row_no(trimmed_cell(1))
    )
    goals_df = df.filter(col("tab") == MONTHLY_GOALS.name).withColumn(
        "leading", leading_row_count
    )
    per_workbook_df = goals_df.groupBy("folder").agg(
        min_by("leading", "file_id").alias("leading")
    )
    managers_df = join_summary(
        df.filter(col("tab") == MANAGERS.name), per_workbook_df, "folder", "left"
    )
    return _overwrite_leading_cells(goals_df, new_goal_cells(period)).unionByName(
        _overwrite_leading_cells(managers_df, {0: period})
    )


def _last_branch_row_no(branch_cell: Column) -> Column:
    end_row_no = _over_file_window(first_row_no(ends_branch_rows(branch_cell)))
    return coalesce(end_row_no - 1, _over_file_window(count("*")))


def _over_file_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("file_id"))


def _overwrite_leading_cells(
    df: DataFrame, values_by_index: dict[int, str]
) -> DataFrame:
    cells = when(
        col("row_no") <= col("leading"), overwrite_cells(values_by_index)
    ).otherwise(col("cells"))
    return df.withColumn("cells", cells)
