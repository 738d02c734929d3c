"""Parse CSV files into numbered records, distributing large files across tasks.

A newline inside quotes does not end a record, so a task that starts mid-file cannot know whether it
is inside a quoted cell. Large files are therefore split into line-aligned blocks, and each block is
parsed speculatively for both initial quote states. A prefix scan over the results (one small row
per block) then resolves each block's actual initial state and record offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    expr,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from loanloom.functions.csv_text import parse_csv_record, split_csv_records, strip_bom
from loanloom.functions.money import null_to_zero
from loanloom.operators.ordering import preceding_rows_window
from loanloom.session import get_conf_bytes, materialize, get_shuffle_partitions
from loanloom.sources.delimited import EDITED_FILE_OPTIONS

_MOST_BYTES_AT_ONCE = 16 << 20
_BLOCK_LINES = 4096
_BLOCK_CHARS = 1 << 20


def file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def read_csv_files(
    spark: SparkSession, folders: Sequence[str], names: str = ""
) -> DataFrame:
    """Read files whose path matches the ``names`` regex into ``path``, ``row_no`` and ``cells``."""
    path = file_path()
    file_size = col("_metadata.file_size")
    is_large = file_size > _get_max_block_bytes(spark)

    def scan(**options: str) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup="true", **EDITED_FILE_OPTIONS, **options
        )
        return reader.load(list(map(str, folders)), "text").filter(path.rlike(names))

    small_files = scan(wholetext="true").filter(~is_large)
    rows = parse_csv_files(
        small_files.select(path.alias("path"), col("value").alias("content"))
    )
    lines = scan(lineSep="\n").filter(is_large)
    if lines.isEmpty():
        return rows

    # A task reads the lines of a split in order, and that order is deterministic across retries.
    lines = lines.select(
        path.alias("path"),
        file_size.alias("file_bytes"),
        col("_metadata.file_block_start").alias("split"),
        struct(monotonically_increasing_id().alias("id"), "value").alias("line"),
    )
    block = struct("split", expr(f"line.id div {_BLOCK_LINES}").alias("part")).alias(
        "block"
    )
    text = concat(
        array_join(sort_array(collect_list("line"))["value"], "\n"), lit("\n")
    )
    blocks = lines.groupBy("path", "file_bytes", block).agg(text.alias("text"))
    return rows.unionByName(_parse_blocks(blocks, ["path"]))


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into one row per record: 1-based ``row_no`` and ``cells``."""
    other_cols = [name for name in files.columns if name != "content"]
    records = posexplode(split_csv_records(strip_bom(col("content")))).alias(
        "index", "record"
    )
    return files.select(*other_cols, records).select(
        *other_cols, *_numbered_cells(col("index") + 1)
    )


def parse_csv_files_distributed(files: DataFrame) -> DataFrame:
    """Parse files like ``parse_csv_files``, distributing large ``content`` values across tasks.

    The remaining columns must uniquely identify each file and must not contain nulls.
    """
    spark = files.sparkSession
    key_cols = [name for name in files.columns if name != "content"]
    is_large = octet_length("content") > _get_max_block_bytes(spark)
    if files.filter(is_large).isEmpty():
        return parse_csv_files(files)
    block_pattern = lit(rf"(?s).{{1,{_BLOCK_CHARS}}}+[^\n]*+\n?")
    block_texts = regexp_extract_all(strip_bom(col("content")), block_pattern, 0)
    blocks = files.filter(is_large).select(
        *key_cols, posexplode(block_texts).alias("block", "text")
    )
    blocks = blocks.repartition(get_shuffle_partitions(spark), *key_cols, "block")
    blocks = blocks.withColumn("file_bytes", lit(None).cast("bigint"))
    return parse_csv_files(files.filter(~is_large)).unionByName(
        _parse_blocks(blocks, key_cols)
    )


def _parse_blocks(blocks: DataFrame, key_cols: list[str]) -> DataFrame:
    blocks = materialize(blocks)
    text = col("text")
    index = col("index")
    resolved_blocks = blocks.join(
        materialize(_compute_block_boundaries(blocks, key_cols)), [*key_cols, "block"]
    )
    original_text = left(text, length(text) - col("line_end_added").cast("int"))
    records = _split_records(original_text, col("starts_open"))

    def explode_block_records(df: DataFrame) -> DataFrame:
        is_continuation = col("starts_open") & (index == 0)
        return (
            df.withColumn("records", records)
            .select("*", size("records").alias("count"))
            .select("*", posexplode("records").alias("index", "record"))
            .withColumns(
                {
                    "record": substr("record", is_continuation.cast("int") + 1),
                    "number": col("records_before") + index + 1,
                    "is_part": is_continuation
                    | col("ends_open") & (index == col("count") - 1),
                }
            )
        )

    complete = (
        explode_block_records(resolved_blocks)
        .filter("NOT is_part")
        .select(*key_cols, "number", "record")
    )
    # Only records that span blocks are shuffled for reassembly.
    fragments = explode_block_records(
        resolved_blocks.filter("starts_open OR ends_open")
    ).filter("is_part")
    sorted_fragments = sort_array(collect_list(struct("block", "record")))["record"]
    reassembled = fragments.groupBy(*key_cols, "number").agg(
        array_join(sorted_fragments, "").alias("record")
    )
    return complete.unionByName(reassembled).select(
        *key_cols, *_numbered_cells(col("number"))
    )


def _compute_block_boundaries(blocks: DataFrame, key_cols: list[str]) -> DataFrame:
    """Compute each block's start and end quote state, and the count of records ending before it."""

    def parse_speculatively(starts_open: bool) -> Column:
        # A sentinel appended after the last line forms its own record unless a quote is still open.
        records = _split_records(concat("text", lit("x")), lit(starts_open))
        ended_count = size(records) - 1
        is_open = element_at(records, -1) != "x"
        return struct(ended_count.alias("ended"), is_open.alias("open"))

    outcomes = blocks.select(
        *key_cols,
        "block",
        "file_bytes",
        octet_length("text").alias("bytes"),
        parse_speculatively(False).alias("if_closed"),
        parse_speculatively(True).alias("if_open"),
    )
    # A block preserves the quote state, flips it, or resets it to a fixed value. The initial state
    # of a block is therefore the value set by the last reset, toggled once per subsequent flip.
    preceding_window = preceding_rows_window(key_cols, "block")
    file_window = Window.partitionBy(*key_cols)
    if_closed = col("if_closed.open")
    if_open = col("if_open.open")
    flip_count = count_if(if_closed & ~if_open).over(preceding_window)
    reset_state = when(if_closed == if_open, if_open.cast("int") + col("flips"))
    state = null_to_zero(
        last(reset_state, ignorenulls=True).over(preceding_window)
    ) + col("flips")
    outcome = when(col("starts_open"), col("if_open")).otherwise(col("if_closed"))
    # Reading line by line masks a missing trailing newline and drops the 3-byte BOM.
    extra_bytes = F.sum("bytes").over(file_window) - col("file_bytes")
    is_last = col("block") == F.max("block").over(file_window)
    return (
        outcomes.withColumn("flips", flip_count)
        .withColumn("starts_open", state % 2 == 1)
        .select(
            *key_cols,
            "block",
            "starts_open",
            outcome["open"].alias("ends_open"),
            null_to_zero(F.sum(outcome["ended"]).over(preceding_window)).alias(
                "records_before"
            ),
            (is_last & extra_bytes.isin(1, -2))
            .eqNullSafe(True)
            .alias("line_end_added"),
        )
    )


def _split_records(text: Column, starts_open: Column) -> Column:
    return split_csv_records(concat(when(starts_open, '"').otherwise(""), text))


def _numbered_cells(number: Column) -> tuple[Column, Column]:
    return number.cast("bigint").alias("row_no"), parse_csv_record(col("record")).alias(
        "cells"
    )


def _get_max_block_bytes(spark: SparkSession) -> int:
    return min(
        _MOST_BYTES_AT_ONCE, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
