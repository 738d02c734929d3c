"""Read source tables with explicit schemas and trimmed join keys."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from loanloom.sources.delimited import STRICT_FILE_OPTIONS
from loanloom.sources.files import Folder
from loanloom.sources.schemas import SOURCE_SCHEMAS

# The core system pads these IDs with spaces, inconsistently across tables.
_PADDED_KEYS = ("note_id", "user_id")


class Tables:
    """A catalog of source tables, accessed by name as in ``tables["loans"]``.

    Each table is loaded with ``read`` on first access and has its keys trimmed, unless it is
    supplied in ``clean``. Tables listed in ``stored`` are unfiltered file scans, containing
    exactly the rows of their input files.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        clean: Mapping[str, DataFrame] | None = None,
        stored: Collection[str] = (),
    ):
        self._read = read
        self._opened = dict(clean or {})
        self._stored = frozenset(stored)
        self._files: dict[str, list[str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            # Jobs that open a table concurrently must share the same file listing.
            self._opened.setdefault(name, _trim_keys(self._read(name)))
        return self._opened[name]

    def files(self, name: str) -> list[str]:
        """Return the input file URIs of a ``stored`` table, or an empty list for other tables."""
        if name in self._stored and name not in self._files:
            self._files[name] = self[name].inputFiles()
        return self._files.get(name, [])

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a new catalog with the named tables overridden."""
        stored = self._stored - overrides.keys()
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            stored=stored,
        )


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a source directory containing one ``<name>.parquet`` file or subdirectory per table."""
    if isinstance(source, Tables):
        return source

    def read_table(name: str) -> DataFrame:
        reader = spark.read.schema(SOURCE_SCHEMAS[name]).options(**STRICT_FILE_OPTIONS)
        return reader.parquet(f"{source}/{name}.parquet")

    return Tables(read_table, stored=SOURCE_SCHEMAS)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream."""
    relative_path = f"{name}.parquet"
    if Folder(spark, folder).is_file(relative_path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        relative_path = "{" + relative_path + "}"
    stream = stream_files(
        spark, f"{folder}/{relative_path}", SOURCE_SCHEMAS[name], files_per_batch
    )
    return _trim_keys(stream)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    # By default, Spark ignores new files whose modification time is more than a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _trim_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({key: trim(key) for key in _PADDED_KEYS if key in df.columns})
