"""Output and state tables with atomic commits.

Overwriting Parquet in place loses the table if a job fails mid-write, and is not possible while
the job is still reading it. Instead, Spark writes each change to a new directory, and a small JSON
commit file, created last, lists the directories that make up the new table version::

    risk_snapshot/v00000002-<id>/part=2026-11-17/*.parquet
    risk_snapshot/_commits/00000002.json

A commit also stores job metadata (``notes``), such as a fingerprint or a streaming batch ID, so the
metadata is never ahead of the data. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, sha2, when

from loanloom.session import new_scratch_path
from loanloom.sources.files import OwnedFolders
from loanloom.sources.schemas import column_types, conform_to_schema, create_empty_df

Partition = str | date

# Partition values may be user input. Values that are not safe directory names are hashed.
_SAFE_NAME_PATTERN = "[0-9a-z-]{1,40}"
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. ``open_ended`` preserves undeclared columns."""

    name: str
    schema: str
    partition_by: str | None = None
    open_ended: bool = False


@dataclass(frozen=True)
class _StagedVersion:
    """Data files that have been written but not yet committed."""

    name: str
    schema: str
    folders: dict[str, list[str]]
    rows: int


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: its data directories by partition and the commit metadata."""

    schema: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    @property
    def versions(self) -> set[str]:
        return {path.split("/")[0] for paths in self.folders.values() for path in paths}


class Table:
    """A versioned table. Every write conforms the rows to the spec and returns the row count."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._files = OwnedFolders(spark, path)
        self._known = _Commit(spec.schema)

    @property
    def exists(self) -> bool:
        return self._latest().number > 0

    @property
    def notes(self) -> dict[str, object]:
        """Metadata stored in the latest commit."""
        return self._latest().notes

    @property
    def partitions(self) -> list[str]:
        """Names of all loaded partitions, including empty ones."""
        return sorted(self._latest().folders)

    def paths(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the current data directories, optionally limited to the given partitions."""
        folders = self._latest().folders
        selected = (
            folders
            if partitions is None
            else dict.fromkeys(map(_partition_dir_name, partitions))
        )
        return [
            f"{self._files.path}/{path}"
            for name in selected
            for path in folders.get(name, [])
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty."""
        schema = self._latest().schema
        paths = self.paths(partitions)
        return (
            self._scan(paths, schema) if paths else create_empty_df(self.spark, schema)
        )

    def replace(
        self, rows: DataFrame, *, unless_empty: bool = False, **notes: object
    ) -> int:
        """Overwrite the table. With ``unless_empty``, empty input leaves it unchanged."""
        base = self._latest()
        staged = self._write(rows, base)
        if staged.rows or not unless_empty:
            self._commit(base, staged.schema, staged.folders, notes)
        else:
            self._files.discard([staged.name])
        return staged.rows

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Partition] = (), **notes: object
    ) -> int:
        """Overwrite the partitions present in ``rows`` and truncate any other listed partitions."""
        base = self._latest()
        staged = self._write(rows, base)
        truncated = {_partition_dir_name(value): [] for value in partitions}
        self._commit(
            base, staged.schema, base.folders | truncated | staged.folders, notes
        )
        return staged.rows

    def append(self, rows: DataFrame, **notes: object) -> int:
        """Append rows without rewriting existing data."""
        base = self._latest()
        staged = self._write(rows, base)
        if staged.rows or not base.number:
            updated = {
                name: base.folders.get(name, []) + added
                for name, added in staged.folders.items()
            }
            self._commit(base, staged.schema, base.folders | updated, notes)
        else:
            self._files.discard([staged.name])
            self.record(**notes)
        return staged.rows

    def compact(self, most_folders: int = 32) -> None:
        """Compact partitions that have accumulated more than ``most_folders`` directories."""
        base = self._latest()
        fragmented = (
            dirs for dirs in base.folders.values() if len(dirs) > most_folders
        )
        if paths := [
            f"{self._files.path}/{path}" for dirs in fragmented for path in dirs
        ]:
            self.replace_partitions(self._scan(paths, base.schema).hint("rebalance"))
            self.discard_superseded()

    def record(self, **notes: object) -> None:
        """Update the commit metadata without changing the data."""
        base = self._latest()
        if base.notes | notes != base.notes:
            self._commit(base, base.schema, base.folders, notes)

    def superseded(self) -> list[str]:
        """List unreferenced directories for a retention policy to delete between runs."""
        unreferenced = (
            set(self._files.subfolders()) - self._latest().versions - {"_commits"}
        )
        return [f"{self._files.path}/{name}" for name in sorted(unreferenced)]

    def discard_superseded(self) -> None:
        """Delete unreferenced directories written by this instance, keeping those of other runs."""
        self._files.discard_all_but(self._latest().versions)

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _save(self, rows: DataFrame, version: str) -> dict[str, list[str]]:
        """Write a new version's files and return its directories by partition."""
        path = f"{self._files.path}/{version}"
        if (partition_expr := self._folder_names()) is None:
            rows.write.parquet(path)
            return {"": [version]}
        rows.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{version}/{name}"]
            for name in self._files.subfolders(version)
        }

    def _folder_names(self) -> Column | None:
        """Return the partition directory expression, or ``None`` if the table is unpartitioned."""
        return _partition_dir_column(self.spec) if self.spec.partition_by else None

    def _write(self, rows: DataFrame, base: _Commit) -> _StagedVersion:
        metrics = Observation()
        rows = conform_to_schema(
            rows, self.spec.schema, keep_others=self.spec.open_ended
        )
        name = self._files.new_name(f"v{base.number + 1:08d}")
        folders = self._save(rows.observe(metrics, count("*").alias("rows")), name)
        return _StagedVersion(
            name, rows.schema.toNullable().toDDL(), folders, metrics.get["rows"]
        )

    def _commit(self, base: _Commit, schema: str, folders: dict, notes: dict) -> None:
        commit = _Commit(schema, base.number + 1, folders, base.notes | notes)
        self._files.create_text(
            _commit_path(commit.number), json.dumps(asdict(commit), indent=1)
        )

    def _latest(self) -> _Commit:
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        def is_missing(offset: int) -> bool:
            return not self._files.exists(_commit_path(self._known.number + offset))

        bound = 1
        while not is_missing(bound):
            bound *= 2
        if offset := bisect_left(range(1, bound), True, lo=bound // 2, key=is_missing):
            text = self._files.read_text(_commit_path(self._known.number + offset))
            self._known = _Commit(**json.loads(text))
        return self._known


class Store:
    """The output directory of one or more jobs. Defaults to a new path in shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def progress(self, job: str) -> Table:
        """Return a metadata-only table that tracks a job's progress."""
        return self.table(TableSpec(f"_progress/{job}", schema=""))

    def read(
        self, name: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the current snapshot of a stored Parquet table, for reports and notebooks."""
        table = self.table(TableSpec(name, schema=""))
        if not table.exists:
            raise LookupError(f"no table {name} has been stored in {self.path}")
        return table.read(partitions)

    def new_folder(self, name: str) -> str:
        """Return a timestamped path for a new version of a file set. Paths sort chronologically."""
        return f"{self.path}/{name}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"


def _commit_path(number: int) -> str:
    return f"_commits/{number:08d}.json"


def _partition_dir_name(value: Partition) -> str:
    text = str(value)
    return (
        text
        if re.fullmatch(_SAFE_NAME_PATTERN, text)
        else hashlib.sha256(text.encode()).hexdigest()
    )


def _partition_dir_column(spec: TableSpec) -> Column:
    text = col(spec.partition_by).cast("string")
    if column_types(spec.schema)[spec.partition_by] == "date":
        return text
    return when(text.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), text).otherwise(
        sha2(text, 256)
    )
