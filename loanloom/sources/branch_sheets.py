"""CSV exports for branch staff, partitioned by branch and replaced for all branches at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanloom.functions.branches import is_known_branch
from loanloom.operators.ordering import sort_with_row_number
from loanloom.settings import Settings
from loanloom.sources.delimited import EDITED_FILE_OPTIONS, READ_OPTIONS, WRITE_OPTIONS
from loanloom.sources.schemas import conform_to_schema
from loanloom.sources.store import Store, Table, TableSpec

# Keeps each file small enough to open in a spreadsheet and to read back in a single task.
_ROWS_PER_FILE = 100_000


class BranchSheets(Table):
    """A table stored as ``branch=<code>/*.csv``; the files omit the partition column."""

    def __init__(self, store: Store, spec: TableSpec, settings: Settings):
        super().__init__(store.spark, f"{store.path}/{spec.name}", spec)
        self._settings = settings

    def publish(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        line: str = "line",
        **metadata: object,
    ) -> int:
        """Overwrite every known branch's export, numbering rows by ``order_by`` in column ``line``.

        Rows for unknown branches are dropped. A large branch is written by multiple tasks; reading
        its files in name order preserves the sort order.
        """
        known_branches_df = rows.filter(is_known_branch(col("branch"), self._settings))
        numbered_df = sort_with_row_number(known_branches_df, "branch", order_by, line)
        row_count = self.replace(
            numbered_df.sortWithinPartitions("branch", line), **metadata
        )
        self.discard_superseded()
        return row_count

    def _save(self, rows: DataFrame, version: str) -> dict[str, list[str]]:
        writer = rows.write.partitionBy("branch").options(
            header="true", **WRITE_OPTIONS
        )
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
            f"{self._files.path}/{version}"
        )
        partition_dirs = {
            code: f"{version}/branch={code}" for code in self._settings.branches
        }
        for partition_dir in partition_dirs.values():
            self._files.make_subfolder(partition_dir)
        return {code: [partition_dir] for code, partition_dir in partition_dirs.items()}

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        base_path = paths[0].rpartition("/")[0]
        reader = self.spark.read.schema(schema).options(header="true", **READ_OPTIONS)
        return conform_to_schema(
            reader.options(basePath=base_path, **EDITED_FILE_OPTIONS).csv(paths), schema
        )
