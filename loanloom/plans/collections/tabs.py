"""Branch tabs edited by collectors, and snapshots of the promises as originally published."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from loanloom.functions.branches import with_branch_name
from loanloom.plans.ingest.workbooks import extract_tab_name
from loanloom.settings import Settings
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.resaved_files import read_resaved_files
from loanloom.sources.schemas import column_types, create_empty_df
from loanloom.sources.store import Store, TableSpec

# The positions of note_id, promise and promise_date must match the cells promises are read from.
COLLECTION_SHEETS = TableSpec(
    "collection_sheets",
    """branch string, line bigint, note_id string, account_id string, member string,
    product string, officer string, balance decimal(18,2), overdue int, dpd int,
    instalment decimal(18,2), mobile1 string, mobile2 string, phone1 string, phone2 string,
    promise string, promise_date string, branch_name string""",
)
# Collectors edit the tabs in place, so the originally published values are stored separately.
PUBLISHED_PROMISES = TableSpec(
    "_progress/published_promises",
    "publication bigint, note_id string, promise string, promise_date string",
    partition_by="publication",
)

_READ_BACK_COLUMNS = ("note_id", "promise", "promise_date")


class CollectionTabs(BranchSheets):
    """The published worklist. Each overwrite increments the *publication* number."""

    def __init__(self, store: Store, settings: Settings):
        super().__init__(store, COLLECTION_SHEETS, settings)
        self._published = store.table(PUBLISHED_PROMISES)

    @property
    def publication(self) -> int:
        return self.notes.get("publication", 0)

    @property
    def published_on(self) -> date:
        return date.fromisoformat(self.notes.get("as_of", date.min.isoformat()))

    def publish_worklist(self, worklist_df: DataFrame) -> None:
        """Overwrite every branch's tab, largest balance first. Missing columns are left empty.

        The input is evaluated twice, so it must come from stored tables or a checkpoint.
        """
        empty_df = create_empty_df(self.spark, COLLECTION_SHEETS.schema)
        next_publication = self.publication + 1
        with_names_df = with_branch_name(worklist_df, self._settings)
        sheet_df = empty_df.unionByName(with_names_df, allowMissingColumns=True).select(
            empty_df.columns
        )

        promises_df = sheet_df.select(*_READ_BACK_COLUMNS).fillna("")
        promises_df = promises_df.filter("promise != '' OR promise_date != ''")
        expired_partitions = [next_publication - 3] if next_publication > 3 else []
        self._published.replace_partitions(
            promises_df.withColumn("publication", lit(next_publication)),
            expired_partitions,
        )
        self.publish(
            sheet_df.drop("line"),
            [desc("balance"), "note_id"],
            publication=next_publication,
            replaced=self._version(),
            as_of=self._settings.as_of.isoformat(),
        )

    def open_publications(self) -> dict[int, str]:
        """Return the folders that may contain collectors' edits, keyed by publication number.

        Includes the previous publication, whose files were still in use during the last run.
        """
        versions = {self.publication - 1: self.notes.get("replaced")}
        versions[self.publication] = self._version()
        return {
            publication: f"{self._files.path}/{version}"
            for publication, version in versions.items()
            if version and self._files.exists(version)
        }

    def edited_rows(self) -> DataFrame:
        """Read the current rows of the open publications, with ``cells`` in published order."""
        headers = [
            name for name in column_types(COLLECTION_SHEETS.schema) if name != "branch"
        ]
        publication_dfs = (
            read_resaved_files(
                self.spark, folder, headers, _READ_BACK_COLUMNS
            ).withColumns(
                {"publication": lit(publication), "tab": extract_tab_name("path")}
            )
            for publication, folder in self.open_publications().items()
        )
        return reduce(DataFrame.unionByName, publication_dfs)

    def published_promises(self) -> DataFrame:
        """Return the promises originally written to the open publications."""
        return self._published.read(map(str, self.open_publications())).distinct()

    def _version(self) -> str | None:
        return min(self._latest().versions, default=None)
