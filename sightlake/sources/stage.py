"""Storage for the stage table: headerless CSV files, with one folder appended per load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.schema import STORED_COLUMNS, STORED_SCHEMA
from sightlake.sources import filesystem
from sightlake.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from sightlake.sources.ledger import Ledger
from sightlake.sources.tables import empty_dataframe, file_stream

TABLE_OPTIONS = {**READ_OPTIONS, "recursiveFileLookup": "true"}
# Multiline CSV is not splittable, so gzip costs no parallelism. Uncompressed files are also readable.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Empty marker files in a load's folder that flag its ledger write as pending or committed.
_LEDGER_PENDING_MARKER = "_TO_NOTE"
_LEDGER_COMMITTED_MARKER = "_NOTED"
# Temporary folder for a load until it is renamed into place. Readers skip underscore-prefixed names.
_UNFINISHED = "_unfinished"

# Null for rows inserted through SQL rather than by a load.
_LOAD_NO_EXPR = (
    r"try_cast(regexp_extract(_metadata.file_path, r'.*/load-(\d{8})/', 1) AS int)"
)


@dataclass(frozen=True)
class StageTable:
    """A stage table, identified by its storage folder and optional catalog table name."""

    spark: SparkSession
    folder: str
    table: str | None = None

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        return self._loads.latest()

    def read(self, after: int = 0) -> DataFrame:
        """Read staged rows, including duplicates. Loads up to and including ``after`` are pruned."""
        df = self._read(self.folder)
        return df.filter(f"coalesce({_LOAD_NO_EXPR} > {after}, true)") if after else df

    def read_load(self, load_no: int | None) -> DataFrame:
        """Read one load's rows. ``load_no`` is None for a run with nothing to load, giving no rows."""
        if load_no is None:
            return empty_dataframe(self.spark, STORED_SCHEMA)
        return self._read(self._loads.folder(load_no))

    def files(self) -> DataFrame:
        """List each file that contains rows, with its ``file_size`` and number of ``records``."""
        metadata_df = self.read().select("_metadata.file_path", "_metadata.file_size")
        return aggregate_by(metadata_df, metadata_df.columns, records="count(*)")

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream staged rows as loads arrive, limited to ``max_bytes`` per micro-batch if given."""
        # Files only go missing when sources are deleted, and their remaining rows are then restaged.
        reader = file_stream(self.spark, STORED_SCHEMA, max_bytes).option(
            "ignoreMissingFiles", True
        )
        return reader.options(**TABLE_OPTIONS).csv(self.folder)

    def append(self, detections: DataFrame, ledger: Ledger | None = None) -> int:
        """Append rows as a new load, record their ids in ``ledger``, and return the load number.

        A partially written load is never visible to readers and is overwritten by the next one. A
        load interrupted between the stage and ledger writes is completed by ``recover``. Columns
        outside the stored schema become partition columns within the load.
        """
        load_no = self.last_load() + 1
        pending_loads = filesystem.FolderSeries(
            self.spark, f"{self.folder}/{_UNFINISHED}", "load-"
        )
        partition_columns = [
            name for name in detections.columns if name not in STORED_COLUMNS
        ]
        (
            detections.selectExpr(*STORED_COLUMNS, *partition_columns)
            .write.partitionBy(*partition_columns)
            .options(
                partitionOverwriteMode="static", **WRITE_OPTIONS, **_COMPRESSION_OPTIONS
            )
            .csv(pending_loads.folder(load_no), mode="overwrite")
        )
        if ledger:
            filesystem.write_bytes(
                self.spark, f"{pending_loads.folder(load_no)}/{_LEDGER_PENDING_MARKER}"
            )
        pending_loads.commit(load_no)
        filesystem.rename(
            self.spark, pending_loads.folder(load_no), self._loads.folder(load_no)
        )
        self._refresh()
        if ledger:
            self._note(self._loads.folder(load_no), ledger)
        return load_no

    def remove(self, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` and restage the remaining rows of the affected loads."""
        staged_df = with_sql_columns(self.read(), load_no=_LOAD_NO_EXPR)
        affected_loads_df = (
            staged_df.join(keys_df, keys_df.columns, "semi")
            .select("load_no")
            .distinct()
        )
        load_numbers = [row.load_no for row in affected_loads_df.collect()]
        if None in load_numbers:
            raise ValueError(
                "Rows that were inserted into the stage by SQL cannot be removed"
            )
        if load_numbers:
            remaining_df = staged_df.filter(staged_df.load_no.isin(load_numbers)).join(
                keys_df, keys_df.columns, "anti"
            )
            self.append(remaining_df.drop("load_no"))
            for load_no in load_numbers:
                empty_dataframe(self.spark, STORED_SCHEMA).write.csv(
                    self._loads.folder(load_no), mode="overwrite"
                )
            self._refresh()

    def recover(self, ledger: Ledger) -> None:
        """Complete the ledger write of an interrupted load, so its ids are not staged twice."""
        folder = self._loads.folder(self.last_load())
        has_pending_marker = filesystem.exists(
            self.spark, f"{folder}/{_LEDGER_PENDING_MARKER}"
        )
        if has_pending_marker and not filesystem.exists(
            self.spark, f"{folder}/{_LEDGER_COMMITTED_MARKER}"
        ):
            self._note(folder, ledger)

    @property
    def _loads(self) -> filesystem.FolderSeries:
        return filesystem.FolderSeries(self.spark, self.folder, "load-")

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.options(**TABLE_OPTIONS).csv(folder, STORED_SCHEMA)

    def _refresh(self) -> None:
        if self.table:
            self.spark.catalog.refreshTable(self.table)

    def _note(self, folder: str, ledger: Ledger) -> None:
        # Read the ids back from the written files, so no id is recorded before its row is staged.
        ledger.note(self._read(folder))
        filesystem.write_bytes(self.spark, f"{folder}/{_LEDGER_COMMITTED_MARKER}")
