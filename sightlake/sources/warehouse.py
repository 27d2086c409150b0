"""Warehouse layout: the directories shared by all jobs and the catalog tables defined over them.

    <root>/generation-N/staging     CSV output of detection runs
    <root>/generation-N/annotated   annotated frames
    <root>/generation-N/batches     latest load, one CSV batch per source and window
    <root>/generation-N/stage       stage table
    <root>/generation-N/ledger      ids loaded so far
    <root>/generation-N/seen        snapshot of the media files at the last sync
    <root>/final                    final table
    <root>/reports                  run reports

A full refresh builds the next generation from scratch and switches to it. The filesystem is the
source of truth and the catalog is synced to it, so no persistent metastore is required.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import quote
from sightlake.schema import STORED_SCHEMA
from sightlake.sources import filesystem
from sightlake.sources.final import FinalTable
from sightlake.sources.ledger import Ledger
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.stage import TABLE_OPTIONS, StageTable

log = logging.getLogger(__name__)

_ROOT_PROPERTY = "sightlake.root"


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the warehouse's database, tables and view."""

    database: str = "detections"
    stage: str = "stage_objects"
    final: str = "final_objects"
    published: str = "published_objects"

    def qualify(self, table: str) -> str:
        """Return the database-qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse generation, obtained with ``Warehouse.open``. Supports one writer at a time."""

    spark: SparkSession
    root: str
    names: TableNames
    generation: int

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, names: TableNames = TableNames()
    ) -> "Warehouse":
        """Open the current generation under ``root`` and register its database and tables."""
        warehouse = cls(spark, filesystem.qualify_path(spark, root), names, 0)
        warehouse = replace(warehouse, generation=warehouse._generations.latest())
        warehouse.declare()
        return warehouse

    @property
    def staging_folder(self) -> str:
        return self._folder("staging")

    @property
    def annotated_folder(self) -> str:
        return self._folder("annotated")

    @property
    def batch_folder(self) -> str:
        return self._folder("batches")

    @property
    def report_folder(self) -> str:
        return f"{self.root}/reports"

    @property
    def stage(self) -> StageTable:
        return StageTable(
            self.spark, self._folder("stage"), self.names.qualify(self.names.stage)
        )

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, self._folder("ledger"))

    @property
    def seen_media(self) -> Snapshots:
        return Snapshots(self.spark, self._folder("seen"))

    @property
    def final(self) -> FinalTable:
        return FinalTable(self.spark, f"{self.root}/final", self.final_table)

    @property
    def final_table(self) -> str:
        return self.names.qualify(self.names.final)

    @property
    def published_view(self) -> str:
        return self.names.qualify(self.names.published)

    def declare(self) -> None:
        """Create the database and both external tables if missing, without modifying any rows."""
        database = _quote_identifier(self.names.database)
        location = quote(f"{self.root}/database")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        self._declare(self.stage.table, "csv", self.stage.folder, TABLE_OPTIONS)
        self.final.recover()
        self._declare(
            self.final_table,
            "parquet",
            self.final.folder,
            {"recursiveFileLookup": "true"},
        )
        log.info(
            "Database %s has the tables %s",
            self.names.database,
            ", ".join(self.tables()),
        )

    def tables(self) -> list[str]:
        """Return the sorted names of the tables and views in the warehouse's database."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.names.database)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def storage_of(self, table: str) -> str:
        """Return the table's file format as recorded in the catalog."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        return next(
            row.data_type.lower() for row in details if row.col_name == "Provider"
        )

    def publish(self) -> DataFrame:
        """Create or replace the published view over the stage table and return it."""
        view = self.published_view
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.stage.table}"
        )
        return self.spark.table(view)

    def next_generation(self) -> "Warehouse":
        """Create an empty generation that is hidden from readers until ``activate`` is called."""
        next_warehouse = replace(self, generation=max(self._generations.unused(), 1))
        filesystem.make_folder(self.spark, next_warehouse.stage.folder)
        return next_warehouse

    def activate(self) -> None:
        """Commit this generation as the current one, superseding all previous load state."""
        self._generations.commit(self.generation)
        self._relocate(self.stage.table, self.stage.folder)

    @property
    def _generations(self) -> filesystem.FolderSeries:
        return filesystem.FolderSeries(self.spark, self.root, "generation-")

    def _folder(self, name: str) -> str:
        return f"{self._generations.folder(self.generation)}/{name}"

    def _declare(
        self, table: str, file_format: str, folder: str, options: dict[str, str]
    ) -> None:
        if not filesystem.exists(self.spark, folder):
            filesystem.make_folder(self.spark, folder)
        if self.spark.catalog.tableExists(table):
            property_rows = self.spark.sql(
                f"SHOW TBLPROPERTIES {table} ('{_ROOT_PROPERTY}')"
            ).collect()
            if property_rows[0].value != self.root:
                raise ValueError(
                    f"{table} exists and is not part of the warehouse at {self.root}"
                )
            self._relocate(table, folder)
            return
        options_sql = ", ".join(
            f"{key} {quote(value)}" for key, value in options.items()
        )
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} ({STORED_SCHEMA})
            USING {file_format} {f"OPTIONS ({options_sql})" if options_sql else ""}
            LOCATION {quote(folder)}
            TBLPROPERTIES ('{_ROOT_PROPERTY}' = {quote(self.root)})""")

    def _relocate(self, table: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {quote(folder)}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
