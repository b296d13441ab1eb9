"""A layered warehouse of Parquet tables with atomic multi-table commits.

A failed overwrite in Spark loses the old table, and multiple tables can't be swapped atomically.
Each new version is therefore written to a new folder, and a release referencing those folders is
committed only once the whole group is written. Published files are never modified or deleted, so
a DataFrame keeps reading the snapshot it was created from.

Any number of jobs may read and write concurrently. Each release builds on the previous one, so
writes are serializable as long as no writer derives its rows from a table that another is
modifying.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from transitlake.concurrency import run_concurrently
from transitlake.errors import UsageError
from transitlake.storage.folders import Folder, FreshFolder
from transitlake.storage.releases import (
    TABLE_FOLDER,
    YEAR_FOLDER,
    Release,
    Releases,
    StoredTable,
    get_layer,
    write_of,
)
from transitlake.storage.scratch import create_scratch_folder, write_with_metrics

_CHECKPOINT_KEY = "stream checkpoint"
# Schedule feed CSV dialect: quotes are doubled, nothing is trimmed, and only `""` is an empty string.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS | _PRESERVE_WHITESPACE_OPTIONS}
_READ_OPTIONS = {"csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": "\uffff"}}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """New rows for one table, named as `layer.table`. By default they overwrite the whole table.

    `year_column` partitions the rows by year, and `years` limits the overwrite to those partitions,
    truncating any that has no new rows. `append` retains all existing rows.
    `sources` fingerprints are retained until the rows they describe change again.
    """

    table: str
    rows: DataFrame
    year_column: str | None = None
    years: Sequence[int] | None = None
    append: bool = False
    file_format: str = "parquet"
    sources: Mapping[str, int | None] = field(default_factory=dict)

    def keeps(self, year: int | None) -> bool:
        return self.append or (self.years is not None and year not in self.years)


@dataclass(frozen=True)
class MultiTableChange:
    """A full overwrite of several tables in one job.

    `table` gives each row's target table, and `columns` maps each table to its columns.
    """

    rows: DataFrame
    table: Column
    columns: Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class WrittenChange:
    """A change that has been written to storage, with its row counts."""

    change: TableChange
    folder: FreshFolder
    rows: int
    rows_by_year: dict[int, int]
    is_shared: bool = False

    def __str__(self) -> str:
        years = ", ".join(
            f"{year}: {count}" for year, count in self.rows_by_year.items()
        )
        return f"{self.rows} rows to {self.change.table}" + (
            f" ({years})" if years else ""
        )

    def filled_folders(self, root: Folder) -> dict[str, int | None]:
        """Map each written data folder to its partition year, or None if it has none."""
        path = root.path_to(self.folder)
        if self.rows == 0 and self.change.file_format != "csv":
            return {}
        if self.is_shared:
            return {f"{path}/{TABLE_FOLDER}={self.change.table}": None}
        if self.change.year_column is None:
            return {path: None}
        partitions = {
            name: name.partition("=")[2] for name in self.folder.names() if "=" in name
        }
        return {
            f"{path}/{name}": int(year) if year.lstrip("-").isdigit() else None
            for name, year in partitions.items()
        }

    def add_to(
        self, release: Release, root: Folder, marks: Mapping[str, int | str]
    ) -> None:
        change = self.change
        schema = change.rows.schema.toNullable().toDDL()
        existing = release.tables.get(change.table, StoredTable(schema))
        retained_folders = {
            path: year for path, year in existing.folders.items() if change.keeps(year)
        }
        if retained_folders and existing.year_column != change.year_column:
            raise UsageError(
                f"new rows of {change.table} must be split by year as the others are"
            )
        sources = {} if change.append else existing.sources
        retained_sources = {
            source: year for source, year in sources.items() if change.keeps(year)
        }
        release.tables[change.table] = StoredTable(
            schema,
            change.file_format,
            change.year_column,
            folders=retained_folders | self.filled_folders(root),
            marks={**existing.marks, **marks},
            sources={**retained_sources, **change.sources},
            merged=existing.merged if retained_folders else {},
        )


class Warehouse:
    """Manages the tables under one root folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self._releases = Releases(self.root.child("_releases"))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse with no layers in the shared checkpoint directory."""
        return cls(spark, create_scratch_folder(spark, "warehouse").uri)

    def layers(self) -> list[str]:
        return list(self._releases.newest().layers)

    def table_names(self, layer: str) -> list[str]:
        """Return a layer's unqualified table names, or an empty list if it doesn't exist."""
        names = self._releases.newest().tables
        return [name.partition(".")[2] for name in names if get_layer(name) == layer]

    def has_table(self, name: str) -> bool:
        return name in self._releases.newest().tables

    def describe(self, name: str) -> StoredTable:
        """Return the metadata of `layer.table`, including its schema, folders and `marks`."""
        return self._releases.newest().table(name)

    def table(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read the published rows of `layer.table`, pruning partitions to `years` if given."""
        return self._open(self.describe(name), years)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables from one release, so they are consistent despite concurrent writes."""
        release = self._releases.newest()
        return [self._open(release.table(name)) for name in names]

    def publish(
        self,
        *groups: Sequence[TableChange | MultiTableChange],
        marks: Mapping[str, int | str] | None = None,
    ) -> dict[str, WrittenChange]:
        """Write all changes concurrently, then commit each group atomically, in order.

        If a write fails, earlier groups are committed, the rest are discarded and the error is
        raised. `marks` are saved as metadata on the changed tables in the same commit as their rows.
        """
        futures = run_concurrently(self.spark, self._write, chain(*groups))
        published: dict[str, WrittenChange] = {}
        try:
            for group in groups:
                staged = [
                    written
                    for future in futures[: len(group)]
                    for written in future.result()
                ]
                del futures[: len(group)]
                self._release(staged, marks or {})
                published |= {written.change.table: written for written in staged}
        finally:
            for future in futures:
                if future.exception() is None:
                    future.result()[0].folder.discard()
        return published

    def create(self, layers: Sequence[str], schemas: Mapping[str, str]) -> None:
        """Create the given layers and tables if they don't exist. New tables are empty."""
        self._releases.update(lambda release: release.create(layers, schemas))

    def drop(self, layers: Collection[str]) -> None:
        """Drop layers with all their tables. Their files become `superseded_folders`."""
        self._releases.update(lambda release: release.drop(layers))

    def attach(self, paths: Mapping[str, str]) -> None:
        """Point the named tables at existing Parquet files without copying them."""

        def set_locations(release: Release) -> None:
            for name, path in paths.items():
                release.table(name).folders = {Folder.at(self.spark, path).uri: None}

        self._releases.update(set_locations)

    def borrow(self, source: Warehouse, names: Collection[str]) -> None:
        """Shallow-clone the named tables from another warehouse's latest release; copy no data."""
        source_release = source._releases.newest()

        def clone_tables(release: Release) -> None:
            for name in names:
                table = source_release.table(name)
                folders = {
                    source.root.resolve(path): year
                    for path, year in table.folders.items()
                }
                release.tables[name] = replace(table, folders=folders, marks={})

        self._releases.update(clone_tables)

    def checkpoint_of(self, name: str) -> str:
        """Return a table's streaming checkpoint location. A new table gets a new location."""
        new_path = self.root.path_to(self.root.fresh(f"streams/{name}"))
        self._releases.update(
            lambda release: release.table(name).marks.setdefault(
                _CHECKPOINT_KEY, new_path
            )
        )
        return self.root.resolve(self.describe(name).marks[_CHECKPOINT_KEY])

    def compact(self, name: str, writes: Collection[str] | None = None) -> None:
        """Compact the given `StoredTable.writes` (default: all) into one, leaving rows unchanged.

        Concurrent appends are preserved. If the folders are replaced meanwhile, nothing is committed.
        """
        metadata = self.describe(name)
        writes = metadata.writes() if writes is None else writes
        old_folders = {
            path: year
            for path, year in metadata.folders.items()
            if write_of(path) in writes
        }
        partition_cols = [metadata.year_column] if metadata.year_column else []
        df = self._open(replace(metadata, folders=old_folders)).hint(
            "rebalance", *partition_cols
        )
        (compacted,) = self._write(
            TableChange(
                name, df, metadata.year_column, file_format=metadata.file_format
            )
        )

        def swap_folders(release: Release) -> None:
            table = release.table(name)
            if old_folders.keys() <= table.folders.keys():
                retained_folders = {
                    path: year
                    for path, year in table.folders.items()
                    if path not in old_folders
                }
                table.folders = retained_folders | compacted.filled_folders(self.root)
                append_count = sum(table.merged.pop(write, 1) for write in writes)
                table.merged[self.root.path_to(compacted.folder)] = append_count

        self._releases.update(swap_folders)

    def compact_in_tiers(self, name: str, fan_in: int) -> None:
        """Run tiered compaction, merging the latest `fan_in` writes while their sizes are similar.

        Size is measured in appends. After n appends a table has O(log n) folders, and each row has
        been rewritten O(log n) times.
        """
        while True:
            metadata = self.describe(name)
            latest_writes = metadata.writes()[-fan_in:]
            append_counts = [metadata.merged.get(write, 1) for write in latest_writes]
            if (
                len(latest_writes) < max(fan_in, 2)
                or append_counts[0] > append_counts[-1]
            ):
                return
            self.compact(name, latest_writes)

    def superseded_folders(self) -> list[str]:
        """List folders that no table references, for a retention job to delete between runs."""
        tables = self._releases.newest().tables.values()
        referenced_paths = {write for table in tables for write in table.writes()}
        referenced_paths |= {table.marks.get(_CHECKPOINT_KEY) for table in tables}
        subdirs = ("tables", "streams")
        all_paths = (
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in self.root.child(subdir).names()
        )
        return [
            self.root.resolve(path)
            for path in all_paths
            if path not in referenced_paths
        ]

    def _open(
        self, table: StoredTable, years: Collection[int] | None = None
    ) -> DataFrame:
        paths = (
            path
            for path, year in table.folders.items()
            if years is None or year in years
        )
        folders = list(map(self.root.resolve, paths))
        options = _READ_OPTIONS.get(table.file_format, {})
        return self.spark.read.load(folders, table.file_format, table.schema, **options)

    def _write(self, change: TableChange | MultiTableChange) -> list[WrittenChange]:
        if isinstance(change, MultiTableChange):
            return self._write_split(change)
        self._releases.newest().require_layer_of(change.table)
        df, partition_by, metrics = change.rows, None, {}
        if change.year_column:
            year_col = col(change.year_column)
            df = df.withColumn(YEAR_FOLDER, year_col)
            partition_by = YEAR_FOLDER
            metrics = {
                str(year): count_if(year_col == year) for year in change.years or ()
            }
        folder = self.root.fresh(f"tables/{change.table}")
        options = _WRITE_OPTIONS.get(change.file_format, {})
        counts = write_with_metrics(
            df, folder, metrics, change.file_format, partition_by, **options
        )
        counts_by_year = {int(year): counts[year] for year in metrics}
        return [WrittenChange(change, folder, counts["count"], counts_by_year)]

    def _write_split(self, change: MultiTableChange) -> list[WrittenChange]:
        for table in change.columns:
            self._releases.newest().require_layer_of(table)
        df = change.rows.withColumn(TABLE_FOLDER, change.table)
        metrics = {
            table: count_if(col(TABLE_FOLDER) == table) for table in change.columns
        }
        folder = self.root.fresh(f"tables/{min(change.columns)}")
        counts = write_with_metrics(df, folder, metrics, partition_by=TABLE_FOLDER)
        return [
            WrittenChange(
                TableChange(table, df.select(*columns)),
                folder,
                counts[table],
                {},
                is_shared=True,
            )
            for table, columns in change.columns.items()
        ]

    def _release(
        self, group: Sequence[WrittenChange], marks: Mapping[str, int | str]
    ) -> None:
        def add_group(release: Release) -> None:
            for written in group:
                written.add_to(release, self.root, marks)

        self._releases.update(add_group)
        for written in group:
            logger.info("published %s", written)
