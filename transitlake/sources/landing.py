"""The landing zone: the publisher's catalog and the files of its resources."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transitlake.errors import RejectedInput
from transitlake.sources import catalog
from transitlake.sources.catalog import DELAY, FEED, LogNames, Resource
from transitlake.sources.delivery import Delivery
from transitlake.sources.downloads import read_downloads
from transitlake.sources.pieces import filter_first_pieces, split_large_files
from transitlake.sources.tables import FILE_TABLES, read_table


class Landing:
    """Access to `catalog_resources`, `feed_files` and `delay_files`, as defined in `schemas`.

    Each table is opened lazily and memoized, so all steps of a run see the same files.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], names: LogNames = LogNames()
    ):
        self._table = cache(open_table)
        self._names = names

    @classmethod
    def from_tables(
        cls, spark: SparkSession, folder: str, names: LogNames = LogNames()
    ) -> Landing:
        """Read landed files that were packed into the Parquet tables of a data folder."""
        return cls(partial(read_table, spark, folder), names)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        names: LogNames = LogNames(),
        catalog_df: DataFrame | None = None,
    ) -> Landing:
        """Read raw files of any size (see `downloads`). `catalog_df` overrides their catalog."""

        def open_table(name: str) -> DataFrame:
            use_override = catalog_df is not None and name not in FILE_TABLES.values()
            return catalog_df if use_override else read_downloads(spark, folder, name)

        return _Downloads(open_table, names)

    def resources(self) -> DataFrame:
        return catalog.resources(self._table("catalog_resources"), self._names)

    def paths(self, dataset: str) -> DataFrame:
        """Return the `resource_id` and `path` of each landed file without opening it."""
        return filter_first_pieces(self._table(FILE_TABLES[dataset])).select(
            "resource_id", "path"
        )

    def delivery(self, dataset: str, candidates: list[Resource]) -> Delivery:
        """Return the resources in `candidates` that belong to `dataset`, with their files."""
        resources = [resource for resource in candidates if resource.dataset == dataset]
        return Delivery(resources, self._table(FILE_TABLES[dataset]))

    def planned(self, years: Sequence[int]) -> list[Delivery]:
        """Return the deliveries to load for `years`: the schedule archive, then the delay logs."""
        selected = catalog.collect_resources(
            catalog.select_resources(self.resources(), years)
        )
        return [self._archive_among(selected), self.delivery(DELAY, selected)]

    def archive(self) -> Delivery:
        """Return the schedule archive to load. Raise if the catalog has none."""
        return self._archive_among(
            catalog.collect_resources(catalog.archives(self.resources()).limit(1))
        )

    def all_archives(self) -> list[Delivery]:
        """Return one delivery per schedule archive, in catalog order."""
        archives = catalog.collect_resources(catalog.archives(self.resources()))
        return [self.delivery(FEED, [archive]) for archive in archives]

    def chosen_logs(
        self, years: Sequence[int], first_listed: bool = False
    ) -> list[Resource]:
        """Return the latest delay log for each of `years`, or the original if `first_listed`."""
        return catalog.collect_resources(
            catalog.yearly_logs(self.resources(), years, first_listed)
        )

    def logs(self, years: Sequence[int], first_listed: bool = False) -> Delivery:
        """Return the `chosen_logs` with their files."""
        return self.delivery(DELAY, self.chosen_logs(years, first_listed))

    def all_logs(self) -> Delivery:
        """Return all delay resources in the catalog, including those outside the load plan."""
        return self.delivery(DELAY, catalog.collect_resources(self.resources()))

    def _archive_among(self, selected: list[Resource]) -> Delivery:
        archive = self.delivery(FEED, selected)
        if not archive.resources:
            raise RejectedInput(catalog.NO_ARCHIVE_MESSAGE)
        return archive


class _Downloads(Landing):
    """A landing zone that splits large files once per run, and only for selected resources."""

    def __init__(self, open_table: Callable[[str], DataFrame], names: LogNames):
        super().__init__(open_table, names)
        self._in_pieces: dict[tuple[str, ...], DataFrame] = {}

    def delivery(self, dataset: str, candidates: list[Resource]) -> Delivery:
        unsplit = super().delivery(dataset, candidates)
        ids = sorted(resource.resource_id for resource in unsplit.resources)
        if (cache_key := (dataset, *ids)) not in self._in_pieces:
            selected_files = unsplit.landed.filter(col("resource_id").isin(ids))
            self._in_pieces[cache_key] = split_large_files(selected_files)
        return Delivery(unsplit.resources, self._in_pieces[cache_key])
