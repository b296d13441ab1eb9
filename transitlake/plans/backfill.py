"""Backfill historical years concurrently with routine reloads."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, expr, length, lit

from transitlake.concurrency import run_concurrently
from transitlake.functions.numeric import sum_or_zero
from transitlake.plans import bronze
from transitlake.schemas import DELAY_COLUMNS, FEED_COLUMNS
from transitlake.sources.delivery import Delivery
from transitlake.storage.warehouse import TableChange, Warehouse


def reload_concurrently(
    warehouse: Warehouse, archive: Delivery, *logs: Delivery
) -> None:
    """Reload the feed and each set of delay years concurrently, using independent writers.

    The writers share only the warehouse storage. Each commits atomically, whether or not the
    others succeed. The first failure is raised after all writers have finished.
    """

    def build_delay_changes(delivery: Delivery) -> list[TableChange]:
        return bronze.delay_changes(delivery.require_files())

    def publish_changes(build_changes: Callable[[], list[TableChange]]) -> None:
        Warehouse(warehouse.spark, warehouse.root.uri).publish(build_changes())

    builders = [
        partial(bronze.feed_group, archive),
        *(partial(build_delay_changes, delivery) for delivery in logs),
    ]
    for future in run_concurrently(warehouse.spark, publish_changes, builders):
        future.result()


def bronze_volumes(warehouse: Warehouse) -> DataFrame:
    """Count `rows` and source `chars` per feed table and delay year, reading a single release."""

    def volume_aggregates(columns: Sequence[str]) -> list[Column]:
        char_count = sum_or_zero(length(concat_ws("", *columns)))
        return [count("*").alias("rows"), char_count.alias("chars")]

    delays, *feed_dfs = warehouse.tables(
        *(f"bronze.{name}" for name in ("delay", *FEED_COLUMNS))
    )
    delays_by_year = delays.groupBy(
        lit("delay").alias("table_name"), expr("string(_year) AS scope")
    )
    feed_volumes = (
        df.agg(lit(name), lit("all"), *volume_aggregates(columns))
        for df, (name, columns) in zip(feed_dfs, FEED_COLUMNS.items())
    )
    return reduce(
        DataFrame.union,
        feed_volumes,
        delays_by_year.agg(*volume_aggregates(DELAY_COLUMNS)),
    )
