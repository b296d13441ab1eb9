"""Select the resources to load from the publisher's catalog."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    lower,
    min_by,
    regexp_extract,
    sort_array,
    struct,
    upper,
    when,
)

from transitlake.errors import rejecting_bad_input

FEED = "gtfs"
DELAY = "delay"

DEFAULT_YEARS = (2024,)
ALL_YEARS = tuple(range(2014, 2026))

NO_ARCHIVE_MESSAGE = "the catalog lists no schedule archive"

_IS_ARCHIVE = f"dataset = '{FEED}' AND format = 'ZIP'"


class LogNames(NamedTuple):
    """A publisher's naming convention for delay logs: one per past year, then a rolling log."""

    yearly_prefix: str = "bus-delay-data-"
    rolling: str = "Bus Delay Data since 2025.csv"
    rolling_year: int = 2025

    def year_of(self, name: Column) -> Column:
        """Derive a log's year by matching its full name. Only the rolling log is case-sensitive."""
        digits = regexp_extract(name, r"\d{4}\z", 0)
        is_yearly = lower(name) == concat(lit(self.yearly_prefix.lower()), digits)
        year = when(is_yearly, digits.try_cast("int"))
        return year.when(name == self.rolling, self.rolling_year)


class Resource(NamedTuple):
    """A selected catalog entry. Only delay logs have a `year`."""

    dataset: str
    year: int | None
    resource_id: str
    name: str | None
    format: str
    url: str | None
    last_modified: str | None


RESOURCE_COLUMNS = Resource._fields


def resources(catalog_df: DataFrame, names: LogNames = LogNames()) -> DataFrame:
    """Return every catalog resource with its `pos`, uppercase format and, for logs, its year."""
    return catalog_df.withColumns(
        {
            "year": when(col("dataset") == DELAY, names.year_of(col("name"))),
            "format": coalesce(upper("format"), lit("")),
        }
    ).select("pos", *RESOURCE_COLUMNS)


def archives(resources_df: DataFrame) -> DataFrame:
    """Return the schedule archives in catalog order."""
    return resources_df.filter(_IS_ARCHIVE).orderBy("pos", "resource_id").drop("pos")


def yearly_logs(
    resources_df: DataFrame, years: Sequence[int], first_listed: bool = False
) -> DataFrame:
    """Return one delay log for each of `years` found in the catalog.

    A republished year appears again later in the catalog, so the last entry is used by default.
    Set `first_listed` to select the original entries instead.
    """
    logs_df = resources_df.filter(col("year").isin(list(years)))
    return _first_resource_per_year(logs_df, "pos" if first_listed else "-pos")


def select_resources(resources_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Select the resources to load: the first archive (null year) and the `yearly_logs`."""
    candidates_df = resources_df.filter(
        expr(_IS_ARCHIVE) | col("year").isin(list(years))
    )
    return _first_resource_per_year(candidates_df, "if(year IS NULL, pos, -pos)")


def build_load_plan(
    resources_df: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return the selected resources numbered by `plan_pos`: the archive, then the logs by year.

    If there is no archive, the job that evaluates the plan fails.
    """
    entry = struct("year", struct(*RESOURCE_COLUMNS).alias("resource"))
    has_archive = f"get(entries, 0).resource.dataset = '{FEED}'"
    return (
        select_resources(resources_df, years)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            f"posexplode(if({has_archive}, entries, raise_error('{NO_ARCHIVE_MESSAGE}')))"
        )
        .selectExpr("pos + 1 AS plan_pos", "col.resource.*")
    )


def collect_resources(selected_df: DataFrame) -> list[Resource]:
    """Collect the selected resources once, so every step of a run sees the same selection.

    There is one row per year or per load attempt, regardless of the number of files.
    """
    with rejecting_bad_input():
        return [
            Resource(*row) for row in selected_df.select(*RESOURCE_COLUMNS).collect()
        ]


def _first_resource_per_year(candidates_df: DataFrame, order_by: str) -> DataFrame:
    first = min_by(struct(*RESOURCE_COLUMNS), expr(f"struct({order_by}, resource_id)"))
    return (
        candidates_df.groupBy("year").agg(first.alias("resource")).select("resource.*")
    )
