"""Tests for resource selection and load planning against a synthetic catalog."""

import pytest

from tests.support.compare import assert_rows
from tests.support.files import make_catalog_entry
from tests.support.tables import make_input_df
from transitlake.errors import RejectedInput
from transitlake.sources import catalog
from transitlake.sources.landing import Landing

CATALOG_ENTRIES = [
    make_catalog_entry("padded format", "gtfs", 0, "Maps", "ZIP "),
    make_catalog_entry("no format", "gtfs", 1, None, None),
    make_catalog_entry("later archive", "gtfs", 3, "Draft", "ZIP"),
    make_catalog_entry("archive", "gtfs", 2, "bus-delay-data-2020", "zip"),
    make_catalog_entry("bundle", "delay", 0, "All years", "ZIP"),
    make_catalog_entry("original", "delay", 1, "bus-delay-data-2019", "XLSX"),
    make_catalog_entry("republished", "delay", 7, "BUS-DELAY-DATA-2019", None),
    make_catalog_entry("earlier year", "delay", 8, "bus-delay-data-2015", "csv"),
    make_catalog_entry("out of scope", "delay", 2, "bus-delay-data-2013", "CSV"),
    make_catalog_entry("padded name", "delay", 3, "bus-delay-data-2016 ", "CSV"),
    make_catalog_entry(
        "name with line end", "delay", 4, "bus-delay-data-2017\n", "CSV"
    ),
    make_catalog_entry("copy", "delay", 5, "copy of bus-delay-data-2018", "CSV"),
    make_catalog_entry("rolling", "delay", 6, "Bus Delay Data since 2025.csv", "CSV"),
    make_catalog_entry(
        "rolling in other case", "delay", 9, "bus delay data since 2025.csv", "CSV"
    ),
    make_catalog_entry("unnamed", "delay", 10, None, "CSV"),
]


def resources(spark, entries=CATALOG_ENTRIES, names=catalog.LogNames()):
    return catalog.resources(make_input_df(spark, "catalog_resources", entries), names)


def test_load_plan_for_all_years(spark):
    plan_df = catalog.build_load_plan(resources(spark), catalog.ALL_YEARS)
    assert_rows(
        plan_df.select("plan_pos", "year", "resource_id", "format"),
        [
            (1, None, "archive", "ZIP"),
            (2, 2015, "earlier year", "CSV"),
            (3, 2019, "republished", ""),
            (4, 2025, "rolling", "CSV"),
        ],
    )


def test_skips_years_without_logs(spark):
    assert_rows(
        catalog.build_load_plan(resources(spark)).select("resource_id"), [("archive",)]
    )


def test_supports_custom_log_names(spark):
    names = catalog.LogNames("Copy of bus-delay-data-", "All years", 2030)
    logs_df = catalog.yearly_logs(resources(spark, names=names), [2018, 2019, 2030])
    assert_rows(
        logs_df.select("year", "resource_id"), [(2018, "copy"), (2030, "bundle")]
    )


def test_rejects_plan_without_schedule_archive(spark):
    non_archive_entries = [
        entry for entry in CATALOG_ENTRIES if "archive" not in entry["resource_id"]
    ]
    with pytest.raises(RejectedInput, match="no schedule archive"):
        catalog.collect_resources(
            catalog.build_load_plan(
                resources(spark, non_archive_entries), catalog.ALL_YEARS
            )
        )
    landing = Landing(lambda table: make_input_df(spark, table, non_archive_entries))
    with pytest.raises(RejectedInput, match="no schedule archive"):
        landing.planned(catalog.ALL_YEARS)
