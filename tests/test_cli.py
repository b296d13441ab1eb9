"""End-to-end CLI tests, from a directory of synthetic downloads to reports and queries."""

from decimal import Decimal

import pytest

from tests.support.compare import assert_rows
from tests.support.files import member
from tests.support.publisher import STOP_TIMES, FakePublisher
from tests.support.tables import write_to_inbox, records
from transitlake.cli import main
from transitlake.registry import QUERIES
from transitlake.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def downloads(tmp_path_factory) -> str:
    publisher = FakePublisher()
    publisher.files["feed/stop_times.txt"] = member("stop_times", STOP_TIMES[:1])
    publisher.files["feed/stop_times.2.txt"] = member("stop_times", STOP_TIMES[1:])
    return publisher.download_to(tmp_path_factory.mktemp("downloads"))


@pytest.fixture(scope="module")
def root(spark, downloads, tmp_path_factory) -> str:
    """Return the warehouse root after an all-years run followed by a default run."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["run", warehouse_dir, "--downloads", downloads, "--all-years"]) == 0
    assert main(["run", warehouse_dir, "--downloads", downloads]) == 0
    return warehouse_dir


def printed_rows(capsys) -> list[list[str]]:
    lines = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines]


def test_report(root, capsys):
    assert main(["report", root]) == 0
    output_rows = printed_rows(capsys)
    assert ["1.50", "2"] in output_rows
    assert ["1", "a", "1", "NULL", "2"] in output_rows
    assert ["15.00", "3"] in output_rows


def test_sql(root, capsys):
    statement = "SELECT DISTINCT _year, _source_path FROM bronze.delay ORDER BY _year"
    assert main(["sql", root, statement]) == 0
    assert printed_rows(capsys)[1:] == [
        ["2023", "delay/resource_id=2023/log.xlsx"],
        ["2024", "delay/resource_id=2024/log 1+2.csv"],
    ]


def test_named_query_writes_parquet_output(spark, root, tmp_path):
    output = str(tmp_path / "result")
    assert main(["query", root, "delay_vs_schedule", "--output", output]) == 0
    expected = [
        ("1", "a", 2, Decimal("20.00"), 2, 100.0),
        ("9", None, 1, Decimal("5.00"), None, None),
    ]
    assert_rows(spark.read.parquet(output), expected)


def test_query_with_landing_files_does_not_modify_warehouse(spark, root, tmp_path):
    publisher = FakePublisher()
    landing = str(tmp_path / "landing")
    output = str(tmp_path / "result")
    publisher.files["2024/late.csv"] = b"Line,Delay\n2,8\n"
    assert main(["pack", publisher.download_to(tmp_path), landing]) == 0
    before = Warehouse(spark, root).describe("bronze.delay")
    assert (
        main(["query", root, "refresh_run", "--landing", landing, "--output", output])
        == 0
    )
    refreshed_df = spark.read.parquet(output).select(
        "route", "delay_records", "matched"
    )
    assert_rows(refreshed_df, [("1", 2, True), ("2", 1, True), ("9", 1, False)])
    assert Warehouse(spark, root).describe("bronze.delay") == before


def test_superseded_lists_tables_from_first_run(root, capsys):
    assert main(["superseded", root]) == 0
    assert "tables/gold.avg_delay-" in capsys.readouterr().out


def test_queries_lists_every_query_with_summary(capsys):
    assert main(["queries"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(QUERIES)
    assert all(summary.endswith(".") for summary in summaries.values())
    assert main(["queries", "nearby_stops"]) == 0
    assert "250 metres" in capsys.readouterr().out


def test_readme_lists_every_query(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text("utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_missing_layer_is_reported_without_traceback(spark, tmp_path, caplog):
    assert main(["report", str(tmp_path)]) == 1
    assert "there is no gold layer" in caplog.text


def test_streaming_alerts(spark, root, tmp_path):
    delays = records("route report_date min_delay", *[("2", "2024-01-01", "30")] * 3)
    assert (
        main(
            [
                "stream",
                root,
                "severe-alerts",
                write_to_inbox(tmp_path, "raw_delay", delays),
            ]
        )
        == 0
    )
    alerts_df = Warehouse(spark, root).table("gold.severe_delay_alerts")
    assert_rows(alerts_df.select("route", "gtfs_route_id"), [("2", "b")])


def test_streaming_file_ingestion_and_compaction(spark, downloads, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    inbox = tmp_path / "inbox"
    for file in FakePublisher().landed_files("delay"):
        write_to_inbox(inbox, "delay_files", [file])
    source_args = [
        "--downloads",
        downloads,
        "--years",
        "2023",
        "2024",
        "--files-per-batch",
        "1",
    ]
    assert main(["stream", warehouse_dir, "load-files", str(inbox), *source_args]) == 0
    assert main(["compact", warehouse_dir, "bronze.delay"]) == 0
    bronze_df = Warehouse(spark, warehouse_dir).table("bronze.delay")
    assert_rows(bronze_df.groupBy("_year").count(), [(2023, 1), (2024, 2)])
