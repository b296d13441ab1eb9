"""Tests for streaming jobs across restarts, crashes and resets."""

from datetime import date
from decimal import Decimal
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import by_hand
from tests.support.compare import assert_rows
from tests.support.tables import write_to_inbox, make_input_df, records
from transitlake.plans.layers import reset_layers
from transitlake.schemas import DELAY_COLUMNS, DELAY_LINEAGE
from transitlake.sources.catalog import ALL_YEARS
from transitlake.sources.landing import Landing
from transitlake.sources.tables import read_inbox_stream
from transitlake.storage.warehouse import Warehouse
from transitlake.streaming import delays
from transitlake.streaming.sinks import catch_up
from transitlake.tuning import MERGE_FAN_IN


@pytest.fixture
def feed(spark, warehouse, tmp_path, configure):
    """Return a helper that writes (route, date, delay) rows and reruns a job until caught up."""
    configure({"spark.sql.shuffle.partitions": 2})

    def run(job, *new_rows: tuple) -> None:
        delay_records = records(
            "route report_date min_delay time", *((*row, "8:00") for row in new_rows)
        )
        inbox = write_to_inbox(tmp_path / "inbox", "raw_delay", delay_records)
        reopened = Warehouse(spark, warehouse.root.uri)
        catch_up(job(read_inbox_stream(spark, inbox, "raw_delay"), reopened))

    return run


@pytest.mark.parametrize("crash_after_publishing", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "measure", "expected"),
    [
        (delays.route_means, delays.AVG_DELAY_BY_ROUTE, "total_minutes", [(19,), (7,)]),
        (
            delays.distinct_records,
            delays.DISTINCT_RECORDS,
            "min_delay",
            [(5,), (9,), (7,)],
        ),
    ],
)
def test_batch_replay_is_idempotent(
    feed, warehouse, monkeypatch, job, table, measure, expected, crash_after_publishing
):
    publish = Warehouse.publish

    def failing_publish(*args, **kwargs):
        if crash_after_publishing:
            publish(*args, **kwargs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", failing_publish)
        feed(job, ("1", "2024-01-02", "5"), ("2", "2024-01-02", "7"))
    feed(job, ("1 ELM", "1/2/2024", " 5"), ("1", "2024-01-02", "9"))
    assert_rows(warehouse.table(table).select(measure), expected)


def test_alert_fires_once_on_third_severe_delay(spark, feed, warehouse):
    columns = "route_id route_short_name route_long_name"
    routes = records(columns, ("b", "1", "Ash"), ("a", "1", "Fir"), ("a", "2", " Elm"))
    job = partial(
        delays.severe_alerts, raw_routes=make_input_df(spark, "raw_routes", routes)
    )
    severe = ("1", "2024-01-02", "30")
    alert = ("1", date(2024, 1, 2), "a", "Elm")
    feed(job, severe, severe, ("1", "2024-01-02", "29"), ("1", "2025-06-01", "30"))
    assert_rows(warehouse.table(delays.ALERTS), [])
    feed(job, severe)
    assert_rows(warehouse.table(delays.ALERTS), [alert])
    feed(job, severe, severe, severe)
    assert_rows(warehouse.table(delays.ALERTS), [alert])


def test_alert_batches_append_without_reading_table_and_are_compacted(
    spark, feed, warehouse, configure, monkeypatch
):
    configure({MERGE_FAN_IN.key: 2})
    job = partial(
        delays.severe_alerts, raw_routes=make_input_df(spark, "raw_routes", [])
    )
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "table")
        for route in "12":
            feed(job, *[(route, "2024-01-02", "30")] * 4)
    assert_rows(warehouse.table(delays.ALERTS).select("route"), zip("12"))
    assert len(warehouse.describe(delays.ALERTS).folders) == 1


def test_state_store_defaults_to_rocksdb(spark, feed, configure, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({provider_key: spark.conf.get(provider_key)})
    spark.conf.unset(provider_key)
    feed(delays.distinct_records, ("1", "2024-01-02", "5"))
    (first_offset_file,) = tmp_path.glob("warehouse/streams/*/offsets/0")
    assert "RocksDBStateStoreProvider" in first_offset_file.read_text()
    assert spark.conf.get(provider_key, None) is None


def test_streaming_load_matches_batch_load_after_crash(
    spark, sample, warehouse, tmp_path, monkeypatch
):
    publish = Warehouse.publish

    def failing_publish(*args, **kwargs):
        publish(*args, **kwargs)
        raise OSError("lost the cluster")

    def run(new_files: list[dict]) -> None:
        inbox = write_to_inbox(tmp_path / "inbox", "delay_files", new_files)
        logs = Landing.from_tables(spark, sample).chosen_logs(ALL_YEARS)
        catch_up(
            delays.load_files(
                read_inbox_stream(spark, inbox, "delay_files"), warehouse, logs
            )
        )

    files = by_hand.table(sample, "delay_files")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", failing_publish)
        run(files[::2])
    run(files[1::2])
    columns = [*DELAY_COLUMNS, *DELAY_LINEAGE]
    expected = by_hand.expected_bronze_delays(sample, by_hand.logs_by_year(sample))
    assert_rows(
        warehouse.table("bronze.delay")[columns], map(itemgetter(*columns), expected)
    )


def test_stream_uses_new_checkpoint_after_reset(feed, warehouse):
    feed(delays.route_means, ("1", None, "5"))
    reset_layers(warehouse)
    feed(delays.route_means, ("2", None, "7"))
    expected = [("1", 1, 5, Decimal("5.00")), ("2", 1, 7, Decimal("7.00"))]
    assert_rows(warehouse.table(delays.AVG_DELAY_BY_ROUTE), expected)
    (old_checkpoint,) = (
        uri for uri in warehouse.superseded_folders() if "/streams/" in uri
    )
    assert old_checkpoint != warehouse.checkpoint_of(delays.AVG_DELAY_BY_ROUTE)
