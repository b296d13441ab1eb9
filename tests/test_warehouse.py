"""Tests for atomic publishing of table groups and snapshot isolation for readers."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support.compare import assert_rows
from tests.support.tables import frame
from transitlake.concurrency import run_concurrently
from transitlake.errors import MissingStage, RejectedInput, UsageError
from transitlake.plans.layers import LAYERS, create_layers, reset_layers
from transitlake.storage.folders import Folder
from transitlake.storage.releases import Releases
from transitlake.storage.scratch import save
from transitlake.storage.views import register_views
from transitlake.storage.warehouse import TableChange, Warehouse


def make_numbers_df(spark, *values: int):
    return frame(spark, "n int", [(value,) for value in values]).coalesce(1)


def make_failing_df(spark):
    return spark.range(1).select(raise_error("bad row").cast("int").alias("n"))


def make_partitioned_change(spark, *rows: tuple, **options) -> TableChange:
    return TableChange(
        "gold.t", frame(spark, "year int, n int", rows).coalesce(1), "year", **options
    )


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_failed_group_rolls_back_and_earlier_groups_stay_committed(spark, warehouse):
    warehouse.publish(
        [
            TableChange("gold.b", make_numbers_df(spark, 1)),
            TableChange("gold.c", make_numbers_df(spark, 1)),
        ]
    )
    with pytest.raises(RejectedInput, match="bad row"):
        warehouse.publish(
            [TableChange("gold.a", make_numbers_df(spark, 2))],
            [
                TableChange("gold.b", make_numbers_df(spark, 2)),
                TableChange("gold.c", make_failing_df(spark)),
            ],
            [TableChange("gold.d", make_numbers_df(spark, 2))],
        )
    reopened = Warehouse(spark, warehouse.root.uri)
    assert {name: reopened.table(f"gold.{name}").first().n for name in "abc"} == dict(
        a=2, b=1, c=1
    )
    assert not reopened.has_table("gold.d")
    assert reopened.superseded_folders() == []


def test_reader_keeps_snapshot_after_overwrite_and_reset(spark, warehouse):
    first_write = warehouse.publish(
        [TableChange("gold.t", make_numbers_df(spark, 1, 1))]
    )["gold.t"]
    snapshot_df = warehouse.table("gold.t")
    warehouse.publish([TableChange("gold.t", make_numbers_df(spark, 2))])
    assert_rows(warehouse.table("gold.t"), [(2,)])
    assert warehouse.superseded_folders() == [first_write.folder.uri]
    reset_layers(warehouse)
    assert_rows(snapshot_df, [(1,), (1,)])
    assert warehouse.table_names("gold") == []


def test_partition_overwrite_rewrites_only_selected_years(spark, warehouse):
    warehouse.publish(
        [make_partitioned_change(spark, (2019, 1), (2020, 1), (2021, 1), (2021, 1))]
    )
    original_files = warehouse.table("gold.t", years=[2019]).inputFiles()
    write_result = warehouse.publish(
        [make_partitioned_change(spark, (2021, 2), years=[2020, 2021])]
    )["gold.t"]
    assert write_result.rows_by_year == {2020: 0, 2021: 1}
    assert_rows(warehouse.table("gold.t"), [(2019, 1), (2021, 2)])
    assert warehouse.table("gold.t", years=[2019]).inputFiles() == original_files


def test_compaction_preserves_rows_partitions_and_marks(spark, warehouse):
    for n in range(3):
        warehouse.publish(
            [make_partitioned_change(spark, (2019, n), (2020, n), append=True)],
            marks={"last": n},
        )
    warehouse.compact("gold.t")
    metadata = warehouse.describe("gold.t")
    assert (sorted(metadata.folders.values()), metadata.marks) == (
        [2019, 2020],
        {"last": 2},
    )
    assert_rows(
        warehouse.table("gold.t"),
        [(year, n) for year in (2019, 2020) for n in range(3)],
    )


def test_partition_overwrite_rejects_unpartitioned_table(spark, warehouse):
    warehouse.publish(
        [TableChange("gold.t", make_partitioned_change(spark, (2019, 1)).rows)]
    )
    with pytest.raises(UsageError, match="split by year"):
        warehouse.publish([make_partitioned_change(spark, (2019, 2), years=[2019])])
    assert_rows(warehouse.table("gold.t"), [(2019, 1)])


def test_copied_warehouse_is_self_contained(spark, warehouse, tmp_path):
    warehouse.publish([make_partitioned_change(spark, (2019, 1))])
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(local_path(warehouse.root.uri), tmp_path / "copy"))
    )
    (file_uri,) = warehouse_copy.table("gold.t").inputFiles()
    assert local_path(file_uri).is_relative_to(tmp_path / "copy")
    assert warehouse_copy.superseded_folders() == []


def test_create_layers_preserves_existing_rows(spark, warehouse):
    warehouse.publish([TableChange("bronze.routes", make_numbers_df(spark, 1))])
    create_layers(warehouse)
    assert_rows(warehouse.table("bronze.routes"), [(1,)])


def test_errors_name_missing_layer_or_table(spark, warehouse):
    with pytest.raises(MissingStage, match="gold.t hasn't been built"):
        warehouse.table("gold.t")
    with pytest.raises(MissingStage, match="no platinum layer"):
        warehouse.publish([TableChange("platinum.t", make_numbers_df(spark, 1))])


def test_conflicting_commit_retries_on_latest_release(spark, tmp_path):
    writer, other_writer = (Releases(Folder.at(spark, str(tmp_path))) for _ in range(2))

    def update_with_conflict(release):
        other_writer.update(lambda other_release: other_release.create(["theirs"], {}))
        release.create(["ours"], {})

    writer.update(update_with_conflict)
    assert other_writer.newest().layers == ["theirs", "ours"]


def test_independent_concurrent_writers_lose_no_commits(spark, tmp_path):
    def commit_many(writer_id: int) -> None:
        releases = Releases(Folder.at(spark, str(tmp_path)))
        for commit_no in range(40):
            releases.update(
                lambda release: release.create([f"{writer_id}-{commit_no}"], {})
            )

    assert not any(
        future.exception() for future in run_concurrently(spark, commit_many, range(4))
    )
    assert len(Releases(Folder.at(spark, str(tmp_path))).newest().layers) == 160


@pytest.mark.parametrize(("append", "expected"), [(True, [1, 2]), (False, [2])])
def test_compaction_preserves_concurrent_write(spark, warehouse, append, expected):
    class ConcurrentWriteWarehouse(Warehouse):
        def _write(self, change):
            warehouse.publish(
                [TableChange("gold.t", make_numbers_df(spark, 2), append=append)]
            )
            return super()._write(change)

    warehouse.publish([TableChange("gold.t", make_numbers_df(spark, 1))])
    ConcurrentWriteWarehouse(spark, warehouse.root.uri).compact("gold.t")
    assert_rows(warehouse.table("gold.t"), zip(expected))


def test_tiered_compaction_limits_folder_count_and_avoids_rewriting_old_data(
    spark, warehouse
):
    history = []
    for number in range(11):
        warehouse.publish(
            [TableChange("gold.t", make_numbers_df(spark, number), append=True)]
        )
        warehouse.compact_in_tiers("gold.t", 3)
        history.append(warehouse.describe("gold.t").writes())
    assert list(map(len, history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert len({writes[0] for writes in history[2:8]}) == 1
    assert_rows(warehouse.table("gold.t"), zip(range(11)))


def test_views_reflect_published_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a team's warehouse"))
    create_layers(warehouse)
    warehouse.publish([make_partitioned_change(spark, (2019, 1), (2020, 2))])
    register_views(warehouse, LAYERS)
    assert_rows(spark.sql("SELECT * FROM gold.t"), [(2019, 1), (2020, 2)])
    assert spark.table("bronze.delay").dtypes == warehouse.table("bronze.delay").dtypes
    assert spark.table("bronze.delay").isEmpty()
    reset_layers(warehouse)
    register_views(warehouse, ["gold"])
    assert not spark.catalog.tableExists("gold.t")


def test_intermediate_results_are_saved_to_shared_checkpoint_dir(spark):
    saved = save(make_numbers_df(spark, 1, 2), total=F.sum("n"))
    folder = local_path(saved.folder.uri)
    assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert saved.metrics == {"count": 2, "total": 3}
    saved.discard()
    assert not folder.exists()
