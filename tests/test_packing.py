"""Tests for loading synthetic downloads, with low size limits to exercise large-file handling."""

import hashlib
import io
import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand
from tests.support.compare import assert_rows
from tests.support.files import EDGE_CASE_CELLS, BOM, make_csv
from tests.support.publisher import FakePublisher
from transitlake.errors import RejectedInput
from transitlake.plans import runner
from transitlake.plans.manifest import read_manifest, write_manifest
from transitlake.sources import checksums, pieces
from transitlake.sources.delay_logs import read_delay_logs
from transitlake.sources.downloads import INDEX, binary_files
from transitlake.sources.landing import Landing
from transitlake.sources.packing import pack
from transitlake.sources.workbooks import ZIP_SIGNATURE
from transitlake.storage.folders import Folder
from transitlake.tuning import PIECE_BYTES

RNG = random.Random(0)
STOP_TIME_ROWS = [RNG.choices(EDGE_CASE_CELLS, k=9) for _ in range(120)]
LOCATIONS = [f'{number} "Élan",\r\nnorth' for number in range(1, 150)]


@pytest.fixture
def publisher() -> FakePublisher:
    fake = FakePublisher()
    fake.files["feed/stop_times.txt"] = make_csv(RNG, [["two\nlines"], *STOP_TIME_ROWS])
    fake.files["2024/log 1+2.csv"] = make_csv(RNG, [["Station"], *zip(LOCATIONS)])
    fake.files["2023/without an extension"] = fake.files.pop("2023/log.xlsx")
    return fake


@settings(deadline=None, database=None)
@given(st.booleans(), st.text('a,"\r\n', min_size=1, max_size=60), st.integers(1, 12))
def test_splits_file_only_at_record_boundaries(has_bom, text, max_bytes):
    content = BOM * has_bom + text.encode()
    splits, checksum = pieces._split_file(io.BytesIO(content), max_bytes)
    records = []
    for split in splits:
        assert split.skipped == max(len(records) - 1, 0)
        records += by_hand.parse_log_rows(content[split.start : split.end])
    assert records == by_hand.parse_log_rows(content)
    assert checksum == hashlib.sha256(content).hexdigest()


def split_incrementally(
    content: bytes, max_bytes: int, turn_bytes: int
) -> tuple[list, str]:
    splits, checksum = [pieces._FileSplit()], None
    while checksum is None:
        new_splits, checksum = pieces._split_file(
            io.BytesIO(content), max_bytes, turn_bytes, splits.pop()
        )
        splits += new_splits
    return splits, checksum


@settings(deadline=None, database=None)
@given(
    st.sampled_from([b"", BOM, ZIP_SIGNATURE]),
    st.text('a,"\r\n', max_size=200),
    st.integers(1, 12),
    st.integers(1, 40),
)
def test_incremental_splits_and_checksum_match_single_pass(
    prefix, text, max_bytes, turn_bytes
):
    content = prefix + text.encode()
    splits, _ = pieces._split_file(io.BytesIO(content), max_bytes)
    checksum = hashlib.sha256(content).hexdigest()
    assert split_incrementally(content, max_bytes, turn_bytes) == (splits, checksum)


def test_checksum_includes_oversized_record(monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_UNCUT_BYTES", 30)
    content = b'Line\n1\n"' + b"2\n" * 100
    splits, checksum = split_incrementally(content, 10, 20)
    assert [(split.start, split.end) for split in splits] == [(0, 7), (7, len(content))]
    assert checksum == hashlib.sha256(content).hexdigest()


def test_rejects_file_modified_between_passes():
    splits, _ = pieces._split_file(io.BytesIO(b"Line\n12345\n6\n"), 8, 8)
    with pytest.raises(
        RejectedInput, match="log.csv has changed while it was checksummed"
    ):
        pieces._split_file(io.BytesIO(b"Line\n92345\n6\n"), 8, 8, splits[-1], "log.csv")


def test_non_resumable_checksum_is_computed_in_one_pass(monkeypatch):
    monkeypatch.setattr(checksums, "_openssl", lambda: None)
    content = b"Line\n" + b"1\n" * 100
    splits, checksum = pieces._split_file(io.BytesIO(content), 10, 20)
    assert (splits[-1].end, checksum) == (
        len(content),
        hashlib.sha256(content).hexdigest(),
    )


def test_no_task_reads_entire_large_file(spark, monkeypatch, tmp_path):
    logs = {
        f"{count}.csv": b"Station\n" + b'"two\nlines"\n' * count for count in (100, 300)
    }
    root = Folder.at(spark, tmp_path)
    metrics_path = tmp_path / "bytes by task"
    (tmp_path / "logs").mkdir()
    for name, content in logs.items():
        (tmp_path / "logs" / name).write_bytes(content)

    def track_bytes_read(batches, **limits):
        read_sizes = []

        class TrackedFile(io.FileIO):
            def read(self, size):
                read_sizes.append(len(chunk := super().read(size)))
                return chunk

        with pytest.MonkeyPatch.context() as task_patch:
            task_patch.setattr(
                pieces, "_open", lambda uri: TrackedFile(uri.removeprefix("file:"))
            )
            yield from pieces._find_cuts(batches, **limits)
        with metrics_path.open("a") as metrics_file:
            metrics_file.write(f"{sum(read_sizes)}\n")

    monkeypatch.setattr(pieces, "_find_cuts", track_bytes_read)
    files_df = pieces.split_large_files(
        binary_files(spark, root, root.child("logs").uri), 100
    )
    assert_rows(
        files_df.select("name", "piece.size", "piece.checksum").distinct(),
        [
            (name, len(log), hashlib.sha256(log).hexdigest())
            for name, log in logs.items()
        ],
    )
    assert max(map(int, metrics_path.read_text().split())) < 900


def test_uses_native_concat_when_file_system_supports_it(spark, tmp_path):
    staging = Folder.at(spark, tmp_path).fresh("drafts")
    target = tmp_path / "gtfs" / "stops.txt"
    for name in "ab":
        staging.create_text(name, f"{name}\n")
    assert not staging.concatenate(["b", "a"], str(target)) and not target.exists()
    # The raw local file system has no checksum files, so it supports concat like HDFS.
    assert replace(staging, _files=staging._files.getRaw()).concatenate(
        ["b", "a"], str(target)
    )
    assert target.read_text() == "b\na\n"


@pytest.mark.parametrize(
    ("max_bytes", "is_packed"), [(600, True), (600, False), (10**9, True)]
)
def test_split_size_does_not_affect_rows_or_manifest(
    spark, configure, warehouse, publisher, tmp_path, max_bytes, is_packed
):
    configure({PIECE_BYTES.key: max_bytes})
    download_dir = publisher.download_to(tmp_path / "new downloads")
    landing = Landing.from_files(spark, download_dir)
    if is_packed:
        pack(spark, download_dir, str(tmp_path / "packed"))
        landing = Landing.from_tables(spark, str(tmp_path / "packed"))
    for stage in ("ingest", "bronze"):
        runner.run(warehouse, landing, stage=stage, years=[2023, 2024])

    checksums = [
        (
            str(file.relative_to(download_dir)),
            hashlib.sha256(file.read_bytes()).hexdigest(),
        )
        for file in Path(download_dir).glob("*/*/*")
    ]
    assert_rows(read_manifest(warehouse).select("path", "checksum"), checksums)
    assert_rows(
        warehouse.table("bronze.stop_times").drop("_ingested_at"), STOP_TIME_ROWS
    )
    delays_df = warehouse.table("bronze.delay").select("min_delay", "location")
    assert_rows(
        delays_df, [("30", None), *((None, location) for location in LOCATIONS)]
    )
    log_df = landing.logs([2023, 2024]).files.filter("year = 2024")
    assert (log_df.count() > 5) == (max_bytes == 600)
    assert_rows(
        read_delay_logs(log_df).select("record_no", "location"), enumerate(LOCATIONS, 1)
    )


def test_reports_malformed_record_number_in_split_file(
    spark, configure, warehouse, publisher, tmp_path
):
    configure({PIECE_BYTES.key: 2000})
    publisher.files["feed/stop_times.txt"] = make_csv(
        RNG, [["header"], *STOP_TIME_ROWS, ["short"], *STOP_TIME_ROWS]
    )
    with pytest.raises(
        RejectedInput, match="record 121 of gtfs/.*/stop_times.txt has 1 cells"
    ):
        runner.run(
            warehouse,
            Landing.from_files(spark, publisher.download_to(tmp_path / "new")),
        )
    assert warehouse.table("bronze.routes").isEmpty()


@pytest.mark.parametrize("is_new_process", [False, True])
def test_rejects_large_file_modified_after_ingest(
    spark, configure, warehouse, publisher, tmp_path, is_new_process
):
    configure({PIECE_BYTES.key: 2000})
    landing = Landing.from_files(spark, publisher.download_to(tmp_path / "new"))
    runner.run(warehouse, landing, stage="ingest")
    log_path = "2024/log 1+2.csv"
    publisher.files[log_path] = publisher.files[log_path].replace(b"149", b"941")
    reopened = Landing.from_files(spark, publisher.download_to(tmp_path / "new"))
    with pytest.raises(RejectedInput, match="csv has changed since it was ingested"):
        runner.run(warehouse, reopened if is_new_process else landing, stage="bronze")


def test_index_supports_any_layout_and_detects_missing_files(
    spark, warehouse, tmp_path
):
    download_dir = Path(FakePublisher({}).download_to(tmp_path))
    logs = {
        "top.csv": b"Line\n1",
        "any/where/_hidden": b"Line\n2",
        "any/empty.csv": b"",
    }
    for path, content in (logs | {"any/unlisted.csv": b"Line\n3"}).items():
        (download_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (download_dir / path).write_bytes(content)
    entries = (
        {"dataset": "delay", "resource_id": "2024", "path": path} for path in logs
    )
    (download_dir / INDEX).write_text("\n".join(map(json.dumps, entries)))

    landed_logs = Landing.from_files(spark, str(download_dir)).logs([2024])
    write_manifest(warehouse, landed_logs)
    assert_rows(read_manifest(warehouse).select("path"), zip(logs))
    assert_rows(read_delay_logs(landed_logs.files).select("route"), zip("12"))
    (download_dir / "top.csv").unlink()
    with pytest.raises(RejectedInput, match="top.csv is gone"):
        Landing.from_files(spark, str(download_dir)).logs([2024])
