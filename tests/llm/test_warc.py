import hashlib
import io
import random
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.llm.corpus import run_and_check_query, frame, random_text, table
from tests.support.compare import assert_rows
from transitlake.errors import RejectedInput, UsageError, rejecting_bad_input
from transitlake.llm import queries
from transitlake.llm.warc import read_archive, write_archive

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages() -> list[tuple]:
    rng = random.Random(10)
    duplicate_html = random_text(rng, 80)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    htmls = (
        [random_text(rng, 60) for _ in range(150)]
        + [duplicate_html] * 70
        + [random_text(rng, 100_000)]
    )
    htmls += [None, "", "é" * 49 + "x", "é" * 50, warc_like_html] * 2
    rng.shuffle(htmls)
    pages = [(i, f"http://example.com/é/{i}", html) for i, html in enumerate(htmls)]
    duplicate_page = (900, None, random_text(rng, 50))
    return [
        *pages,
        duplicate_page,
        duplicate_page,
        (None, None, duplicate_html),
        (None, None, None),
        (None, None, None),
    ]


def brute_force(pages: list[tuple]) -> list[tuple]:
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in first_id_by_payload
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return expected


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    pages_df = frame(spark, make_pages(), PAGES_SCHEMA)
    write_archive(pages_df, str(archive_dir), frame_bytes=4000, bundle_bytes=5000)
    return archive_dir


def test_sample_round_trip(spark, sample):
    page_columns = pq.read_table(
        f"{sample}/pages.parquet", columns=PAGES_SCHEMA.names
    ).to_pydict()
    expected = brute_force(list(zip(*page_columns.values())))
    assert_rows(run_and_check_query(spark, queries.archived_pages, sample), expected)


@pytest.mark.parametrize("pages", [make_pages(), []], ids=["odd", "empty"])
def test_duplicates_become_revisits_of_lowest_page_id(spark, tmp_path, pages):
    pq.write_table(table(pages, PAGES_SCHEMA), tmp_path / "pages.parquet")
    assert_rows(queries.archived_pages(spark, str(tmp_path)), brute_force(pages))


def test_restores_all_pages_with_unique_record_ids(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    payloads = {record.record_id: record.payload for record in records}
    restored = [
        (r.page_id, r.url, payloads[r.refers_to or r.record_id].decode())
        for r in records
    ]
    expected = [(page_id, url, html or "") for page_id, url, html in make_pages()]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    assert [uuid.UUID(record_id).version for record_id in payloads] == [8] * len(
        expected
    )


def test_bundles_are_valid_zstandard_warc_streams(archive):
    bundles = list((archive / "bundles").iterdir())
    record_count = 0
    for bundle in bundles:
        content = bundle.read_bytes()
        assert content.endswith(bytes.fromhex("b1ea928f"))
        reader = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            header = b"".join(iter(stream.readline, b"\r\n"))
            stream.read(int(re.search(rb"Content-Length: (\d+)", header)[1]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            record_count += 1
    assert len(bundles) > 3 and record_count == len(make_pages())


def test_lookup_reads_only_matching_frames_and_full_scan_detects_corruption(
    spark, tmp_path
):
    pages = [(i, "http://example.com/a b\r\n", f"page {i} " * 30) for i in range(3)]
    write_archive(
        frame(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path), frame_bytes=1
    )
    first_entry = next(
        row
        for row in pq.read_table(tmp_path / "index").to_pylist()
        if row["frame"] == 0
    )
    # Corrupt the first frame and simulate a partial bundle left by a failed task.
    bundle = tmp_path / "bundles" / first_entry["bundle"]
    bundle.write_bytes(bundle.read_bytes()[:40] + b"oops" + bundle.read_bytes()[44:])
    (tmp_path / "bundles" / "orphan.warc.zst").write_bytes(b"half")

    intact_page_ids = [(i,) for i in range(3) if i != first_entry["page_id"]]
    result_df = read_archive(
        spark, str(tmp_path), spark.createDataFrame(intact_page_ids, "page_id long")
    )
    url = "http://example.com/a%20b%0D%0A"
    assert_rows(
        result_df.select("page_id", "url"), [(*page, url) for page in intact_page_ids]
    )
    with pytest.raises(RejectedInput, match="damaged"), rejecting_bad_input():
        read_archive(spark, str(tmp_path)).collect()


def test_refuses_to_overwrite_existing_archive(spark, archive):
    with pytest.raises(UsageError):
        write_archive(frame(spark, [], PAGES_SCHEMA), str(archive))
