"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed for random access.

An archive is a folder containing `bundles` and a Parquet `index` that maps each record id to its
bundle, frame and offset in that frame. Each task attempt writes uniquely named bundles, and only
committed attempts are indexed, so orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from transitlake.errors import RejectedInput, UsageError
from transitlake.llm.routing import (
    replicate_rows,
    get_shuffle_partitions,
    resolve_duplicate_keys,
)
from transitlake.llm.seekable import SeekableReader, SeekableWriter
from transitlake.operators.joins import look_up
from transitlake.storage.folders import Folder, resolve_arrow_location
from transitlake.storage.scratch import save

# The standard WARC profile for a record whose identical payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_ROWS = 256
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 * 1024,
    bundle_bytes: int = 1024**3,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new archive in a shared folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    the `response` and the others become `revisit` records that refer to it. Null ids sort last,
    ties are broken by URL, and duplicate rows yield a single response. Each record has a unique id.

    Null html becomes an empty payload, and a payload larger than a frame gets its own frame. Spaces
    and control characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces an empty archive.
    """
    archive_dir = Folder.at(pages.sparkSession, folder)
    if archive_dir.has("index"):
        raise UsageError(f"{folder} already holds an archive")
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    key = sha2("payload", 256).alias("key")
    is_large = length("payload") >= min_revisit_bytes
    small_payload = when(~is_large, col("payload")).alias("payload")
    captures = save(rows.groupBy("page_id", "url", key, small_payload).count())
    duplicate_keys = save(
        captures.rows.where("payload IS NULL")
        .groupBy("key")
        .agg(
            expr("min(struct(page_id IS NULL AS is_null, page_id, url)) AS first"),
            expr("sum(count) AS pages"),
        )
        .where("pages > 1")
    )
    is_first = expr("row.page_id <=> first.page_id AND row.url <=> first.url")
    large_responses = resolve_duplicate_keys(
        rows.where(is_large), key, duplicate_keys.rows, is_first
    ).select("*", key)
    records = large_responses.withColumn("copy", lit(0)).unionByName(
        _without_large_payloads(captures.rows, duplicate_keys.rows),
        allowMissingColumns=True,
    )
    records = records.withColumn("record_id", _record_id("page_id", "url", col("copy")))

    uri = archive_dir.uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    index = records.mapInArrow(
        lambda batches: _write_bundles(batches, uri, date, frame_bytes, bundle_bytes),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{uri}/index")
    captures.discard()
    duplicate_keys.discard()


def read_archive(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read records as `record_id`, `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit has no payload; `refers_to` is the id of the record that holds it. `requested_ids`
    filters records by a `record_id` or `page_id` column, and only the matching frames are read.
    A corrupt bundle fails the job.
    """
    uri = Folder.at(spark, folder).uri
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{uri}/index")
    if requested_ids is not None:
        index = index.join(requested_ids, requested_ids.columns, "left_semi")
    # Index entries are much smaller than their records, so AQE must not coalesce the partitions.
    return (
        index.repartition(get_shuffle_partitions(index), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(
            lambda batches: _read_frames(batches, uri),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def _without_large_payloads(
    captures: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Build the revisit and small response records, which don't require rescanning the pages."""
    joined = look_up(captures, duplicate_keys, "key", "left")
    candidates = joined.where("first IS NOT NULL OR payload IS NOT NULL")
    copies = replicate_rows(candidates, "page_id", "url", "key")
    is_revisit = expr(
        "first IS NOT NULL AND NOT (page_id <=> first.page_id AND url <=> first.url AND copy = 0)"
    )
    refers_to = when(is_revisit, _record_id("first.page_id", "first.url", lit(0)))
    return copies.where(is_revisit | col("payload").isNotNull()).select(
        "page_id", "url", "payload", "key", "copy", refers_to.alias("refers_to")
    )


def _record_id(page_id_col: str, url_col: str, copy_index: Column) -> Column:
    """Build a deterministic, name-based UUIDv8, so a revisit can derive its response's id."""
    digest = sha2(
        to_json(struct(page_id_col, url_col, "key", copy_index.alias("copy"))), 256
    )
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-8$3-a$4-$5")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_location(f"{uri}/bundles")
    fs.create_dir(folder)
    rows = _rows(batches)
    for first_row in rows:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for row in chain([first_row], rows):
                record = _format_record(row, date)
                position = writer.add(record)
                entries.append(
                    (row["record_id"], row["page_id"], bundle, *position, len(record))
                )
                if len(entries) == _BATCH_ROWS:
                    yield _to_record_batch(entries, _INDEX_SCHEMA)
                    entries = []
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()
        yield _to_record_batch(entries, _INDEX_SCHEMA)


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_location(f"{uri}/bundles")
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_idx, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_idx)
                yield _to_record_batch(
                    [_parse_record(frame, entry) for entry in frame_entries],
                    _RECORDS_SCHEMA,
                )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _format_record(row: dict, date: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block += row["payload"] or b""
    url = _NO_URL if row["url"] is None else row["url"]
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{row['key']}",
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_record(frame: bytes, entry: dict) -> tuple:
    record = frame[entry["offset"] : entry["offset"] + entry["length"]]
    header, _, body = record.partition(b"\r\n\r\n")
    lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name: value for name, _, value in (line.partition(": ") for line in lines)
    }
    if fields.get("WARC-Record-ID") != f"<{entry['record_id']}>":
        raise RejectedInput(f"{entry['record_id']} isn't where the index says")
    refers_to = fields.get("WARC-Refers-To")
    url = fields["WARC-Target-URI"]
    return (
        entry["record_id"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        None if url == _NO_URL else url,
        fields["WARC-Type"],
        refers_to and refers_to.strip("<>"),
        (
            None
            if refers_to
            else body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        ),
    )
