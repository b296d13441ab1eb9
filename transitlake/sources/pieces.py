"""Split files of any size into rows that fit in a task's memory.

A CSV file too large for one row is split into pieces. Each row has the file's `path`, its header
and some whole records as `content`, and a `piece` struct identifying the file and offset. The
SHA-256 depends on all preceding bytes and record boundaries on all preceding quotes, so files are
scanned in sequential rounds: each task reads a bounded byte range and passes the checksum and
parser state to the next. The pieces are then read in parallel, one task per piece.
"""

import math
import re
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, sha2, zeroifnull

from transitlake.errors import RejectedInput
from transitlake.schemas import PIECE
from transitlake.sources import csv_text
from transitlake.sources.checksums import Sha256
from transitlake.sources.workbooks import ZIP_SIGNATURE
from transitlake.storage.folders import resolve_arrow_location
from transitlake.storage.scratch import SavedResult, read_saved_results, save
from transitlake.tuning import PIECE_BYTES, PIECES_PER_ROUND

_RECORD = re.compile(csv_text.RECORD.replace(r"\z", r"\Z").encode())
# Spark can't hold a single record or workbook much larger than this.
_MAX_UNCUT_BYTES = 1024**3


class _FileSplit(NamedTuple):
    """The byte ranges of a piece: the file's first `header_bytes`, plus `start` to `end`.

    If a round stops mid-file, its last split is unfinished and holds the checksum `state` at `end`.
    """

    header_bytes: int = 0
    start: int = 0
    end: int = 0
    skipped: int = 0
    crc: int = 0
    state: bytes | None = None


def split_large_files(files: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Split binary files larger than `max_bytes`, and replace `uri` and `length` with `piece`.

    Large files are scanned eagerly, so filter `files` to those that are needed first.
    """
    max_bytes = max_bytes or PIECE_BYTES.of(files)
    is_large = col("length") > max_bytes
    small_df = (
        files.filter(~is_large).drop("uri", "length").withColumn("piece", _null_piece())
    )
    large_files = save(files.filter(is_large).drop("content", "length"))
    if large_files.metrics["count"] == 0:
        large_files.discard()
        return small_df

    splits = _split_files_in_rounds(large_files, max_bytes)
    large_files.discard()
    read_udf = arrow_udf(_read_pieces, "binary")
    content = read_udf("uri", "size", "header_bytes", "start", "end", "crc")
    piece = expr("struct(start, skipped, checksum, size)")
    splits_df = splits.rows.repartition(splits.metrics["count"])
    pieces_df = splits_df.withColumns({"content": content, "piece": piece}).select(
        small_df.columns
    )
    return small_df.union(pieces_df).withMetadata(
        "path", {csv_text.TASKS: splits.metrics["count"]}
    )


def get_piece_column(files: DataFrame) -> Column:
    """Return the `piece` column; null for unsplit files and for tables without that column."""
    return col("piece") if "piece" in files.columns else _null_piece()


def filter_first_pieces(files: DataFrame) -> DataFrame:
    """Return one row per file, keeping only the first piece of a split file."""
    return files.filter(zeroifnull(get_piece_column(files)["start"]) == 0)


def file_checksum(files: DataFrame) -> Column:
    """Return the SHA-256 of the whole file that each row belongs to."""
    return coalesce(get_piece_column(files)["checksum"], sha2("content", 256))


def file_size(files: DataFrame) -> Column:
    return coalesce(get_piece_column(files)["size"], F.length("content"))


def skipped_record_count(files: DataFrame) -> Column:
    """Return the number of records between the file's header and the start of each piece."""
    return zeroifnull(get_piece_column(files)["skipped"]).alias("skipped")


def _null_piece() -> Column:
    return lit(None).cast(PIECE)


def _split_files_in_rounds(files: SavedResult, max_bytes: int) -> SavedResult:
    """Return the splits with their file's `checksum` and `size`. A round runs one task per file."""
    turn_bytes = max_bytes * PIECES_PER_ROUND.of(files.rows)
    find_splits = partial(_find_cuts, max_bytes=max_bytes, turn_bytes=turn_bytes)
    zero_cols = (f"0L AS {name}" for name in _FileSplit._fields if name != "state")
    null_cols = "binary(NULL) AS state", "string(NULL) AS checksum"
    pending_df = files.rows.selectExpr("*", *zero_cols, *null_cols)
    count = files.metrics["count"]
    round_results = []
    try:
        while count:
            splits_df = pending_df.repartitionByRange(count, "uri").mapInArrow(
                find_splits, pending_df.schema
            )
            round_results.append(result := save(splits_df, unfinished=F.count("state")))
            pending_df, count = (
                result.rows.filter("state IS NOT NULL"),
                result.metrics["unfinished"],
            )
        window = Window.partitionBy("uri")
        file_cols = {
            "checksum": F.max("checksum").over(window),
            "size": F.max("end").over(window),
        }
        return save(
            read_saved_results(round_results)
            .filter("state IS NULL")
            .withColumns(file_cols)
        )
    finally:
        for result in round_results:
            result.discard()


def _find_cuts(
    batches: Iterator[pa.RecordBatch], max_bytes: int, turn_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            last = _FileSplit(*(file[name] for name in _FileSplit._fields))
            with _open(file["uri"]) as source:
                splits, checksum = _split_file(
                    source, max_bytes, turn_bytes, last, file["uri"]
                )
            rows = [file | split._asdict() | {"checksum": checksum} for split in splits]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _split_file(
    source: BinaryIO,
    max_bytes: int,
    turn_bytes: float = math.inf,
    last: _FileSplit = _FileSplit(),
    name: str = "the file",
) -> tuple[list[_FileSplit], str | None]:
    """Compute a file's splits, resuming from `last` and buffering about one piece at a time.

    Also return the checksum if the file ends within `turn_bytes`, otherwise None.
    """

    def read_range(start: int, end: int) -> bytes:
        source.seek(start)
        return source.read(end - start)

    def is_splittable(length: int) -> bool:
        return not is_workbook and length <= _MAX_UNCUT_BYTES

    digest, splits = Sha256(last.state), []
    is_workbook = read_range(0, len(ZIP_SIGNATURE)) == ZIP_SIGNATURE
    header, buffer = read_range(0, last.header_bytes), b""
    start, skipped, crc = last.start, last.skipped, last.crc
    if is_splittable(last.end - start):
        buffer = read_range(start, last.end)
        if zlib.crc32(buffer, zlib.crc32(header)) != crc:
            raise RejectedInput(f"{name} has changed while it was checksummed")

    source.seek(last.end)
    while chunk := source.read(max(max_bytes, len(buffer))):
        digest.update(chunk)
        buffer = buffer + chunk if is_splittable(source.tell() - start) else b""
        bom_len = len(BOM_UTF8) if start == 0 and buffer.startswith(BOM_UTF8) else 0
        # The last record may continue in the next chunk, so leave it in the buffer.
        ends = [
            record.end() for record in _RECORD.finditer(memoryview(buffer)[bom_len:])
        ][:-1]
        if ends:
            records, buffer = buffer[: bom_len + ends[-1]], buffer[bom_len + ends[-1] :]
            crc = zlib.crc32(records, zlib.crc32(header))
            splits.append(
                _FileSplit(len(header), start, start + len(records), skipped, crc)
            )
            start, skipped = start + len(records), skipped + len(ends) - (start == 0)
            header = header or records[: bom_len + ends[0]]
        crc = zlib.crc32(buffer, zlib.crc32(header)) if ends else zlib.crc32(chunk, crc)
        if source.tell() - last.end >= turn_bytes and (state := digest.state()):
            return [
                *splits,
                _FileSplit(len(header), start, source.tell(), skipped, crc, state),
            ], None
    return [
        *splits,
        _FileSplit(len(header), start, source.tell(), skipped, crc),
    ], digest.hexdigest()


def _read_pieces(*columns: pa.Array) -> pa.Array:
    def read(
        uri: str, size: int, header_bytes: int, start: int, end: int, crc: int
    ) -> bytes:
        if end - start > _MAX_UNCUT_BYTES:
            raise RejectedInput(
                f"{uri} has a record of over a gigabyte; is a quote left open?"
            )
        with _open(uri) as source:
            if source.size() == size:
                content = source.read_at(header_bytes, 0) + source.read_at(
                    end - start, start
                )
                if zlib.crc32(content) == crc:
                    return content
        raise RejectedInput(f"{uri} has changed since it was ingested")

    return pa.array(map(read, *(column.to_pylist() for column in columns)), pa.binary())


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_location(uri)
    try:
        return filesystem.open_input_file(path)
    except FileNotFoundError as error:
        raise RejectedInput(f"{uri} is gone") from error
