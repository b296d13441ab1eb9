"""Builders for small input tables defined row by row in tests. Omitted nullable columns are null."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from transitlake.sources.tables import TABLE_SCHEMAS, table_path

LOADED_AT = datetime(2026, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NON_NULL_DEFAULTS = {
    "_ingested_at": LOADED_AT,
    "_year": 2024,
    "_source_file": "earlier load",
}


def _arrow_schema(ddl: str) -> pa.Schema:
    fields = (field.split() for field in ddl.split(", "))
    return pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in fields
            if name != "piece"
        ]
    )


def _arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    rows = [_NON_NULL_DEFAULTS | record for record in records]
    return pa.Table.from_pylist(rows, _arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, ddl: str, records: list[tuple]) -> DataFrame:
    schema = _arrow_schema(ddl)
    rows = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(table_name, records))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def write_to_inbox(inbox: Path, table_name: str, records: list[dict]) -> str:
    """Write records for the given table as a new Parquet file in a stream's input directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        _arrow_table(table_name, records),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    return str(inbox)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
