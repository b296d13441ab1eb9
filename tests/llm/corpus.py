"""Small synthetic corpora and pure-Python reference implementations for checking results."""

import random
import re
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import compare
from transitlake.llm.specs import sql_spec

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "slice",
    "origin",
    "score",
    "rejected",
    "kept",
    "position",
    "ids",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null IDs and texts, blank, short and long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    long_text = random_text(rng, 60_000)
    duplicate_text = random_text(rng, 50)
    null_id_text = random_text(rng, 50)
    texts = [None, None, "", " \t\r\n", "one", "ONE", "a\x0bb\x0cc d   𝒳é ", long_text]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 20, random_text(rng, 40)),
        (None, null_id_text),
        (first_id + 21, null_id_text),
        (None, random_text(rng, 45)),
        (None, None),
    ]


def table(rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing values with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema=DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table(rows, schema))
        .repartition(3)
        .withColumns(extra_columns)
    )


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return `(minimum ID in its component, degree)` for each row. Edges are row index pairs."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    non_null_ids = (
        [ids[row] for row in component if ids[row] is not None]
        for component in components
    )
    return [
        (min(member_ids, default=None), degree)
        for member_ids, degree in zip(non_null_ids, degrees)
    ]


def run_and_check_query(
    spark: SparkSession, query: Callable, data_dir: str
) -> pa.Table:
    """Return a query's result after asserting its columns and rows match its SQL spec in DuckDB."""
    result = query(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql_spec(query.__name__)).to_arrow_table()
    assert compare.columns(result) == compare.columns(expected)
    compare.assert_rows(result, compare.rows(expected))
    return result


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
