"""Parse CSV records and cells from a binary `content` column.

Spark's CSV reader takes paths, can't split files with quoted line breaks, and hides details the
loaders need: cell counts per record, unclosed quotes and blank lines. These SQL expressions expose
those details inside the JVM. Large files are first split into blocks of whole records, which are
distributed evenly across partitions to avoid straggler tasks.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from transitlake.storage.folders import Folder
from transitlake.tuning import (
    REBALANCE_FILE_THRESHOLD,
    LARGE_FILE_BYTES,
    RECORDS_PER_BLOCK,
)

# Optional metadata key on `path`: the number of tasks the rows are already distributed across.
TASKS = "tasks"
# Spark's default input split size.
_SPLIT_BYTES = 128 * 1024 * 1024

# A quote opens a quoted cell only at the start of a cell; an unclosed quote extends to the end
# of the file. Possessive quantifiers keep matching linear and avoid stack growth.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?+[^,]*'
RECORD = rf'(?!\z)((?:[^"\r\n]+|(?<![^,\r\n])"{_QUOTED_TEXT}"?|")*+)(?:\r\n?|\n|\z)'
_BYTE_ORDER_MARK = "x'EFBBBF'"

# SQL expressions over a file's `content`. `TEXT` strips the byte order mark. `STRICT_TEXT` also
# fails the job on invalid UTF-8, reporting the file's `path`.
IS_UTF8 = "is_valid_utf8(string(content))"
TEXT = (
    f"string(if(left(content, 3) = {_BYTE_ORDER_MARK}, substring(content, 4), content))"
)
STRICT_TEXT = f"if({IS_UTF8}, {TEXT}, raise_error(path || ' is not valid UTF-8'))"


def blocks(files: DataFrame) -> DataFrame:
    """Explode each file's `text` into rows of `block_no` and `block`; a small file is one block.

    Blocks are rebalanced unless the scan already has enough tasks per core to absorb skew.
    """
    pattern = f"(?:{RECORD}){{1,{RECORDS_PER_BLOCK.of(files)}}}+"
    split_expr = f"""
        CASE WHEN octet_length(text) > {LARGE_FILE_BYTES.of(files)}
                THEN regexp_extract_all(text, r'{pattern}', 0)
             ELSE array(text)
        END
    """
    df = files.selectExpr(
        "* EXCEPT (text)", f"posexplode_outer({split_expr}) AS (block_no, block)"
    )
    return (
        df
        if _has_enough_partitions(files)
        else df.hint("rebalance", "path", "block_no")
    )


def _has_enough_partitions(files: DataFrame) -> bool:
    """Check whether the scan has enough tasks, based on file and piece counts or total size."""
    spark = files.sparkSession
    paths = files.inputFiles()
    min_tasks = spark.sparkContext.defaultParallelism * REBALANCE_FILE_THRESHOLD.of(
        files
    )
    if len(paths) + files.schema["path"].metadata.get(TASKS, 0) >= min_tasks:
        return True
    return (
        sum(Folder.at(spark, unquote(path)).size() for path in paths)
        >= min_tasks * _SPLIT_BYTES
    )


def records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into rows of `record_no` and raw `cells`; the header is record 0.

    A file with no records yields one row in which both are null.
    """
    explode_expr = (
        f"posexplode_outer(regexp_extract_all(block, r'{RECORD}')) AS (place, record)"
    )
    return blocks_df.selectExpr("* EXCEPT (block)", explode_expr).selectExpr(
        "* EXCEPT (block_no, place, record)",
        f"block_no * {RECORDS_PER_BLOCK.of(blocks_df)} + place AS record_no",
        f"{raw_cells('record')} AS cells",
    )


def first_record(text: str) -> str:
    """Return SQL that extracts the first record of a file."""
    return f"regexp_extract({text}, r'{RECORD}')"


def raw_cells(record: str) -> str:
    """Return SQL that splits a record into raw cells, preserving quotes."""
    return f"""
        CASE WHEN contains({record}, '"') THEN regexp_extract_all(',' || {record}, r',({_CELL})')
             ELSE split({record}, ',')
        END
    """


def cell_value(raw_cell: str) -> str:
    """Return SQL that unquotes a raw cell. An empty cell is null, or '' if it was quoted."""
    return f"""
        CASE WHEN startswith({raw_cell}, '"')
                THEN replace(regexp_replace({raw_cell}, '^"({_QUOTED_TEXT})"?', '$1'), '""', '"')
             WHEN {raw_cell} <> '' THEN {raw_cell}
        END
    """


def has_open_quote(cells: str) -> str:
    """SQL for whether a record, given by its raw cells, ends inside a quoted cell."""
    last_cell = f"element_at({cells}, -1)"
    return rf"""(startswith({last_cell}, '"') AND {last_cell} RLIKE r'^"{_QUOTED_TEXT}\z')"""
