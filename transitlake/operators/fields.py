"""Parse typed fields from a table of raw strings."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
    )


def distinct_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns` that contain no nulls."""
    return filter_not_null(df.select(*columns), *columns).distinct()


def read_fields(
    df: DataFrame,
    parsers: Mapping[str, Callable[[], Column]],
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select the named fields, dropping rows where any `required` field is null.

    A field is computed by its entry in `parsers`, or else taken directly from `df`. Spark would
    inline a parser into every downstream filter on its field and so parse the text twice. A
    single-row `stack` prevents that, while filters on passthrough columns are still pushed down.
    """
    names = [*required, *optional]
    passthrough_names = [name for name in names if name not in parsers]
    parsed_names = [name for name in names if name in parsers]
    if parsed_names:
        stacked = stack(lit(1), *(parsers[name]() for name in parsed_names))
        df = df.select(*passthrough_names, stacked.alias(*parsed_names))
    return filter_not_null(df, *required).select(*names)
