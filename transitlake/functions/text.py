"""Free-text cleaning. Trimming removes only spaces (U+0020), not tabs or line breaks."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower


def trimmed(column: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({column}), '')")


def normalize_text(column: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return lower(trimmed(column))


def route_number(column: str = "route") -> Column:
    """Extract a route's leading digits as a string: '089' for ' 089 EXPRESS', null for 'SPARE'."""
    return expr(f"nullif(regexp_extract({column}, '^ *([0-9]+)', 1), '')")
