"""Parsers that convert raw strings to typed values.

Each `read_*` function takes a column name and returns null for text that doesn't match its format;
`parse_strict` raises an error instead. All formats allow surrounding spaces. Formats are validated
by regex because Spark's casts are more permissive ('2024' as a date, '10.0' as an integer outside
ANSI mode). Results don't depend on the session's ANSI mode or time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, unix_date

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

ColumnParser = Callable[[str], Column]

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_HOUR_AND_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d?-\d\d?(?:[ T]{_HOUR_AND_MINUTE}(?::[0-5]\d(?:\.\d+)?)?)?"
_MONTH_FIRST_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_NAMED_MONTH_DATE = rf"\d\d?-(?i:{'|'.join(_MONTHS)})-\d\d"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^ *{pattern} *\z'"


def read_int(column: str) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    is_integer = _full_match_sql(column, r"[+-]?\d+")
    return expr(f"CASE WHEN {is_integer} THEN try_cast({column} AS int) END")


def read_decimal(column: str) -> Column:
    """Parse digits with an optional sign and optional fractional part as a double."""
    is_decimal = _full_match_sql(column, r"[+-]?\d+(?:\.\d+)?")
    return expr(f"CASE WHEN {is_decimal} THEN double({column}) END")


def read_date(column: str) -> Column:
    """Parse a valid date formatted as 2019-09-17 (with optional time), 9/17/2019 or 17-Sep-19."""
    text = f"trim({column})"
    month_name = f"substring({text}, -6, 3)"
    month_number = (
        f"(regexp_instr('{' '.join(_MONTHS)}', '(?i)' || {month_name}) + 3) div 4"
    )
    return expr(f"""
        try_cast(CASE
            WHEN {_full_match_sql(column, _ISO_DATE)} THEN {text}
            WHEN {_full_match_sql(column, _MONTH_FIRST_DATE)}
                THEN regexp_replace({text}, '([0-9]+)/([0-9]+)/([0-9]+)', '$3-$1-$2')
            WHEN {_full_match_sql(column, _NAMED_MONTH_DATE)}
                THEN concat_ws(
                    '-',
                    '20' || substring({text}, -2),
                    string({month_number}),
                    substring_index({text}, '-', 1)
                )
        END AS date)
    """)


def read_clock_time(column: str) -> Column:
    """Parse a time of day (H:MM or H:MM:SS) as seconds since midnight."""
    is_hh_mm = _full_match_sql(column, _HOUR_AND_MINUTE)
    is_hh_mm_ss = _full_match_sql(column, rf"{_HOUR_AND_MINUTE}:[0-5]\d")
    padded = f"rtrim({column}) || ':00'"
    return expr(f"""
        CASE WHEN {is_hh_mm} THEN {_to_seconds_sql(padded)}
             WHEN {is_hh_mm_ss} THEN {_to_seconds_sql(f"rtrim({column})")}
        END
    """)


def read_feed_time(column: str) -> Column:
    """Parse a GTFS time (H:MM:SS) as seconds into the service day: '25:30:00' is 91800.

    Hours have at most two digits, so there are only 360,000 distinct values.
    """
    is_time = _full_match_sql(column, r"\d\d?:[0-5]\d:[0-5]\d")
    return expr(f"CASE WHEN {is_time} THEN {_to_seconds_sql(f'rtrim({column})')} END")


def _to_seconds_sql(time_sql: str) -> str:
    return (
        f"int(substring_index({time_sql}, ':', 1)) * {HOUR}"
        f" + int(substring({time_sql}, -5, 2)) * 60 + int(substring({time_sql}, -2))"
    )


def read_moment(date_column: str = "report_date", time_column: str = "time") -> Column:
    """Parse a date and a time of day as Unix epoch seconds, assuming UTC."""
    return unix_date(read_date(date_column)).cast("long") * DAY + read_clock_time(
        time_column
    )


def read_instant(column: str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    has_date_prefix = _full_match_sql(column, rf"{_YEAR}-\d\d-\d\d.*")
    return expr(f"""
        CASE WHEN {has_date_prefix} THEN coalesce(
            try_cast({column} || 'Z' AS timestamp),
            try_cast({column} || 'T00:00:00Z' AS timestamp),
            try_cast({column} AS timestamp)
        ) END
    """)


def parse_strict(parser: ColumnParser, column: str) -> Column:
    """Parse the column with `parser`, failing the job on unparseable text. Nulls are preserved."""
    parse_error = expr(f"""
        CASE WHEN {column} IS NOT NULL
            THEN raise_error(concat('unreadable {column}: "', {column}, '"'))
        END
    """)
    return coalesce(parser(column), parse_error)
