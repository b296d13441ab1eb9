"""Leniently parsed delay records, the shared input of the delay analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, nullifzero

from transitlake.functions.parsing import (
    HOUR,
    read_clock_time,
    read_date,
    read_int,
    read_moment,
)
from transitlake.functions.text import normalize_text, route_number
from transitlake.operators.fields import read_fields

SEVERE_MINUTES = 30
# Sentinel value that the logs use for an unknown delay duration.
PLACEHOLDER_MINUTES = 999

_COLUMN_PARSERS = {
    "report_date": lambda: read_date("report_date"),
    "hour": lambda: (read_clock_time("time") / HOUR).cast("int"),
    "moment_s": read_moment,
    "route": route_number,
    "location": lambda: normalize_text("location"),
    "cause": lambda: normalize_text("incident"),
    "min_delay": lambda: read_int("min_delay"),
    "vehicle": lambda: nullifzero(greatest(read_int("vehicle"), lit(0))),
}


def delay_records(
    raw_delay: DataFrame, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse the requested fields, dropping records where a `required` one is missing or invalid.

    Available fields are `year` (of the source log), `report_date`, `hour`, `moment_s` (UTC epoch
    seconds), `route` (the route number), `location` and `cause` (trimmed and lowercased),
    `min_delay` and `vehicle` (null where the log uses 0 for unknown). Supports streaming input.
    """
    return read_fields(
        raw_delay.withColumnRenamed("_year", "year"),
        _COLUMN_PARSERS,
        required,
        optional,
    )
