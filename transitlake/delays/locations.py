"""Match free-text locations in the delay logs to stops in the schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    struct,
)

from transitlake.functions.text import normalize_text, trimmed
from transitlake.operators.fields import filter_not_null, read_fields
from transitlake.operators.joins import look_up
from transitlake.operators.similarity import fuzzy_join
from transitlake.storage.scratch import materialize

# Connector words and street suffixes are used inconsistently, so word sets exclude them.
CONNECTOR_WORDS = ("at", "and")
STREET_SUFFIXES = ("ave", "rd", "st", "blvd", "dr", "way")
GENERIC_WORDS = CONNECTOR_WORDS + STREET_SUFFIXES


def word_set(column: str) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens, excluding `GENERIC_WORDS`."""
    tokens_expr = rf"regexp_extract_all({column}, r'[\p{{L}}\p{{Nd}}]+', 0)"
    lowercase_expr = f"transform({tokens_expr}, word -> lower(word))"
    return expr(f"sort_array(array_except({lowercase_expr}, array{GENERIC_WORDS}))")


def with_site(rows: DataFrame, column: str) -> DataFrame:
    """Add a `site` join key: the word set of `column` as a string, or null if it is empty.

    Stops on all sides of an intersection share a site, as do delay locations that refer to it.
    """
    site = nullif(array_join(word_set(column), " "), lit(""))
    return read_fields(
        rows, {"site": lambda: site}, required=[], optional=[*rows.columns, "site"]
    )


def stop_sites(raw_stops: DataFrame) -> DataFrame:
    """Return `stop_id`, trimmed `stop_name` and `site` for stop rows that have all three."""
    stops_df = raw_stops.select("stop_id", trimmed("stop_name").alias("stop_name"))
    return filter_not_null(with_site(stops_df, "stop_name"), "stop_id", "site")


def count_location_spellings(raw_delay: DataFrame) -> DataFrame:
    """Count the `records` for each distinct trimmed `location`."""
    locations_df = raw_delay.select(trimmed("location").alias("location")).dropna()
    return locations_df.groupBy("location").agg(count("*").alias("records"))


def match_stops_by_words(raw_delay: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Match locations to stops by word set, returning the match count and minimum `stop_id`."""
    stops_df = (
        stop_sites(raw_stops)
        .groupBy("site")
        .agg(
            count_distinct("stop_id").alias("stops"), F.min("stop_id").alias("stop_id")
        )
    )
    locations_df = with_site(count_location_spellings(raw_delay), "location")
    matched_df = look_up(locations_df, stops_df, "site", "left").fillna(0, ["stops"])
    return matched_df.select("location", "records", "stops", "stop_id")


def fuzzy_match_stop_names(raw_delay: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Find the closest stop name within edit distance 2 for each location with no exact match.

    Locations and stop names are compared and returned in lowercase.
    """
    stop_names_df = raw_stops.select(
        normalize_text("stop_name").alias("text"), lit(True).alias("is_name")
    )
    spellings_df = materialize(
        stop_names_df.union(raw_delay.select(normalize_text("location"), lit(False)))
        .dropna()
        .groupBy("text")
        .agg(bool_or("is_name").alias("is_name"))
    )
    candidates_df = fuzzy_join(
        spellings_df.filter("NOT is_name").select("text"),
        spellings_df.filter("is_name").select("text"),
    )
    best_matches_df = candidates_df.groupBy("text").agg(
        F.min(struct("distance", "name")).alias("best")
    )
    return best_matches_df.selectExpr(
        "text AS location", "best.name AS stop_name", "best.distance"
    )
