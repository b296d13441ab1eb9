"""Entity resolution for delay locations: map spelling variants to a canonical place.

Spellings with the same words share a match *key* that ignores case, accents, punctuation, word order
and street suffixes. A key that matches no stop may link to one parent, either a stop's key or a more
frequent key. A misspelling match takes priority, followed by an unambiguous partial-name match.
Stop keys never have a parent, so similarly named stops are never merged, even transitively. When
stops share a key, as King St and King Rd do, street suffixes in the spelling disambiguate them.
"""

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    nullifzero,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from transitlake.delays.locations import (
    CONNECTOR_WORDS,
    STREET_SUFFIXES,
    count_location_spellings,
    word_set,
)
from transitlake.functions.text import trimmed
from transitlake.operators.graphs import find_roots
from transitlake.operators.joins import look_up
from transitlake.operators.similarity import fuzzy_join
from transitlake.storage.scratch import materialize

# A misspelling merges into a place that isn't a stop only if that place is at least this many
# times as frequent.
DOMINANCE_RATIO = 5
# Distinct short names can be very similar, so allow only one edit per this many characters.
CHARACTERS_PER_EDIT = 5

_IS_MIXED_CASE = "location NOT IN (upper(location), lower(location))"
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def canonical_places(raw_delay: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Map each distinct `location` to a canonical `place` and `stop_id`, with its `records` count.

    A place uses its stop name if it has one, otherwise its most frequent spelling, preferring mixed
    case. `stop_id` is null for depots and other places that aren't stops. `how` is the match type:
    `same words`, `misspelt` or `shortened`.
    """
    return resolve_spellings(raw_delay, stop_places(raw_stops))


def stop_places(raw_stops: DataFrame) -> DataFrame:
    """Return one row per stop (`own_id`) and name, with its canonical `place` and `stop_id`.

    Stops with the same `streets` key share a `place` and use their minimum ID as `stop_id`.
    """
    stop_names_df = raw_stops.select(trimmed("stop_name"), "stop_id").toDF(
        "location", "own_id"
    )
    stops_df = materialize(_with_match_keys(stop_names_df.dropna().distinct()))
    places_df = stops_df.groupBy("streets").agg(
        max_by("location", struct(expr(_IS_MIXED_CASE), "location")).alias("place"),
        F.min("own_id").alias("stop_id"),
    )
    return materialize(look_up(stops_df, places_df, "streets"))


def resolve_spellings(raw_delay: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Compute `canonical_places` from a precomputed `stop_places` result."""
    combined_df = _with_match_keys(count_location_spellings(raw_delay)).unionByName(
        stops_df, allowMissingColumns=True
    )
    spellings_df = materialize(combined_df.fillna(0, ["records"]))
    preferred_spelling = max_by(
        "location", struct(expr(_IS_MIXED_CASE), "records", "location")
    )
    first_stop = F.min(when(isnotnull("stop_id"), struct("stop_id", "place")))
    keys_df = materialize(
        spellings_df.groupBy("key").agg(
            coalesce(first_stop["place"], preferred_spelling).alias("place"),
            F.min("stop_id").alias("stop_id"),
            F.sum("records").alias("records"),
        )
    )
    link_priority = struct("how", "cost", "parent")
    links_df = materialize(
        _link_misspellings(spellings_df, keys_df)
        .unionByName(_link_partial_names(keys_df))
        .groupBy("key")
        .agg(F.min(link_priority).alias("link"))
        .select("key", "link.parent", "link.how")
    )
    resolved_df = links_df.join(
        find_roots(links_df.select("key", "parent")), "key"
    ).select("key", "root", "how")
    street_lookup_df = stops_df.selectExpr(
        "streets", "struct(place, stop_id) AS named"
    ).distinct()
    return (
        spellings_df.filter("records > 0")
        .select("location", "records", "key", "streets")
        .transform(look_up, resolved_df, "key", "left")
        .withColumn("key", coalesce("root", "key"))
        .join(keys_df.drop("records"), "key")
        .transform(look_up, street_lookup_df, "streets", "left")
        .withColumn("found", coalesce("named", struct("place", "stop_id")))
        .select("location", "records", "found.*", "how")
        .fillna("same words", ["how"])
    )


def _with_match_keys(df: DataFrame) -> DataFrame:
    """Add the `plain`, `key` and `streets` match keys derived from `location`.

    `plain` holds the unaccented, lowercase words in their original order. `streets` is like `key`,
    but keeps each street suffix attached to the preceding word.
    """
    accented_chars = "".join(_ACCENT_FOLDING_MAP)
    base_chars = "".join(_ACCENT_FOLDING_MAP.values())
    unaccented = regexp_replace(
        translate(lower("location"), accented_chars, base_chars), r"\p{M}", ""
    )
    normalized = trim(regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))
    match_key = (
        when(size("words") > 0, array_join("words", " "))
        .when(col("plain") != "", col("plain"))
        .otherwise(col("location"))
    )
    tokenized_df = df.withColumn("plain", normalized).withColumn(
        "words", word_set("plain")
    )
    suffixes_attached = regexp_replace(
        "plain", f" ({'|'.join(STREET_SUFFIXES)})(?![^ ])", "_$1"
    )
    street_tokens = sort_array(
        array_except(split(suffixes_attached, " "), lit(list(CONNECTOR_WORDS)))
    )
    return (
        tokenized_df.withColumn("key", match_key)
        .withColumn("streets", concat_ws(" ", "key", lit("|"), street_tokens))
        .drop("words")
    )


def _link_misspellings(spellings_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Link keys that match no stop to stop keys or much more frequent keys within edit distance 2.

    A typo can change the sort order of a key's words, so they are also compared in ascending and
    descending order. This detects typos even in a word order that never appears correctly spelled.
    """
    reversed_key = array_join(reverse(split("key", " ")), " ")
    key_stats_df = keys_df.select(
        "key", "records", isnotnull("stop_id").alias("is_stop")
    )
    variants_df = materialize(
        spellings_df.select(
            explode(array("plain", "key", reversed_key)).alias("plain"), "key"
        )
        .distinct()
        .join(key_stats_df, "key")
        .withColumn("digits", regexp_replace("plain", r"\P{Nd}+", ""))
    )
    unmatched_df = variants_df.filter("NOT is_stop").selectExpr(
        "plain AS text", "digits", "key", "records"
    )
    reference_df = variants_df.filter(
        f"is_stop OR records >= {DOMINANCE_RATIO}"
    ).selectExpr(
        "plain AS name",
        "digits",
        "key AS parent",
        "records AS parent_records",
        "is_stop",
    )
    # Rank by edit distance, breaking ties in favor of the more frequent place.
    cost_expr = "distance + 1 / (2 + parent_records)"
    return (
        fuzzy_join(unmatched_df.select("text"), reference_df.select("name"))
        .filter(f"distance * {CHARACTERS_PER_EDIT} BETWEEN 1 AND length(text)")
        .join(unmatched_df, "text")
        # Digits must match exactly: Gate 12 isn't a misspelling of Gate 13.
        .join(reference_df, ["name", "digits"])
        .filter(f"is_stop OR parent_records >= {DOMINANCE_RATIO} * records")
        .selectExpr("key", "parent", "'misspelt' AS how", f"{cost_expr} AS cost")
    )


def _link_partial_names(keys_df: DataFrame) -> DataFrame:
    """Link each key that matches no stop to an unambiguous parent key with one extra word.

    The parent must be a stop's key or a more frequent key.
    """
    # XOR lets a word's hash be removed from the key's hash, so n words need only n narrow rows.
    hashed_df = keys_df.selectExpr(
        "*",
        "split(key, ' ') AS words",
        "aggregate(split(key, ' '), 0L, (all, word) -> all ^ xxhash64(word)) AS hash",
    ).filter("words = sort_array(array_distinct(words))")
    candidates_df = (
        hashed_df.filter(
            f"size(words) > 2 AND (stop_id IS NOT NULL OR records >= {DOMINANCE_RATIO})"
        )
        .selectExpr("hash", "records", "stop_id", "explode(words) AS dropped")
        .selectExpr(
            "hash AS parent_hash",
            "hash ^ xxhash64(dropped) AS hash",
            "records AS parent_records",
            "stop_id IS NOT NULL AS is_stop",
        )
    )
    # Stops take priority over other places, so a misspelled full name can't make a stop ambiguous.
    candidate_count = coalesce(nullifzero(count_if("is_stop")), count("*"))
    return (
        hashed_df.filter("stop_id IS NULL")
        .join(candidates_df, "hash")
        .filter("is_stop OR parent_records > records")
        .groupBy("key")
        .agg(
            max_by("parent_hash", "is_stop").alias("hash"),
            candidate_count.alias("rivals"),
        )
        .filter("rivals = 1")
        .join(hashed_df.selectExpr("hash", "key AS parent"), "hash")
        .selectExpr("key", "parent", "'shortened' AS how", "0D AS cost")
    )
