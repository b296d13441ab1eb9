"""Tests for location name canonicalization. The misspellings are synthetic."""

from collections import Counter

from tests.support.compare import assert_rows, parametrize_queries, rows, run_sql
from tests.support.tables import make_input_df, records
from transitlake.delays.places import canonical_places
from transitlake.delays.queries import stop_delay_rates
from transitlake.delays.sites import delay_rates
from transitlake.specs import collect_sql_specs

STOPS = {
    "1": "Alder St at Birchwood Ave",
    "2": "Aldor St at Birchwood Ave",
    "3": "Château Rd at Maplehurst Ave",
    "4": "Juniper Central Station",
    "5": "Laurel Park North",
    "6": "Laurel Park South",
    "a": "Ulmere Rd at Alaby Ave",
    "b": "King St at Main Ave",
    "c": "King Rd at Main Blvd",
    "d": "Old Town Hall Market Square East Side Bus Terminal Platform",
}
# Maps each spelling to (record count, expected stop ID or canonical name, match method).
SPELLINGS = {
    "BIRCHWOOD/ALDER": (3, "1", "same words"),
    "aldor and birchwood": (1, "2", "same words"),
    "Chateau & Maplehurst": (2, "3", "same words"),
    "Chateau & Maplehrust": (1, "3", "misspelt"),
    "Juniper Station": (9, "4", "shortened"),
    "Junpier Station": (1, "4", "misspelt"),
    "Laurel Park": (1, "Laurel Park", "same words"),
    "Willow Garage": (10, "Willow Garage", "same words"),
    "GARAGE, WILLOW": (1, "Willow Garage", "same words"),
    "Wilow Garage": (1, "Willow Garage", "misspelt"),
    "Harbour Gate 12": (10, "Harbour Gate 12", "same words"),
    "Harbour Gate 13": (1, "Harbour Gate 13", "same words"),
    "Alaby and Ulmree": (1, "a", "misspelt"),
    "Ulmree and Alaby": (1, "a", "misspelt"),
    "Ulmere/Zlaby": (1, "a", "misspelt"),
    "King Rd at Main Blvd": (1, "c", "same words"),
    "MAIN BLVD and KING RD.": (1, "c", "same words"),
    "King St at Main Ave": (1, "b", "same words"),
    "King and Main": (1, "b", "same words"),
    "Bus Terminal Platform, Old Town Hall Market Square East Side": (
        1,
        "d",
        "same words",
    ),
    "Old Town Hall Market Square East Side Bus Terminal": (1, "d", "shortened"),
    "???": (1, "???", "same words"),
    "at": (1, "at", "same words"),
}


def test_maps_spellings_to_canonical_locations(spark):
    locations = [
        text for text, (count, _, _) in SPELLINGS.items() for _ in range(count)
    ]
    delays = [{"location": text} for text in (*locations, None, " ")]
    stops = records("stop_id stop_name", *STOPS.items(), ("7", STOPS["1"]), ("8", None))
    result_df = canonical_places(
        make_input_df(spark, "raw_delay", delays),
        make_input_df(spark, "raw_stops", stops),
    )
    expected = [
        (
            text,
            count,
            STOPS.get(place, place),
            place if place in STOPS else None,
            match_method,
        )
        for text, (count, place, match_method) in SPELLINGS.items()
    ]
    assert_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    empty_dfs = [
        make_input_df(spark, f"raw_{name}", [])
        for name in ("delay", "stops", "stop_times")
    ]
    assert_rows(canonical_places(*empty_dfs[:2]), [])
    assert_rows(delay_rates(*empty_dfs), [])


@parametrize_queries("location_canonical_names")
def test_delay_rates_count_all_records_matched_to_stops(spark, result, sample):
    matched_count = sum(
        count for count, stop in rows(result.select(["records", "stop_id"])) if stop
    )
    assert (
        sum(row.delay_records for row in stop_delay_rates(spark, sample).collect())
        == matched_count
    )


@parametrize_queries("location_canonical_names")
def test_fuzzy_matching_preserves_records_and_improves_on_exact_matching(
    result, sample
):
    exact_matches = run_sql(
        collect_sql_specs("delays")["delay_location_stop_match"], sample
    )
    columns = ["location", "records"]
    assert_rows(result.select(columns), rows(exact_matches.select(columns)))
    stop_by_location = dict(rows(result.select(["location", "stop_id"])))
    outcomes = Counter(
        (stop is not None, stop_by_location[location] is not None)
        for location, stop in rows(exact_matches.select(["location", "stop_id"]))
    )
    assert outcomes[True, False] == 0
    assert outcomes[False, True] > outcomes[False, False]
