"""Randomly generated bronze tables with many ties, duplicates and edge-case values.

Values are drawn from small pools so that cases that are rare in real feeds occur frequently:
identical timestamps, duplicate ids, times past midnight or out of order, and unparseable text.
"""

import random
from datetime import date, timedelta

STREETS = ["Alder", "Aldor", "Birch", "Élan", "Elm", "Fir 2"]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    table_specs = {
        "raw_routes": (_random_route, 14),
        "raw_trips": (_random_trip, 110),
        "raw_stops": (_random_stop, 90),
        "raw_stop_times": (_random_stop_time, 420),
        "raw_delay": (_random_delay, 1500),
    }
    tables = {}
    for name, (make_row, num_rows) in table_specs.items():
        rows = [_with_nulls(rng, make_row(rng)) for _ in range(num_rows)]
        tables[name] = rows + rng.choices(rows, k=num_rows // 8)
    return tables


def _with_nulls(rng: random.Random, record: dict) -> dict:
    return {
        column: None if rng.random() < 0.05 and column != "_year" else value
        for column, value in record.items()
    }


def _add_noise(rng: random.Random, value: object, *edge_cases: str) -> str:
    if rng.random() < 0.08:
        return rng.choice(edge_cases)
    return rng.choice(["{}", "{}", "{}", " {} "]).format(value)


def _random_intersection(rng: random.Random) -> str:
    template = rng.choice(["{} St at {} Ave", "{}/{}", "{}  and {}", "{} Rd at {} Ave"])
    name = template.format(*rng.sample(STREETS, 2))
    return _add_noise(
        rng, rng.choice([name, name.upper()]), "", " ", "at St", "\tElm", "a", "ab"
    )


def _random_feed_time(rng: random.Random) -> str:
    hour = rng.choice([7, 8, 8, 8, 8, 8, 9, 9, 9, 23, 24, 32, 99])
    time = (
        f"{hour}:{rng.choice([0, 2, 4, 30, 32, 59]):02d}:{rng.choice([0, 0, 0, 1]):02d}"
    )
    return _add_noise(
        rng, time, "", "8:60:00", "100:00:00", "08:00", "--:--", "08:00:00\n"
    )


def _random_route(rng: random.Random) -> dict:
    return {
        "route_id": f"r{rng.randrange(7)}",
        "route_short_name": _add_noise(rng, rng.randrange(1, 5), "01", "2\t", " "),
        "route_long_name": _add_noise(rng, rng.choice(STREETS), ""),
        "route_type": rng.choice(["3", " 0 ", "+700"]),
    }


def _random_trip(rng: random.Random) -> dict:
    return {
        "route_id": f"r{rng.choice([0, 0, 0, rng.randrange(9), rng.randrange(9)])}",
        "service_id": rng.choice(["1", "1", "1", "2", "3", "holiday", " 1"]),
        "trip_id": f"t{rng.randrange(95)}",
        "direction_id": _add_noise(rng, rng.randrange(2), "", "north"),
        "block_id": f"b{rng.randrange(4)}",
        "wheelchair_accessible": _add_noise(
            rng, rng.choice([0, 1, 1, 2]), "yes", "+01", "3"
        ),
    }


def _random_stop(rng: random.Random) -> dict:
    lat, lon = rng.choice(
        [(41.5, -44.0), (41.5, -44.0), (0.0, 179.999), (89.998, 10.0)]
    )
    lon += rng.uniform(-170, 170) if lat > 89 else rng.randrange(-3, 4) / 1000
    return {
        "stop_id": str(rng.randrange(70)),
        "stop_name": _random_intersection(rng),
        "stop_lat": _add_noise(
            rng, f"{lat + rng.randrange(-2, 3) / 1000:.4f}", "91", "4e1", ".5"
        ),
        "stop_lon": _add_noise(rng, f"{(lon + 180) % 360 - 180:.4f}", "181", "NaN", ""),
        "parent_station": rng.choice([None, str(rng.randrange(90))]),
        "wheelchair_boarding": _add_noise(rng, rng.choice([0, 0, 1, 2]), "", "1.0"),
    }


def _random_stop_time(rng: random.Random) -> dict:
    trip = rng.randrange(90)
    # The highest-numbered trips use separate stops, creating disconnected graph components.
    stop = 100 + trip // 2 * 3 + rng.randrange(3) if trip >= 80 else rng.randrange(60)
    arrival = _random_feed_time(rng)
    return {
        "trip_id": f"t{trip}",
        "stop_id": (
            "7"
            if trip < 80 and rng.random() < 0.3
            else rng.choice([str(stop)] * 60 + [""])
        ),
        "stop_sequence": _add_noise(
            rng, rng.randrange(-1, 11), "2.0", "", "2147483647", "2147483648"
        ),
        "arrival_time": arrival if rng.random() < 0.8 else None,
        "departure_time": rng.choice([arrival, arrival, _random_feed_time(rng), None]),
        "shape_dist_traveled": _add_noise(
            rng, rng.randrange(900) / 100, "1e3", "-2", "5."
        ),
    }


def _random_delay(rng: random.Random) -> dict:
    start_date = rng.choice([date(2022, 12, 20), date(2023, 12, 20)])
    day = start_date + timedelta(
        rng.choice([rng.randrange(80), rng.randrange(9, 15), 70])
    )
    formatted_date = day.strftime(
        rng.choice(["%Y-%m-%d", "%Y-%m-%dT00:00:00", "%m/%d/%Y", "%d-%b-%y"])
    )
    time = f"{rng.choice([0, 1, 7, 8, 9, 10, 23])}:{rng.choice(['00', '00:01', '30', '59:59'])}"
    return {
        "report_date": _add_noise(
            rng, formatted_date, "2024", "2/30/2024", "2024-01-01 tbc", ""
        ),
        "route": _add_noise(
            rng, rng.choice([1, 1, 2, "3 ELM", "4A", "01", 9]), "SPARE", "\t1", ""
        ),
        "time": _add_noise(rng, time, "24:00", "0830", "8.30"),
        "day": _add_noise(rng, rng.choice([day.strftime("%A"), "MONDAY"]), "", "Mon"),
        "location": _random_intersection(rng),
        "incident": _add_noise(
            rng, rng.choice(["Detour", "DETOUR", "Snow", "unknown", "K1"]), " "
        ),
        "min_delay": _add_noise(
            rng, rng.choice([-9, 0, 1, 5, 5, 29, 30, 999]), "10.0", "n/a", " "
        ),
        "min_gap": _add_noise(rng, rng.randrange(3), "99999999999"),
        "direction": _add_noise(rng, "N", ""),
        "vehicle": _add_noise(
            rng, rng.choice([0, 1, 1, rng.randrange(40)]), "-1", "bus"
        ),
        "_year": rng.choice([day.year] * 9 + [day.year + 1]),
    }
