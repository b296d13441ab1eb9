"""Tests that evaluate the models on held-out data."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_rows, parametrize_queries, rows, run_sql
from tests.support.messy import make_messy_tables
from tests.support.tables import make_input_df, records
from transitlake.models import crosswalk, duration, volume
from transitlake.specs import collect_sql_specs
from transitlake.storage.warehouse import Warehouse

LATER = date(2024, 1, 1)


def read_typed_delays(data_dir: str, *required_columns: str) -> pd.DataFrame:
    delays = run_sql(collect_sql_specs("plans")["silver_delay"], data_dir).to_pandas()
    time_pattern = r"\A *([01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)? *\Z"
    delays["hour"] = (
        delays["time"].astype("string").str.extract(time_pattern)[0].astype("Int64")
    )
    return delays.dropna(subset=list(required_columns))


class TestOnTheLargestSample:
    @pytest.fixture
    def data_dir(self, data_root):
        return str(data_root / "sf0.1")

    @parametrize_queries("delay_minutes_model")
    def test_predictions_beat_median_baseline(self, result, data_dir):
        delays = read_typed_delays(data_dir, "report_date", "min_delay")
        scored = result.to_pandas()
        median = delays.min_delay[delays.report_date < LATER].median()
        mae = (scored.min_delay - scored.predicted_minutes).abs().mean()
        assert mae <= 0.9 * (scored.min_delay - median).abs().mean()

    @parametrize_queries("severe_delay_classifier")
    def test_classifier_auc_and_calibration(self, result):
        scored = result.to_pandas()
        positives = scored.severe.sum()
        negatives = (~scored.severe).sum()
        auc = (
            scored.risk.rank()[scored.severe].mean() - (positives + 1) / 2
        ) / negatives
        assert auc >= 0.75
        assert scored.risk.mean() == pytest.approx(scored.severe.mean(), rel=0.25)

    @parametrize_queries("route_profile_clusters")
    def test_within_cluster_variance_is_low(self, result, data_dir):
        delays = read_typed_delays(data_dir, "route", "hour")
        actual = result.to_pandas()
        counts = pd.crosstab(delays.route, delays.hour)
        counts = counts[counts.sum(axis=1) >= 20]
        assert dict(zip(actual.route, actual.records)) == counts.sum(axis=1).to_dict()
        profiles = counts.div(counts.sum(axis=1), axis=0).loc[actual.route].to_numpy()
        centroids = np.array(
            [profiles[actual.cluster == n].mean(axis=0) for n in range(3)]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
        total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert (
            (profiles - centroids[actual.cluster]) ** 2
        ).sum() <= 0.85 * total_sum_of_squares

    @parametrize_queries("delay_volume_forecast")
    def test_forecast_beats_mean_baseline(self, result, data_dir):
        counts = Counter(read_typed_delays(data_dir, "report_date").report_date)
        scored = result.to_pandas()
        start = date(2025, 1, 1)
        days = [start + timedelta(offset) for offset in range(365)]
        assert_rows(
            result.select(["report_date", "records"]),
            [(day, counts[day]) for day in days],
        )
        mean = (
            sum(n for day, n in counts.items() if day < start)
            / (start - min(counts)).days
        )
        mae = (scored.records - scored.forecast).abs().mean()
        assert mae <= 0.9 * (scored.records - mean).abs().mean()


class TestOnMessyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of(**make_messy_tables(seed=4))

    @parametrize_queries("delay_minutes_model", "severe_delay_classifier")
    def test_every_holdout_record_is_scored_once(self, result, data_dir):
        delays = read_typed_delays(data_dir, "report_date", "min_delay")
        holdout = delays[delays.report_date >= LATER]
        expected = zip(holdout.report_date, holdout.route, map(int, holdout.min_delay))
        assert_rows(result.select(["report_date", "route", "min_delay"]), expected)
        assert all(0 <= value < np.inf for value in result.columns[-1].to_pylist())

    @parametrize_queries("delay_volume_forecast")
    def test_every_day_is_forecast(self, result):
        assert (
            sum(0 <= value < np.inf for value in result["forecast"].to_pylist()) == 365
        )

    @parametrize_queries("route_profile_clusters")
    def test_all_clusters_are_used(self, result):
        assert set(result["cluster"].to_pylist()) == set(range(min(3, result.num_rows)))

    @parametrize_queries("incident_code_crosswalk")
    def test_labels_are_not_treated_as_codes(self, result):
        assert result.num_rows == 0


class TestOnEmptyTables(TestOnMessyTables):
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of()


def test_persisted_model_scores_without_target_leakage(spark, warehouse):
    def make_incidents(*values: tuple):
        delays = records(
            "incident min_delay report_date", *((*row, "1/1/2024") for row in values)
        )
        return duration.prepare_incidents(make_input_df(spark, "raw_delay", delays))

    duration.fit(
        warehouse, make_incidents(*[("Snow", "60"), ("Snow", "40"), ("Door", "5")] * 50)
    )
    df = make_incidents(
        ("snow", "1"), ("SNOW ", "999"), ("door", "1"), ("new", "1"), (None, "1")
    )
    scored_df = duration.score(Warehouse(spark, warehouse.root.uri), df)
    predictions = set(rows(scored_df.select("cause", "predicted_minutes", "risk")))
    by_cause = {cause: prediction for cause, *prediction in predictions}
    assert len(predictions) == len(by_cause) == 4
    assert by_cause["snow"] == pytest.approx([49, 1], rel=0.1)
    assert by_cause["door"] == pytest.approx([5, 0], abs=0.5)
    assert by_cause["door"] < by_cause["new"] == by_cause[None] < by_cause["snow"]


def test_forecast_learns_weekly_seasonality_and_ignores_target_year(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    history = [
        {"report_date": str(day)}
        for day in days
        for _ in range(4 if day.weekday() < 5 else 1)
    ]
    spike = [{"report_date": "2025-01-06"}] * 500
    dfs = (make_input_df(spark, "raw_delay", log) for log in (history, history + spike))
    baseline, spiked = (
        dict(rows(volume.daily_forecast(log, 2025).drop("records"))) for log in dfs
    )
    assert spiked == pytest.approx(baseline)
    assert baseline == pytest.approx(
        {day: 4 if day.weekday() < 5 else 1 for day in baseline}, rel=0.1
    )


def test_crosswalk_matches_codes_to_labels(spark):
    """Use a synthetic log where each cause has a typical delay, active months and 1-2 codes."""
    rng = random.Random(0)
    causes = {
        "Door": (6, range(1, 13), ["K1", "K2"]),
        "Detour": (40, range(1, 13), ["K3"]),
        "Snow": (15, (12, 1, 2), ["K4"]),
        "Heat": (15, (6, 7, 8), ["K5"]),
    }
    log = [{}, {"incident": " ", "_year": 2025}, {"incident": "DOOR", "_year": 2025}]
    for year, label in [
        (year, label) for year in (2024, 2025) for label in causes
    ] * 150:
        minutes, months, codes = causes[label]
        route = rng.choice([1, 3])
        log.append(
            {
                "_year": year,
                "report_date": f"{year}-{rng.choice(months)}-15",
                "route": str(route),
                "incident": label if year < 2025 else rng.choice(codes),
                "min_delay": str(int(route * minutes * rng.lognormvariate(0, 0.4))),
            }
        )
    rare = {"incident": "K6", "_year": 2025, "route": "1", "min_delay": "3"}
    code_only = {"incident": "K7", "_year": 2025}
    matches_df = crosswalk.match_codes_to_labels(
        make_input_df(spark, "raw_delay", [*log, rare, code_only])
    )
    expected = [
        (code.lower(), label.lower()) for label in causes for code in causes[label][2]
    ]
    high_confidence_df = matches_df.where("confidence > 0.9").select("code", "label")
    assert_rows(high_confidence_df, [*expected, ("k6", "door")])
    assert_rows(
        matches_df.where("confidence < 0.3").select("code", "records"), [("k7", 1)]
    )


def make_cause_records(
    year: int, causes: dict[str, tuple[float, int]], sigma: float
) -> list[dict]:
    """Generate log-normal delay records from each cause's (median minutes, record count)."""
    rng = random.Random(year)
    return [
        {"_year": year, "incident": name, "min_delay": str(round(minutes * factor))}
        for name, (minutes, count) in causes.items()
        for factor in (rng.lognormvariate(0, sigma) for _ in range(count))
    ]


def test_crosswalk_handles_rare_label_early_code_and_unseen_cause(spark):
    labels = {
        "Door": (6, 20_000),
        "Detour": (40, 10_000),
        "Fire": (200, 30),
        "K1": (6, 1),
    }
    codes = {
        "K1": (6, 3000),
        "K2": (40, 1500),
        "K3": (200, 5),
        "K4": (15, 900),
        "K5": (44, 900),
    }
    log = make_cause_records(2024, labels, 0.4) + make_cause_records(2025, codes, 0.4)
    matches_df = crosswalk.match_codes_to_labels(make_input_df(spark, "raw_delay", log))
    matches = {row.code: row for row in matches_df.collect()}
    high_confidence = {
        code: row.label for code, row in matches.items() if row.confidence > 0.9
    }
    assert high_confidence == {"k1": "door", "k2": "detour", "k3": "fire"}
    assert matches["k1"].records == 3001
    assert (matches["k4"].label, matches["k4"].confidence) == (None, 0)
    assert matches["k5"].confidence < 0.1


def test_crosswalk_considers_all_labels_at_high_cardinality(spark):
    medians = {i: 50 * 1.028**i for i in range(600)}
    labels = {f"cause {i}": (minutes, 20) for i, minutes in medians.items()}
    codes = {f"k{i}": (minutes, 20) for i, minutes in medians.items()}
    log = make_cause_records(2024, labels, 0.005) + make_cause_records(
        2025, codes, 0.005
    )
    matches_df = crosswalk.match_codes_to_labels(make_input_df(spark, "raw_delay", log))
    assert_rows(matches_df.select("code", "label"), zip(codes, labels))


def test_crosswalk_keeps_codes_without_training_labels(spark):
    df = make_input_df(
        spark, "raw_delay", records("incident _year", ("K1", 2025), (" k1", 2025))
    )
    assert_rows(crosswalk.match_codes_to_labels(df), [("k1", 2, None, None)])
