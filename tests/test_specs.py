"""Tests that every query expressible in SQL matches its SQL spec on four kinds of input data."""

import pytest

from tests.support.compare import assert_matches_sql, parametrize_queries
from tests.support.messy import make_messy_tables
from transitlake import tuning
from transitlake.specs import collect_sql_specs

SPECS = collect_sql_specs()
# The warehouse stages reject unparseable values, so `test_loads` covers them with valid input.
ANALYSES = list(collect_sql_specs("quality", "schedule", "delays", "streaming"))
QUERIES_REQUIRING_ARCHIVE = {"load_plan", "ingest_manifest", "resources_to_reload"}


class TestOnTheSample:
    @parametrize_queries(*ANALYSES)
    def test_matches_sql(self, result, query, data_dir):
        assert_matches_sql(result, SPECS[query], data_dir)


class TestOnMessyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of(**make_messy_tables(seed=1))

    @parametrize_queries(*ANALYSES)
    def test_matches_sql(self, result, query, data_dir):
        assert_matches_sql(result, SPECS[query], data_dir)
        assert result.num_rows > 0


class TestWithLargeDataPlansInAForeignSession:
    """Run with auto-broadcast off and skew handling forced, in a non-ANSI, non-UTC session."""

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of(**make_messy_tables(seed=2))

    @pytest.fixture(autouse=True)
    def settings(self, configure):
        configure(
            {
                tuning.MAX_GROUP_ROWS.key: 4,
                tuning.TILE_ROWS.key: 1,
                tuning.BUCKET_SKEW_THRESHOLD.key: 4,
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
                "spark.sql.shuffle.partitions": 3,
                "spark.sql.ansi.enabled": False,
                "spark.sql.session.timeZone": "America/St_Johns",
            }
        )

    @parametrize_queries(*ANALYSES)
    def test_matches_sql(self, result, query, data_dir):
        assert_matches_sql(result, SPECS[query], data_dir)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of()

    @parametrize_queries(
        *(name for name in SPECS if name not in QUERIES_REQUIRING_ARCHIVE)
    )
    def test_matches_sql(self, result, query, data_dir):
        assert_matches_sql(result, SPECS[query], data_dir)
