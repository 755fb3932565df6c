"""Results must not depend on the caller's Spark session configuration, and jobs must not modify it."""

from datetime import UTC, datetime, timedelta

import pytest

from costloom.plans.ingest import load_files
from costloom.queries import anomalies, curated, loading, streams
from costloom.session import tuned_for_small_files
from tests.compare import assert_matches_sql
from tests.rows import make_export_files_df, file_row, setting
from tests.test_queries_match_sql import QUERIES_WITH_SQL

# UTC+12:45, or UTC+13:45 during daylight saving time.
NON_UTC_TIMEZONE = "Pacific/Chatham"


@pytest.mark.parametrize(
    "query",
    [
        anomalies.spend_anomalies,
        curated.build_fact,
        loading.late_arrival_profile,
        streams.stream_load_monitor,
    ],
)
def test_results_match_sql_in_non_utc_timezone_with_ansi_disabled(
    spark, odd_dir, query
):
    with setting(spark, "spark.sql.session.timeZone", NON_UTC_TIMEZONE), setting(
        spark, "spark.sql.ansi.enabled", "false"
    ):
        assert_matches_sql(query(spark, odd_dir), QUERIES_WITH_SQL[query], odd_dir)


def test_ingest_timestamps_are_in_utc(spark, warehouse):
    with setting(spark, "spark.sql.session.timeZone", NON_UTC_TIMEZONE):
        load_files(make_export_files_df(spark, file_row("a", "{}")), warehouse)
    ingest_ts = warehouse.raw.read().first().ingest_ts.replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - ingest_ts) < timedelta(minutes=10)


def test_small_file_tuning_respects_and_restores_session_config(spark):
    with setting(spark, "spark.sql.files.openCostInBytes", "1m"):
        original_conf = spark.conf.getAll
        with tuned_for_small_files(spark):
            assert spark.conf.getAll.items() > original_conf.items()
        assert spark.conf.getAll == original_conf
