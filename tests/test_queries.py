"""Tests comparing each named query with its reference SQL."""

from datetime import UTC, datetime, timedelta
from importlib import import_module

import pytest

from airshed.operators.frames import BROADCAST_LIMIT_SETTING
from airshed.plans import get_query_catalog, ingestion, ingestion_sql
from tests.comparing import assert_matches_sql

QUERIES = get_query_catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "serving_bulk_file_from_exports",
        "serving_key_collisions",
        "stream_unusual_readings",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, use_settings, name
):
    use_settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


def test_result_is_independent_of_session_time_zone(spark, awkward_dir, use_settings):
    use_settings({"spark.sql.session.timeZone": "America/Denver"})
    name = "serving_key_collisions"
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


def test_published_events_match_reference_sql_and_include_publish_time(
    spark, awkward_dir
):
    published_df = ingestion.publish_export_events(spark, awkward_dir)
    assert_matches_sql(
        published_df.drop("ingestion_time"), ingestion_sql.PUBLISHED_FIELDS, awkward_dir
    )
    [(published_at,)] = published_df.select("ingestion_time").distinct().collect()
    assert (
        timedelta()
        <= datetime.now(UTC) - datetime.fromisoformat(published_at)
        < timedelta(hours=1)
    )
