"""Spark queries against their DuckDB reference statements over the sample tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from pitchline.plans import corrections, feeds, markets, study

CASES = {
    "parse_event_feed": (feeds.parse_event_feed, feeds.PARSE_EVENT_FEED_SQL),
    "ingest_event_feed": (feeds.ingest_event_feed, feeds.INGEST_EVENT_FEED_SQL),
    "missing_snapshot_days": (feeds.missing_snapshot_days, feeds.MISSING_SNAPSHOT_DAYS_SQL),
    "curated_venues": (feeds.curated_venues, feeds.CURATED_VENUES_SQL),
    "parse_venue_feed": (feeds.parse_venue_feed, feeds.PARSE_VENUE_FEED_SQL),
    "venue_directory": (feeds.venue_directory, feeds.VENUE_DIRECTORY_SQL),
    "decimal_quotes": (feeds.decimal_quotes, feeds.DECIMAL_QUOTES_SQL),
    "odds_snapshot_at_first_pitch": (study.odds_snapshot_at_first_pitch, study.ODDS_SNAPSHOT_AT_FIRST_PITCH_SQL),
    "line_movement": (markets.line_movement, markets.LINE_MOVEMENT_SQL),
    "resettle_same_day_games": (
        lambda spark, root: corrections.resettle_same_day_games(spark, root).select(
            "id", "OldGameID", "GameID", "OldTotalRuns", "TotalRuns"), corrections.SAME_DAY_GAMES_SQL),
    "first_complete_quote": (study.first_complete_quote, study.FIRST_COMPLETE_QUOTE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(small, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, small, name):
    query, sql = CASES[name]
    got = query(spark, small)
    want = duck.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)
