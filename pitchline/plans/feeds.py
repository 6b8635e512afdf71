"""Feed-level tables: each function takes ``(spark, root)`` with ``root`` the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import columns, form
from pitchline.operators.matching import team_name_variants as name_variants
from pitchline.plans.landed import Landed
from pitchline.sources import boxscores, events, odds, rejects, schedule, venues, weather
from pitchline.sources.feeds import FEEDS


def parse_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """Landed event snapshots flattened to one row per listed event, with its position in the reply."""
    return events.parse_event_feed(Landed(spark, root).table("event_feed"))


def ingest_event_feed(spark: SparkSession, root: str) -> DataFrame:
    """The stored events table: every event id once, its first-landed version winning."""
    return events.first_landed_events(events.parse_event_feed(Landed(spark, root).table("event_feed"), dedupe=False))


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the UTC days never fetched successfully, for a restarted backfill."""
    return rejects.missing_snapshot_days(Landed(spark, root).table("event_feed"))


def parse_schedule_feed(spark: SparkSession, root: str) -> DataFrame:
    """Schedule replies flattened to one row per listed game."""
    return schedule.parse_schedule_feed(Landed(spark, root).table("schedule_feed"))


def select_games(spark: SparkSession, root: str) -> DataFrame:
    """Scored regular-season games, one row per game (defaults of ``select_games``)."""
    return schedule.select_games(schedule.parse_schedule_feed(Landed(spark, root).table("schedule_feed"), dedupe=False))


def team_recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Recent runs and rest of both teams before every regular-season game, played or to come."""
    listed = schedule.parse_schedule_feed(Landed(spark, root).table("schedule_feed"), dedupe=False)
    return form.team_recent_form(schedule.select_games(listed, scored_only=False))


def game_details(spark: SparkSession, root: str) -> DataFrame:
    """The venue-report fields of every listed game."""
    return schedule.game_details(Landed(spark, root).table("schedule_feed"))


GAME_CATEGORIES = ["DayNight", "GameType", "HomeTeamAbbr", "AwayTeamAbbr", "Condition", "VenueID"]
GAME_NUMBERS = ["Season", "ScheduledInnings", "SeriesGameNumber", "Temperature", "HomeScore", "AwayScore"]


def assign_feature_roles(spark: SparkSession, root: str, categoricals: list[str] | None = None) -> DataFrame:
    """The fields of each game as model inputs: the listed columns as categories, all others as numbers."""
    games = game_details(spark, root).filter(F.col("GameID").isNotNull())
    return columns.assign_feature_roles(games.select("GameID", *GAME_CATEGORIES, *GAME_NUMBERS),
                                        GAME_CATEGORIES if categoricals is None else categoricals, keys=["GameID"])


def parse_odds_feed(spark: SparkSession, root: str) -> DataFrame:
    """Odds replies flattened to one row per bookmaker, market and outcome."""
    return odds.parse_odds_feed(Landed(spark, root).table("odds_feed"))


def decimal_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every flattened quote with its price on the decimal scale."""
    return odds.decimal_quotes(odds.parse_odds_feed(Landed(spark, root).table("odds_feed")))


def parse_weather_feed(spark: SparkSession, root: str) -> DataFrame:
    """One weather reading per requested place, unit system and UTC hour."""
    return weather.parse_weather_feed(Landed(spark, root).table("weather_feed"))


def parse_venue_feed(spark: SparkSession, root: str) -> DataFrame:
    """The league venue list from its latest successful fetch."""
    return venues.parse_venue_feed(Landed(spark, root).table("venue_feed"))


def venue_directory(spark: SparkSession, root: str) -> DataFrame:
    """All league venues by name, with placeholders for missing names and places."""
    return venues.venue_directory(venues.parse_venue_feed(Landed(spark, root).table("venue_feed")))


def curated_venues(spark: SparkSession, root: str) -> DataFrame:
    """The curated park list, one row per park, later entries overriding earlier ones."""
    return venues.curated_venues(Landed(spark, root).table("ballparks"))


def parse_boxscore_feed(spark: SparkSession, root: str) -> DataFrame:
    """Box scores flattened to one row per game."""
    return boxscores.parse_boxscore_feed(Landed(spark, root).table("boxscore_feed"))


def feed_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed replies without usable data, per feed and reason."""
    landed = Landed(spark, root)
    return rejects.reject_counts({name: landed.table(name) for name in FEEDS})


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings and occurrences per normalised team name in the event and schedule feeds."""
    landed = Landed(spark, root)
    return name_variants(events.parse_event_feed(landed.table("event_feed")),
                         schedule.parse_schedule_feed(landed.table("schedule_feed")))


# ------------------------------------------------------------------------------------------ reference SQL
# DuckDB statements of some feed tables over the landed tables registered as views under their names.
# tests/test_reference_sql.py compares them with the Spark queries.

USABLE_EVENT_REPLIES_SQL = """
    SELECT DISTINCT ON (payload_seq) payload_seq, sport_key, snapshot_date, body
    FROM event_feed
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

PARSE_EVENT_FEED_SQL = f"""
WITH usable AS ({USABLE_EVENT_REPLIES_SQL}),
elems AS (
    SELECT payload_seq, snapshot_date,
           unnest(json_extract(body, '$.data[*]')) AS e,
           generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS pos
    FROM usable WHERE json_type(body, '$.data') = 'ARRAY'
)
SELECT payload_seq, snapshot_date, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.sport_key') AS sport_key,
       json_extract_string(e, '$.sport_title') AS sport_title,
       try_strptime(json_extract_string(e, '$.commence_time'), '%Y-%m-%dT%H:%M:%SZ') AS commence_time,
       json_extract_string(e, '$.home_team') AS home_team, json_extract_string(e, '$.away_team') AS away_team
FROM elems
"""

INGEST_EVENT_FEED_SQL = f"""
SELECT id, arg_min_null(sport_key, (payload_seq, pos)) AS sport_key,
       arg_min_null(sport_title, (payload_seq, pos)) AS sport_title,
       arg_min_null(commence_time, (payload_seq, pos)) AS commence_time,
       arg_min_null(home_team, (payload_seq, pos)) AS home_team,
       arg_min_null(away_team, (payload_seq, pos)) AS away_team
FROM ({PARSE_EVENT_FEED_SQL}) WHERE id IS NOT NULL GROUP BY id
"""

MISSING_SNAPSHOT_DAYS_SQL = f"""
WITH bounds AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM event_feed),
leagues AS (SELECT DISTINCT sport_key FROM event_feed),
days AS (SELECT sport_key, CAST(d AS DATE) AS snapshot_date
         FROM leagues, bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)),
fetched AS (SELECT DISTINCT sport_key, snapshot_date FROM ({USABLE_EVENT_REPLIES_SQL})
            WHERE json_type(body, '$.data') = 'ARRAY')
SELECT sport_key, snapshot_date FROM days
EXCEPT SELECT sport_key, snapshot_date FROM fetched
"""

CURATED_VENUES_SQL = """
SELECT StadiumID,
       arg_max_null(StadiumName, entry_no) AS StadiumName, arg_max_null(City, entry_no) AS City,
       arg_max_null(State, entry_no) AS State, arg_max_null(Latitude, entry_no) AS Latitude,
       arg_max_null(Longitude, entry_no) AS Longitude, arg_max_null(FieldInfo, entry_no) AS FieldInfo,
       arg_max_null(CompassBearing, entry_no) AS CompassBearing, arg_max_null(OutdoorOnly, entry_no) AS OutdoorOnly
FROM ballparks WHERE StadiumID IS NOT NULL GROUP BY StadiumID
"""

PARSE_VENUE_FEED_SQL = """
WITH latest AS (
    SELECT body FROM venue_feed
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.venues') = 'ARRAY'
    ORDER BY fetched_at DESC, payload_seq DESC LIMIT 1
), v AS (SELECT unnest(json_extract(body, '$.venues[*]')) AS v FROM latest)
SELECT CAST(json_extract(v, '$.id') AS INTEGER) AS StadiumID, json_extract_string(v, '$.name') AS StadiumName,
       json_extract_string(v, '$.location.city') AS City, json_extract_string(v, '$.location.state') AS State,
       CAST(json_extract(v, '$.location.defaultCoordinates.latitude') AS DOUBLE) AS Latitude,
       CAST(json_extract(v, '$.location.defaultCoordinates.longitude') AS DOUBLE) AS Longitude,
       coalesce(json_extract_string(v, '$.fieldInfo.description'), '') AS FieldInfo
FROM v
"""

VENUE_DIRECTORY_SQL = f"""
SELECT StadiumID, coalesce(StadiumName, 'Unknown') AS StadiumName, coalesce(City, 'Unknown') AS City,
       coalesce(State, 'N/A') AS State
FROM ({PARSE_VENUE_FEED_SQL}) ORDER BY 2, 1
"""

DECIMAL_QUOTES_SQL = """
WITH usable AS (
    SELECT DISTINCT ON (payload_seq) payload_seq, odds_format, body FROM odds_feed
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
), b AS (
    SELECT payload_seq, odds_format, unnest(json_extract(body, '$.data.bookmakers[*]')) AS b,
           generate_subscripts(json_extract(body, '$.data.bookmakers[*]'), 1) - 1 AS book_pos
    FROM usable
), m AS (
    SELECT payload_seq, odds_format, book_pos, unnest(json_extract(b, '$.markets[*]')) AS m,
           generate_subscripts(json_extract(b, '$.markets[*]'), 1) - 1 AS market_pos
    FROM b
), o AS (
    SELECT payload_seq, odds_format, book_pos, market_pos, unnest(json_extract(m, '$.outcomes[*]')) AS o,
           generate_subscripts(json_extract(m, '$.outcomes[*]'), 1) - 1 AS outcome_pos
    FROM m
), p AS (
    SELECT payload_seq, CAST(book_pos AS INTEGER) AS book_pos, CAST(market_pos AS INTEGER) AS market_pos,
           CAST(outcome_pos AS INTEGER) AS outcome_pos, odds_format,
           CAST(json_extract(o, '$.price') AS DOUBLE) AS price
    FROM o WHERE json_extract_string(o, '$.name') IS NOT NULL
)
SELECT *, CASE WHEN odds_format = 'decimal' THEN price
               WHEN odds_format = 'american' AND price > 0 THEN round_even(price / 100 + 1, 2)
               WHEN odds_format = 'american' AND price < 0 THEN round_even(100 / abs(price) + 1, 2)
          END AS decimal_price
FROM p
"""
