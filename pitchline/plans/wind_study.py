"""Venue wind study: regular-season games with their first-market line and the weather around first
pitch, flagging wind blowing in from centre field. Each function takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.weather import weather_label
from pitchline.functions.wind import wind_into
from pitchline.operators.asof import snapshot_at
from pitchline.operators.columns import drop_empty_columns
from pitchline.operators.weather_join import game_window_weather as window_weather
from pitchline.plans import enrichment as E
from pitchline.plans.landed import Landed
from pitchline.sources.odds import first_market_quote, odds_replies
from pitchline.sources.schedule import parse_schedule_feed, select_games
from pitchline.sources.venues import curated_venues
from pitchline.sources.weather import parse_weather_feed


def located_games(landed: Landed, seasons=None, venue_ids=None) -> DataFrame:
    """Scored regular-season games with their park's coordinates and bearing (known parks only)."""
    games = select_games(parse_schedule_feed(landed.table("schedule_feed"), dedupe=False), seasons, venue_ids)
    parks = curated_venues(landed.table("ballparks")).select("StadiumID", "Latitude", "Longitude", "CompassBearing")
    return games.join(parks, "StadiumID", "inner")


def metric_hours(landed: Landed) -> DataFrame:
    return parse_weather_feed(landed.table("weather_feed")).filter(F.col("units") == "metric")


def game_window_weather(spark: SparkSession, root: str) -> DataFrame:
    """Metric weather within an hour of each game's start, in imperial units, with circular mean
    direction and modal weather code; games without samples are dropped."""
    landed = Landed(spark, root)
    return window_weather(located_games(landed), metric_hours(landed))


def wind_study_table(landed: Landed, seasons=None, venue_ids=None) -> DataFrame:
    """The study rows before empty columns are dropped.

    The betting event of a game comes from matching events to games (date and teams), not from the game
    id. The quote is the first totals market of the American-format snapshot at first pitch; games
    without a complete quote or without weather samples are left out.
    """
    games = located_games(landed, seasons, venue_ids)
    matched = E.matched_events(landed).filter(F.col("GameID").isNotNull())
    event_of_game = matched.groupBy("GameID").agg(
        F.min_by("id", F.struct("commence_time", "id")).alias("event_id"))
    keyed = games.join(event_of_game, "GameID", "inner")
    replies = odds_replies(landed.table("odds_feed"), dedupe=False, fmt="american").select(
        "payload_seq", "event_id", "snapshot_ts", first_market_quote(F.col("books")).alias("q"))
    targets = keyed.select(F.col("event_id").alias("id"), F.col("game_ts").alias("commence_time")).distinct()
    quotes = (snapshot_at(targets, replies, ["q"])
              .select(F.col("id").alias("event_id"), F.col("commence_time").alias("game_ts"), "q.*")
              .filter(F.col("TotalRunLine").isNotNull() & F.col("OddsOver").isNotNull()
                      & F.col("OddsUnder").isNotNull()))
    weather = window_weather(games, metric_hours(landed))
    rows = keyed.join(quotes, ["event_id", "game_ts"], "inner").join(weather, "GameID", "inner")
    total = F.col("home_score") + F.col("away_score")
    return rows.select(
        F.col("game_ts").alias("GameDate"), "GameID", "StadiumID", F.col("season").alias("Season"),
        "CompassBearing", F.col("away_score").alias("AwayScore"), F.col("home_score").alias("HomeScore"),
        total.alias("TotalRuns"), "TotalRunLine", "OddsOver", "OddsUnder", "WindDirection", "WindSpeedMPH",
        "TempF", "Humidity", weather_label(F.col("WeatherCode")).alias("Condition"),
        (total - F.col("TotalRunLine")).alias("Differential"),
        wind_into(F.col("CompassBearing"), F.col("WindDirection")).alias("Into?"),
    )


def venue_wind_study(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and season, games with line, weather and wind-in flag; all-empty columns dropped."""
    return drop_empty_columns(wind_study_table(Landed(spark, root)))


def drop_empty_game_log_columns(spark: SparkSession, root: str) -> DataFrame:
    """The venue game log without the columns that are empty in every row."""
    from pitchline.plans.venue_report import game_log
    return drop_empty_columns(game_log(Landed(spark, root)))
