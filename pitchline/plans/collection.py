"""What a restarted collection still has to fetch; each function takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators.weather_join import play_hours
from pitchline.plans import enrichment as E
from pitchline.plans.landed import Landed
from pitchline.sources.boxscores import parse_boxscore_feed
from pitchline.sources.odds import odds_replies
from pitchline.sources.schedule import game_details


def missing_boxscores(landed: Landed) -> DataFrame:
    """``target``: ids of finished games without a box score."""
    finished = game_details(landed.table("schedule_feed")).filter("StatusCode = 'F' AND GameID IS NOT NULL")
    found = parse_boxscore_feed(landed.table("boxscore_feed")).select("GameID")
    return finished.select("GameID").join(found, "GameID", "left_anti").select(F.col("GameID").cast("string").alias("target"))


def missing_odds(events: DataFrame, replies: DataFrame) -> DataFrame:
    """``target``: ids of events without any odds snapshot at or before their start."""
    first = (replies.filter(F.col("snapshot_ts").isNotNull()).groupBy(F.col("event_id").alias("id"))
             .agg(F.min("snapshot_ts").alias("first")))
    late = F.col("first").isNull() | (F.col("first") > F.col("commence_time"))
    return events.join(first, "id", "left").filter(late).select(F.col("id").alias("target"))


def missing_weather_days(events: DataFrame, hours: DataFrame) -> DataFrame:
    """``target`` (park and UTC day) and ``n_waiting``, the events that need an hour of it for which no reading exists.

    A reading without values exists all the same: fetching it again would not change it.
    """
    needed = play_hours(events, ["StadiumID"])
    known = hours.select(F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude"), "hour")
    waiting = needed.join(known, ["Latitude", "Longitude", "hour"], "left_anti")
    target = F.concat_ws(" ", F.col("StadiumID").cast("string"), F.date_format("hour", "yyyy-MM-dd"))
    return waiting.groupBy(target.alias("target")).agg(F.count_distinct("id").alias("n_waiting"))


def missing_requests(spark: SparkSession, root: str) -> DataFrame:
    """The box scores, odds and weather days that games still need, each until a usable reply covers it."""
    landed = Landed(spark, root)
    events = E.current_events(landed)
    replies = odds_replies(landed.table("odds_feed"), dedupe=False, fmt="decimal")
    parts = {
        "boxscore_feed": missing_boxscores(landed).withColumn("n_waiting", F.lit(1).cast("long")),
        "odds_feed": missing_odds(events, replies).withColumn("n_waiting", F.lit(1).cast("long")),
        "weather_feed": missing_weather_days(events, E.imperial_hours(landed)),
    }
    boxscores, odds, weather = [part.select(F.lit(feed).alias("feed"), "target", "n_waiting") for feed, part in parts.items()]
    return boxscores.unionByName(odds).unionByName(weather)
