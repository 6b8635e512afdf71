"""Streaming jobs run over the landed feeds: each function takes ``(spark, root)``, processes every landed
reply available now in micro-batches (checkpointed below ``spark.checkpoint.dir``), and returns the
resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline.session import prepare, scratch_path
from pitchline.streaming import event_ingest, line_at_first_pitch, odds_quotes, weather_hours


def landing_path(root: str, feed: str) -> str:
    """Stream source of one landed feed: ``<root>/<feed>.parquet`` as a file-stream glob (a single file or
    a folder of landed files)."""
    return f"{root.rstrip('/')}/{feed}[.]parquet"


def stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Events ingested continuously: each id's first-landed version, kept across restarts."""
    prepare(spark)
    out = scratch_path(spark, "streams/event_ingest")
    event_ingest.ingest_events_stream(spark, landing_path(root, "event_feed"), f"{out}/table", f"{out}/checkpoint")
    return event_ingest.stored_events(spark, f"{out}/table")


def stream_odds_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Odds replies flattened continuously into a quotes table, each reply once."""
    prepare(spark)
    out = scratch_path(spark, "streams/odds_quotes")
    odds_quotes.quotes_stream(spark, landing_path(root, "odds_feed"), f"{out}/quotes", f"{out}/rejects",
                              f"{out}/checkpoint")
    return odds_quotes.stored_quotes(spark, f"{out}/quotes")


def stream_weather_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings per place maintained continuously, later replies replacing earlier readings."""
    prepare(spark)
    out = scratch_path(spark, "streams/weather_hours")
    weather_hours.weather_stream(spark, landing_path(root, "weather_feed"), f"{out}/table", f"{out}/checkpoint")
    return weather_hours.stored_readings(spark, f"{out}/table")


def stream_line_at_first_pitch(spark: SparkSession, root: str) -> DataFrame:
    """Each event's line at first pitch from event and odds replies arriving as one stream."""
    prepare(spark)
    out = scratch_path(spark, "streams/line_at_first_pitch")
    line_at_first_pitch.line_stream(spark, landing_path(root, "event_feed"), landing_path(root, "odds_feed"),
                                    f"{out}/state", f"{out}/checkpoint")
    return line_at_first_pitch.current_lines(spark, f"{out}/state")
