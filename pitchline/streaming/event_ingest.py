"""Continuous ingest of betting-event snapshots: each event's first-landed version, forever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.sources.events import EVENT_COLUMNS, first_landed_events, parse_event_feed
from pitchline.streaming.common import ensure_table, feed_stream, run_available

EVENTS_SCHEMA = ("id string, sport_key string, sport_title string, commence_time timestamp, "
                 "home_team string, away_team string")


def append_unseen_events(batch: DataFrame, table: str) -> None:
    """Append the batch's events whose id is not stored yet (first-landed version within the batch).

    Batches arrive in landing order, so an id's stored row is its first-landed version. A replayed batch
    finds its ids stored and appends nothing.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(table).select("id")
    new = first_landed_events(parse_event_feed(batch, dedupe=False)).join(stored, "id", "left_anti")
    new.select(*EVENT_COLUMNS).write.mode("append").parquet(table)


def ingest_events_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Run the ingest over every landed file not yet processed, then stop (restartable)."""
    ensure_table(spark, table, EVENTS_SCHEMA)
    run_available(feed_stream(spark, source, "event_feed", max_files_per_trigger),
                  lambda df, _: append_unseen_events(df, table), checkpoint)


def stored_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*EVENT_COLUMNS)
