"""Betting-event snapshots: one reply per league and UTC day, listing that day's events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.text import utc_instant
from pitchline.sources.feeds import distinct_replies, usable_replies

EVENT_COLUMNS = ["id", "sport_key", "sport_title", "commence_time", "home_team", "away_team"]


def parse_event_feed(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of ``data`` in each usable reply, with its 0-based position ``pos``.

    Texts are kept as given; ``commence_time`` is read as a UTC instant (null if absent or unreadable).
    With ``dedupe=False`` landed copies stay, for consumers that reduce per id anyway.
    """
    replies = usable_replies(raw, "event_feed", keep=["snapshot_date"])
    if dedupe:
        replies = distinct_replies(replies)
    return (
        replies.select("payload_seq", "snapshot_date", F.posexplode("j.data").alias("pos", "e"))
        .select(
            "payload_seq", "snapshot_date", F.col("pos").cast("int").alias("pos"),
            F.col("e.id").alias("id"), F.col("e.sport_key").alias("sport_key"),
            F.col("e.sport_title").alias("sport_title"),
            utc_instant(F.col("e.commence_time")).alias("commence_time"),
            F.col("e.home_team").alias("home_team"), F.col("e.away_team").alias("away_team"),
        )
    )


def first_landed_events(parsed: DataFrame) -> DataFrame:
    """Every event id once, all six columns from its row with the smallest ``(payload_seq, pos)``.

    Earlier-landed replies win whatever their snapshot day, so a rescheduled game keeps the start time it
    was first stored with. ``min_by`` aggregates partially before the shuffle, so an id polled many times
    costs one row per task.
    """
    order = F.struct("payload_seq", "pos")
    return (
        parsed.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*EVENT_COLUMNS[1:]), order).alias("e"))
        .select("id", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS[1:]])
    )


def merge_events(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add newly parsed events to a stored events table; stored rows always win.

    Rows already stored keep their values; a new id takes its first-landed version.
    """
    new = first_landed_events(parsed).join(stored.select("id"), "id", "left_anti")
    return stored.select(*EVENT_COLUMNS).unionByName(new.select(*EVENT_COLUMNS))
