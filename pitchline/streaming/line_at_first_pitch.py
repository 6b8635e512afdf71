"""Continuous line at first pitch: events and odds replies arrive as one stream; each event's quote row
is emitted once the stream clock (latest ``fetched_at`` seen) passes its start, and re-emitted whenever a
later-landed reply changes the chosen snapshot. The current table keeps each event's latest emission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators.asof import snapshot_at
from pitchline.operators.pricing import QUOTE_COLUMNS
from pitchline.schemas import RAW
from pitchline.sources.events import parse_event_feed
from pitchline.sources.odds import first_complete_quote, odds_replies
from pitchline.streaming.common import ensure_table, feed_stream, run_available
from pitchline.streaming.event_ingest import EVENTS_SCHEMA, append_unseen_events

REPLIES_SCHEMA = ("payload_seq bigint, event_id string, snapshot_ts timestamp, TotalRunsLine double, "
                  "TotalOverOdds double, TotalUnderOdds double, Sportbook string")
EMITTED_SCHEMA = ("id string, commence_time timestamp, snapshot_ts timestamp, TotalRunsLine double, "
                  "TotalOverOdds double, TotalUnderOdds double, Sportbook string, batch_id bigint")
CLOCK_SCHEMA = "batch_id bigint, clock timestamp"
_COMMON = ["payload_seq", "fetched_at", "http_status", "body", "sport_key", "snapshot_date", "event_id",
           "requested_at", "odds_format"]


def _common(df: DataFrame, feed: str) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in RAW["event_feed"].fields + RAW["odds_feed"].fields}
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in _COMMON]
    return df.select(F.lit(feed).alias("feed"), *cols)


def _paths(root: str) -> dict[str, str]:
    return {k: f"{root}/{k}" for k in ("events", "replies", "emitted", "clock")}


def process_batch(batch: DataFrame, batch_id: int, root: str, fmt: str = "decimal") -> None:
    spark = batch.sparkSession
    p = _paths(root)
    events_raw = batch.filter(F.col("feed") == "event_feed").select(*[f.name for f in RAW["event_feed"].fields])
    odds_raw = batch.filter(F.col("feed") == "odds_feed").select(*[f.name for f in RAW["odds_feed"].fields])
    append_unseen_events(events_raw, p["events"])
    seen = spark.read.parquet(p["replies"]).select("payload_seq")
    (odds_replies(odds_raw, dedupe=True, fmt=fmt).join(seen, "payload_seq", "left_anti")
     .select("payload_seq", "event_id", "snapshot_ts", first_complete_quote(F.col("books")).alias("q"))
     .select("payload_seq", "event_id", "snapshot_ts", *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS])
     .write.mode("append").parquet(p["replies"]))

    previous = spark.read.parquet(p["clock"]).agg(F.max("clock")).first()[0]
    batch_clock = batch.agg(F.max("fetched_at")).first()[0]
    clock = max([c for c in (previous, batch_clock) if c is not None], default=None)
    touched = (odds_raw.select(F.col("event_id").alias("id"))
               .unionByName(parse_event_feed(events_raw, dedupe=False).select("id")))
    emit(spark, root, batch_id, touched, previous, clock)
    # Last, so that a batch repeated after a stop still sees which starts it has to emit.
    if clock is not None and clock != previous:
        spark.createDataFrame([(batch_id, clock)], CLOCK_SCHEMA).write.mode("append").parquet(p["clock"])


def emit(spark: SparkSession, root: str, batch_id: int, touched: DataFrame | None, previous, clock) -> None:
    """Recompute and append the rows of affected events whose start the clock has passed.

    Affected events are those ``touched`` by the batch (new event or new reply) and those whose start the
    clock passed since the previous batch. With ``touched`` None every due event is recomputed.
    """
    p = _paths(root)
    events = spark.read.parquet(p["events"]).filter(F.col("commence_time").isNotNull())
    if clock is None:
        return
    due = events.filter(F.col("commence_time") <= F.lit(clock))
    if touched is not None:
        newly_due = due.filter(F.col("commence_time") > F.lit(previous)) if previous is not None else due
        affected = touched.unionByName(newly_due.select("id")).distinct()
        due = due.join(affected, "id", "left_semi")
    replies = spark.read.parquet(p["replies"]).join(due.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    rows = snapshot_at(due, replies, QUOTE_COLUMNS)
    (rows.select("id", "commence_time", "snapshot_ts", *QUOTE_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
     .write.mode("append").parquet(p["emitted"]))


def line_stream(spark: SparkSession, event_source: str, odds_source: str, root: str, checkpoint: str,
                max_files_per_trigger: int | None = None, flush: bool = True) -> None:
    """Run over everything landed so far. ``flush`` emits events whose start lies beyond the clock too,
    as at the end of input."""
    p = _paths(root)
    ensure_table(spark, p["events"], EVENTS_SCHEMA)
    ensure_table(spark, p["replies"], REPLIES_SCHEMA)
    ensure_table(spark, p["emitted"], EMITTED_SCHEMA)
    ensure_table(spark, p["clock"], CLOCK_SCHEMA)
    stream = (_common(feed_stream(spark, event_source, "event_feed", max_files_per_trigger), "event_feed")
              .unionByName(_common(feed_stream(spark, odds_source, "odds_feed", max_files_per_trigger), "odds_feed")))
    run_available(stream, lambda df, bid: process_batch(df, bid, root), checkpoint)
    if flush:
        last = spark.read.parquet(p["emitted"]).agg(F.max("batch_id")).first()[0]
        far = spark.read.parquet(p["events"]).agg(F.max("commence_time")).first()[0]
        # Under the last batch's number, so that rows of any later batch replace these.
        emit(spark, root, last or 0, None, None, far)


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each event's latest emitted row."""
    emitted = spark.read.parquet(_paths(root)["emitted"])
    cols = ["commence_time", "snapshot_ts", *QUOTE_COLUMNS]
    return (emitted.groupBy("id").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in cols]))
