"""Continuous flattening of odds replies into a quotes table, counting rejected replies as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.sources.odds import parse_odds_feed
from pitchline.sources.rejects import reject_reason
from pitchline.streaming.common import ensure_table, feed_stream, run_available

QUOTES_SCHEMA = ("payload_seq bigint, event_id string, odds_format string, snapshot_ts timestamp, book_pos int, "
                 "Sportbook string, market_pos int, market string, outcome_pos int, name string, price double, "
                 "point double")
REJECTS_SCHEMA = "feed string, payload_seq bigint, reason string"


def append_batch_quotes(batch: DataFrame, quotes: str, rejects: str) -> None:
    """Add the batch's quotes and its rejected replies. Readers drop copies, so a reply that lands twice or a batch that
    runs twice does no harm, and no batch reads what is stored."""
    parse_odds_feed(batch).write.mode("append").parquet(quotes)
    (reject_reason(batch, "odds_feed").filter(F.col("reason").isNotNull())
     .select(F.lit("odds_feed").alias("feed"), "payload_seq", "reason").write.mode("append").parquet(rejects))


def stored_quotes(spark: SparkSession, quotes: str) -> DataFrame:
    """The quotes of every reply once."""
    return spark.read.parquet(quotes).dropDuplicates(["payload_seq", "book_pos", "market_pos", "outcome_pos"])


def stored_reject_counts(spark: SparkSession, rejects: str) -> DataFrame:
    """``feed, reason, n``: how many replies were rejected so far, copies counted once."""
    return spark.read.parquet(rejects).distinct().groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("n"))


def quotes_stream(spark: SparkSession, source: str, quotes: str, rejects: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    ensure_table(spark, quotes, QUOTES_SCHEMA)
    ensure_table(spark, rejects, REJECTS_SCHEMA)
    run_available(feed_stream(spark, source, "odds_feed", max_files_per_trigger),
                  lambda df, _: append_batch_quotes(df, quotes, rejects), checkpoint)
