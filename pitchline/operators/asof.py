"""As-of lookup of the odds snapshot in force at a given instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_reply_per_snapshot(replies: DataFrame, payload: list[str]) -> DataFrame:
    """``event_id, snapshot_ts, r``: of the replies for one event and snapshot time that with the smallest
    ``payload_seq``. Partial aggregation bounds the rows of an event that was polled again and again."""
    return (
        replies.filter(F.col("snapshot_ts").isNotNull() & F.col("event_id").isNotNull())
        .groupBy("event_id", "snapshot_ts")
        .agg(F.min_by(F.struct("payload_seq", *payload), "payload_seq").alias("r"))
    )


def snapshots_at_times(times: DataFrame, replies: DataFrame, payload: list[str]) -> DataFrame:
    """``times`` (``id, at``, further columns) with ``snapshot_ts`` and the payload of the reply in force at each instant.

    Gives what ``snapshot_at`` gives, for many instants per event: replies and instants of an event are put in one order
    and the last reply is carried forward, so no instant meets every earlier reply. A null instant gets nulls.
    """
    snapshots = one_reply_per_snapshot(replies, payload)
    carried = [c for c in times.columns if c not in ("id", "at")]
    asked = times.select("id", "at", F.lit(1).alias("_asked"), F.struct("at", *carried).alias("_row"))
    served = snapshots.select(F.col("event_id").alias("id"), F.col("snapshot_ts").alias("at"), F.lit(0).alias("_asked"),
                              F.struct("snapshot_ts", "r").alias("_reply"))
    order = Window.partitionBy("id").orderBy("at", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    held = (asked.unionByName(served, allowMissingColumns=True)
            .withColumn("_reply", F.last("_reply", ignorenulls=True).over(order)).filter("_asked = 1"))
    return held.select("id", "at", *[F.col(f"_row.{c}").alias(c) for c in carried], F.col("_reply.snapshot_ts").alias("snapshot_ts"),
                       *[F.col(f"_reply.r.{p}").alias(p) for p in payload])


def snapshot_at(events: DataFrame, replies: DataFrame, payload: list[str], carry: list[str] | None = None) -> DataFrame:
    """For each ``(id, commence_time)``, the reply for that event with the latest ``snapshot_ts`` at or
    before ``commence_time``; among equal timestamps the smallest ``payload_seq``.

    ``replies`` has ``payload_seq, event_id, snapshot_ts`` and the ``payload`` columns to carry. Events
    with no candidate keep one row with nulls. A chosen snapshot without quotes is still chosen.
    ``carry`` names further event columns to pass through (one row per event id), so callers need not
    join the result back to the rows they came from.

    Replies are first reduced to one per event and snapshot time; the range condition then runs as a residual
    of an equi-join on the event id.
    """
    carry = [c for c in (carry or []) if c not in ("id", "commence_time")]
    per_snapshot = one_reply_per_snapshot(replies, payload)
    targets = events.select("id", "commence_time", *carry).filter(F.col("commence_time").isNotNull())
    cond = (targets["id"] == per_snapshot["event_id"]) & (per_snapshot["snapshot_ts"] <= targets["commence_time"])
    joined = targets.join(per_snapshot, cond, "left")
    order = F.struct(F.col("snapshot_ts"), -F.col("r.payload_seq"))
    kept = [F.any_value(F.struct(*carry)).alias("e")] if carry else []
    chosen = (joined.groupBy("id", "commence_time")
              .agg(F.max_by(F.struct(F.col("snapshot_ts"), F.col("r")), order).alias("c"), *kept))
    return chosen.select(
        "id", "commence_time", *[F.col(f"e.{c}").alias(c) for c in carry],
        F.col("c.snapshot_ts").alias("snapshot_ts"),
        F.col("c.r.payload_seq").alias("payload_seq"), *[F.col(f"c.r.{p}").alias(p) for p in payload],
    )
