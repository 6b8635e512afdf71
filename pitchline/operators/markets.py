"""What all bookmakers quote for an event: how their lines move, and how near they come to the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.asof import one_reply_per_snapshot


def line_history(events: DataFrame, replies: DataFrame) -> DataFrame:
    """``id, Sportbook, ts, line``: each bookmaker's line in every snapshot at or before the event's start.

    ``events`` has ``id, commence_time``; ``replies`` has ``payload_seq, event_id, snapshot_ts`` and ``quotes``, the
    array of ``book_quotes``.
    """
    snapshots = one_reply_per_snapshot(replies, ["quotes"])
    starts = events.select("id", "commence_time")
    held = starts.join(snapshots, (starts["id"] == snapshots["event_id"])
                       & (snapshots["snapshot_ts"] <= starts["commence_time"]))
    return (held.select("id", F.col("snapshot_ts").alias("ts"), F.explode("r.quotes").alias("q"))
            .select("id", F.col("q.Sportbook").alias("Sportbook"), "ts", F.col("q.TotalRunsLine").alias("line"))
            .filter(F.col("line").isNotNull()))


def line_movement(history: DataFrame) -> DataFrame:
    """Per event and bookmaker the first and last line of ``line_history``, and how often the line changed.

    Each day is summed up by itself before days are put in order, so an event that was polled for weeks is never
    sorted in one task.
    """
    key = ["id", "Sportbook"]
    before = F.lag("line").over(Window.partitionBy(*key, "day").orderBy("ts"))
    days = (history.withColumn("day", F.to_date("ts")).withColumn("before", before).groupBy(*key, "day")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("line") != F.col("before")).alias("changes"),
                 F.min(F.struct("ts", "line")).alias("open"), F.max(F.struct("ts", "line")).alias("close")))
    overnight = F.col("open.line") != F.lag("close.line").over(Window.partitionBy(*key).orderBy("day"))
    whole = (days.withColumn("overnight", F.coalesce(overnight, F.lit(False)).cast("long")).groupBy(*key)
             .agg(F.sum("n").alias("n_snapshots"), F.min("open").alias("open"), F.max("close").alias("close"),
                  F.sum(F.col("changes") + F.col("overnight")).alias("n_changes")))
    return whole.select(
        *key, "n_snapshots", F.col("open.ts").alias("open_ts"), F.col("open.line").alias("open_line"),
        F.col("close.ts").alias("close_ts"), F.col("close.line").alias("close_line"), "n_changes",
        (F.col("close.line") - F.col("open.line")).alias("line_move"))


def bookmaker_report(quoted: DataFrame) -> DataFrame:
    """Per bookmaker: events with a line, how far results fell from it, how often they went over, and its margin.

    ``quoted`` has one row per event with ``TotalRuns`` and ``quotes``. Events that hit the line exactly do not count for
    ``over_rate``; the margin is the mean over quotes whose prices are both above 0.
    """
    q = (quoted.select("TotalRuns", F.explode("quotes").alias("q")).select("TotalRuns", "q.*")
         .filter(F.col("TotalRunsLine").isNotNull()))
    miss = F.col("TotalRuns") - F.col("TotalRunsLine")
    priced = (F.col("TotalOverOdds") > 0) & (F.col("TotalUnderOdds") > 0)
    return q.groupBy("Sportbook").agg(
        F.count(F.lit(1)).alias("n_games"), F.avg(miss).alias("mean_miss"), F.avg(F.abs(miss)).alias("mean_abs_miss"),
        F.avg(F.when(miss != 0, (miss > 0).cast("double"))).alias("over_rate"),
        F.avg(F.when(priced, 1 / F.col("TotalOverOdds") + 1 / F.col("TotalUnderOdds") - 1)).alias("mean_margin"))


def best_prices(snapshots: DataFrame) -> DataFrame:
    """Per event and line the best Over and Under price of any bookmaker, and the margin of backing both.

    ``snapshots`` has ``id`` and ``books``, the parsed bookmakers of one reply. Every 'Over' or 'Under' of a totals market
    with a bookmaker key, a point and a price above 0 is an offer; equal prices go to the smaller key. A negative
    ``margin`` wins whatever the result.
    """
    offers = (snapshots.select("id", F.explode("books").alias("b"))
              .select("id", F.col("b.key").alias("book"), F.explode("b.markets").alias("m")).filter("m.key = 'totals'")
              .select("id", "book", F.explode("m.outcomes").alias("o"))
              .select("id", "book", "o.name", "o.price", F.col("o.point").alias("line"))
              .filter(F.col("name").isin("Over", "Under") & F.col("book").isNotNull() & F.col("line").isNotNull()
                      & (F.col("price") > 0)))

    def best(side: str):
        return F.min(F.when(F.col("name") == side, F.struct((-F.col("price")).alias("p"), "book"))).alias(side)

    found = offers.groupBy("id", "line").agg(F.count_distinct("book").cast("int").alias("n_books"), best("Over"), best("Under"))
    over, under = -F.col("Over.p"), -F.col("Under.p")
    return found.select(
        "id", "line", "n_books", over.alias("BestOver"), F.col("Over.book").alias("OverBook"), under.alias("BestUnder"),
        F.col("Under.book").alias("UnderBook"), (1 / over + 1 / under - 1).alias("margin"))
