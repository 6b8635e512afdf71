"""Replies that yield no usable data, classified and counted instead of failing the job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.schemas import MARKET, OUTCOME
from pitchline.sources.feeds import is_json_object, parse_body

# The element each feed's reply must carry, and whether it must be an array (else an object).
EXPECTED = {
    "event_feed": ("data", True),
    "odds_feed": ("data", False),
    "schedule_feed": ("dates", True),
    "boxscore_feed": ("teams", False),
    "weather_feed": ("hourly.time", True),
    "venue_feed": ("venues", True),
}


def _odds_reasons(j: Column) -> Column:
    books = j["data"]["bookmakers"]
    markets = F.flatten(F.transform(
        books, lambda b: F.coalesce(b["markets"], F.array().cast(f"array<{MARKET.simpleString()}>"))))
    totals = F.filter(markets, lambda m: m["key"] == "totals")

    def has(m, name):
        return F.exists(F.coalesce(m["outcomes"], F.array().cast(f"array<{OUTCOME.simpleString()}>")),
                        lambda o: F.coalesce(o["name"] == name, F.lit(False)))

    return (F.when(F.coalesce(F.size(books), F.lit(0)) <= 0, "no_bookmakers")
            .when(F.size(totals) == 0, "no_totals")
            .when(~F.exists(totals, lambda m: has(m, "Over") & has(m, "Under")), "incomplete_totals"))


def reject_reason(raw: DataFrame, feed: str) -> DataFrame:
    """``payload_seq, reason`` for every landed row; ``reason`` is null for a usable reply.

    Reasons, first match wins: 'http_error', 'null_body', 'bad_json' (not a JSON object), 'no_data' (the
    expected element is absent or of the wrong kind) and, for odds, 'no_bookmakers', 'no_totals',
    'incomplete_totals'. A value of another type than declared is null and rejects nothing else of its reply.
    """
    path, _ = EXPECTED[feed]
    j = F.col("j")
    element = j
    for part in path.split("."):
        element = element[part]
    reason = (F.when(F.col("http_status") != 200, "http_error")
              .when(F.col("body").isNull(), "null_body")
              .when(~is_json_object(j, F.col("body")), "bad_json")
              .when(element.isNull(), "no_data"))
    if feed == "odds_feed":
        reason = F.coalesce(reason, _odds_reasons(j))
    parsed = raw.select("payload_seq", "http_status", "body", parse_body(F.col("body"), feed).alias("j"))
    return parsed.select("payload_seq", reason.alias("reason"))


def reject_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """``feed, reason, n``: each distinct ``payload_seq`` of each feed counted once under its reason."""
    parts = [reject_reason(raw, feed).filter(F.col("reason").isNotNull())
             .select(F.lit(feed).alias("feed"), "payload_seq", "reason") for feed, raw in raws.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.distinct().groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("n"))


def missing_snapshot_days(raw: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per league, the UTC days in ``[start, end]`` with no usable reply carrying a ``data`` array.

    The defaults are the smallest and largest ``snapshot_date`` of all rows; only those two dates reach the
    driver. Each league is expanded to the day range by a generator (no join), then fetched days are
    removed with an anti-join.
    """
    if start is None or end is None:
        bounds = raw.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")).first()
        start = start or bounds["lo"]
        end = end or bounds["hi"]
    if start is None or end is None:
        return raw.sparkSession.createDataFrame([], "sport_key string, snapshot_date date")
    days = (raw.select("sport_key").distinct()
            .select("sport_key", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("snapshot_date")))
    fetched = (raw.filter(F.col("http_status") == 200)
               .select("sport_key", "snapshot_date", "body", parse_body(F.col("body"), "event_feed").alias("j"))
               .filter(is_json_object(F.col("j"), F.col("body")) & F.col("j.data").isNotNull())
               .select("sport_key", "snapshot_date"))
    return days.join(fetched, ["sport_key", "snapshot_date"], "left_anti")
