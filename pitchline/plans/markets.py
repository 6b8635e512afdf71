"""Jobs on what bookmakers quote; each function takes ``(spark, root)`` with ``root`` the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import markets
from pitchline.operators.asof import snapshot_at, snapshots_at_times
from pitchline.plans import enrichment as E
from pitchline.plans.feeds import INGEST_EVENT_FEED_SQL
from pitchline.plans.landed import Landed
from pitchline.sources.odds import book_quotes, first_complete_quote, odds_replies


def _replies(landed: Landed) -> DataFrame:
    return odds_replies(landed.table("odds_feed"), dedupe=False, fmt="decimal")


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    """How each bookmaker's line for an event moved from its first to its last snapshot before first pitch."""
    landed = Landed(spark, root)
    replies = _replies(landed).withColumn("quotes", book_quotes(F.col("books")))
    return markets.line_movement(markets.line_history(E.events_table(landed), replies))


def line_before_first_pitch(spark: SparkSession, root: str, minutes: tuple[int, ...] = (1440, 180, 60, 0)) -> DataFrame:
    """The first complete quote of each event as it stood so many minutes before first pitch."""
    landed = Landed(spark, root)
    ahead = F.explode(F.array(*map(F.lit, minutes))).alias("minutes_before")
    starts = E.events_table(landed).filter(F.col("commence_time").isNotNull()).select("id", "commence_time", ahead)
    times = starts.select("id", (F.col("commence_time") - F.make_dt_interval(mins=F.col("minutes_before"))).alias("at"),
                          "minutes_before")
    replies = _replies(landed).withColumn("q", first_complete_quote(F.col("books")))
    return snapshots_at_times(times, replies, ["q"]).select("id", "minutes_before", "snapshot_ts", "q.*")


def bookmaker_report(spark: SparkSession, root: str) -> DataFrame:
    """How near each bookmaker's line at first pitch came to the result, how often games went over it, its margin."""
    landed = Landed(spark, root)
    games = E.current_events(landed)
    replies = _replies(landed).withColumn("quotes", book_quotes(F.col("books")))
    return markets.bookmaker_report(snapshot_at(games, replies, ["quotes"], carry=["TotalRuns"]))


def best_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """The best Over and Under price at first pitch for each event and line, and what backing both would cost."""
    landed = Landed(spark, root)
    return markets.best_prices(snapshot_at(E.events_table(landed), _replies(landed), ["books"]))


# ------------------------------------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables registered as views under their names. tests/test_reference_sql.py compares
# them with the Spark queries.

# Each bookmaker's line in every snapshot: event_id, ts, book, line.
BOOK_LINES_SQL = """
    SELECT event_id, ts, book, line FROM (
        SELECT event_id, ts, book, line, row_number() OVER (PARTITION BY event_id, ts, book ORDER BY book_pos, market_pos) AS nth
        FROM (
            SELECT event_id, ts, book, book_pos, market_pos,
                   arg_min_null(CAST(json_extract(o, '$.point') AS DOUBLE), outcome_pos)
                       FILTER (json_extract_string(o, '$.name') = 'Over') AS line
            FROM (
                SELECT *, unnest(json_extract(m, '$.outcomes[*]')) AS o,
                       generate_subscripts(json_extract(m, '$.outcomes[*]'), 1) AS outcome_pos
                FROM (
                    SELECT event_id, ts, json_extract_string(b, '$.key') AS book, book_pos, unnest(json_extract(b, '$.markets[*]')) AS m,
                           generate_subscripts(json_extract(b, '$.markets[*]'), 1) AS market_pos
                    FROM (
                        SELECT event_id, ts, unnest(json_extract(body, '$.data.bookmakers[*]')) AS b,
                               generate_subscripts(json_extract(body, '$.data.bookmakers[*]'), 1) AS book_pos
                        FROM (
                            SELECT DISTINCT ON (event_id, ts) event_id, ts, body FROM (
                                SELECT *, try_strptime(json_extract_string(body, '$.timestamp'), '%Y-%m-%dT%H:%M:%SZ') AS ts
                                FROM odds_feed WHERE http_status = 200 AND odds_format = 'decimal' AND json_valid(body)
                                  AND json_type(body, '$.data') = 'OBJECT')
                            WHERE ts IS NOT NULL ORDER BY event_id, ts, payload_seq)))
                WHERE json_extract_string(m, '$.key') = 'totals')
            GROUP BY event_id, ts, book, book_pos, market_pos
            HAVING count(*) FILTER (json_extract_string(o, '$.name') = 'Over') > 0
               AND count(*) FILTER (json_extract_string(o, '$.name') = 'Under') > 0)
        WHERE book IS NOT NULL)
    WHERE nth = 1 AND line IS NOT NULL
"""

LINE_MOVEMENT_SQL = f"""
SELECT id, book AS Sportbook, count(*) AS n_snapshots, min(ts) AS open_ts, arg_min(line, ts) AS open_line, max(ts) AS close_ts,
       arg_max(line, ts) AS close_line, count(*) FILTER (line <> before) AS n_changes,
       arg_max(line, ts) - arg_min(line, ts) AS line_move
FROM (SELECT e.id, q.book, q.ts, q.line, lag(q.line) OVER (PARTITION BY e.id, q.book ORDER BY q.ts) AS before
      FROM ({INGEST_EVENT_FEED_SQL}) e JOIN ({BOOK_LINES_SQL}) q ON q.event_id = e.id AND q.ts <= e.commence_time)
GROUP BY id, book
"""
