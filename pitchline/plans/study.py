"""The weather and over/under study: each function takes ``(spark, root)`` with ``root`` the folder of
landed tables and returns one table of the study."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.betting import american_to_decimal
from pitchline.operators import reports
from pitchline.operators.asof import snapshot_at
from pitchline.operators.pricing import PRICE_COLUMNS, settle_quotes
from pitchline.plans import enrichment as E
from pitchline.plans.feeds import INGEST_EVENT_FEED_SQL
from pitchline.plans.landed import Landed
from pitchline.session import cut_lineage
from pitchline.sources.odds import first_market_quote as market_rule
from pitchline.sources.odds import first_over_quote as over_rule
from pitchline.sources.odds import odds_replies

# Stored priced tables are rebuilt from replies fetched before this instant (UTC) by default.
BACKFILL_AS_OF = dt.datetime(2024, 1, 1)


def match_events_to_games(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event with its league game, scores, total runs, venue and route."""
    return E.matched_events(Landed(spark, root))


def attach_venues_and_route(spark: SparkSession, root: str) -> DataFrame:
    """Matched events with park attributes and their cohort."""
    return E.routed_events(Landed(spark, root))


def odds_snapshot_at_first_pitch(spark: SparkSession, root: str, fmt: str = "decimal") -> DataFrame:
    """The odds snapshot in force at first pitch, per stored event with a start time."""
    landed = Landed(spark, root)
    return E.snapshots_at_first_pitch(landed, E.events_table(landed), fmt).select(
        "id", "commence_time", "snapshot_ts", "payload_seq")


def first_complete_quote(spark: SparkSession, root: str) -> DataFrame:
    """Line and prices of the first book quoting both sides, in the snapshot at first pitch."""
    landed = Landed(spark, root)
    return E.snapshots_at_first_pitch(landed, E.events_table(landed)).select(
        "id", "TotalRunsLine", "TotalOverOdds", "TotalUnderOdds", "Sportbook")


def _american_snapshot(landed: Landed, events: DataFrame, rule, name: str) -> DataFrame:
    replies = odds_replies(landed.table("odds_feed"), dedupe=False, fmt="american").select(
        "payload_seq", "event_id", "snapshot_ts", rule(F.col("books")).alias(name))
    return snapshot_at(events, replies, [name])


def first_over_quote(spark: SparkSession, root: str) -> DataFrame:
    """The first Over of any totals market in the American-format snapshot at first pitch, price in
    decimal."""
    landed = Landed(spark, root)
    snap = _american_snapshot(landed, E.events_table(landed), over_rule, "q")
    return snap.select("id", F.col("q.OverUnderTotal").alias("OverUnderTotal"),
                       american_to_decimal(F.col("q.price")).alias("Odds"))


def first_market_quote(spark: SparkSession, root: str) -> DataFrame:
    """Line and American prices of the first totals market only; events missing any of the three drop."""
    landed = Landed(spark, root)
    snap = _american_snapshot(landed, E.events_table(landed), market_rule, "q")
    out = snap.select("id", "q.TotalRunLine", "q.OddsOver", "q.OddsUnder")
    return out.filter(F.col("TotalRunLine").isNotNull() & F.col("OddsOver").isNotNull()
                      & F.col("OddsUnder").isNotNull())


def price_events_at_first_pitch(spark: SparkSession, root: str) -> DataFrame:
    """Current matched events of both cohorts with the line at first pitch, outcome and payouts."""
    return E.priced_events(Landed(spark, root))


def backfill(landed: Landed, as_of: dt.datetime = BACKFILL_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(stored, repaired): the priced table built from replies fetched before ``as_of``, and the same
    table with rows whose seven price columns are all null re-priced from every reply.

    The repair is one flow: stored rows keep their old prices in renamed columns while the as-of lookup
    runs, then each row takes the new prices only if all seven old ones are null.
    """
    odds = landed.table("odds_feed")
    stored = E.priced_events(landed, odds_raw=odds.filter(F.col("fetched_at") < F.lit(as_of)))
    routed_cols = [c for c in stored.columns if c not in PRICE_COLUMNS]
    old = stored.select(*routed_cols, *[F.col(c).alias(f"_old_{c}") for c in PRICE_COLUMNS])
    requoted = E.quote_rows(landed, old, odds_raw=odds)
    repriced = settle_quotes(requoted, old.columns)
    blank = F.lit(True)
    for c in PRICE_COLUMNS:
        blank = blank & F.col(f"_old_{c}").isNull()
    repaired = repriced.select(*routed_cols, *[
        F.when(blank, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in PRICE_COLUMNS])
    return stored, repaired


def backfill_missing_odds(spark: SparkSession, root: str) -> DataFrame:
    """The stored priced table with fully unpriced rows re-priced; partly priced rows untouched."""
    return backfill(Landed(spark, root))[1]


def attach_game_weather(spark: SparkSession, root: str) -> DataFrame:
    """Priced events with weighted weather over the first hours of play and the wind classified."""
    landed = Landed(spark, root)
    return E.attach_game_weather(E.priced_events(landed), E.imperial_hours(landed))


def build_final_table(spark: SparkSession, root: str) -> DataFrame:
    """The final per-event table of the study."""
    return E.final_table(Landed(spark, root))


def _report_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_mode(E.final_table(Landed(spark, root)))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of line miss, Over flag and eight weather measures, per cohort."""
    return reports.correlation_matrix(_report_rows(spark, root))


def stats_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Line miss, temperature, wind and rain for games that went Over and those that did not."""
    return reports.stats_by_outcome(_report_rows(spark, root))


def stats_by_wind(spark: SparkSession, root: str) -> DataFrame:
    """Over rate and line miss per wind category and cohort."""
    return reports.stats_by(_report_rows(spark, root), "WindCategory")


def stats_by_wind_strength(spark: SparkSession, root: str) -> DataFrame:
    """Over rate and line miss per wind category split at 10 mph, per cohort."""
    return reports.stats_by(reports.with_report_labels(_report_rows(spark, root)), "WindStrength")


def stats_by_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Over rate and line miss for wet and dry games, per cohort."""
    return reports.stats_by(reports.with_report_labels(_report_rows(spark, root)), "PrecipFlag")


def park_weather_effects(spark: SparkSession, root: str) -> DataFrame:
    """How far temperature and wind along the field push each park's games past the line, with standard errors."""
    return reports.park_weather_effects(E.final_table(Landed(spark, root)))


def temperature_quartile_edges(spark: SparkSession, root: str) -> DataFrame:
    """Exact temperature quartile edges per cohort."""
    return reports.temperature_quartile_edges(_report_rows(spark, root))


def approx_temperature_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate temperature quartile edges per cohort."""
    return reports.approx_temperature_quartiles(_report_rows(spark, root))


def stats_by_temperature_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Over rate and line miss per temperature quartile and cohort, empty quartiles kept."""
    rows = cut_lineage(_report_rows(spark, root))
    return reports.stats_by_temperature_quartile(rows, reports.temperature_quartile_edges(rows))


def weather_reports(spark: SparkSession, root: str) -> DataFrame:
    """All six weather reports per cohort as one table; ``report`` names each, columns a report lacks are null."""
    rows = cut_lineage(reports.with_report_labels(_report_rows(spark, root)))
    edges = cut_lineage(reports.temperature_quartile_edges(rows))
    labelled = reports.with_every_quartile(reports.with_temperature_quartile(rows, edges), edges)
    tables = {"correlation": reports.correlation_matrix(rows), "outcome": reports.stats_by_outcome(rows)}
    out = reports.grouped_weather_stats(labelled)
    for name, table in tables.items():
        out = out.unionByName(table.withColumn("report", F.lit(name)), allowMissingColumns=True)
    return out


# ------------------------------------------------------------------------------------------ reference SQL
# DuckDB statements of the snapshot at first pitch and its first complete quote, over the landed tables
# registered as views under their names. tests/test_reference_sql.py compares them with the Spark queries.


_CHOSEN_SNAPSHOT_SQL = f"""
WITH ev AS ({INGEST_EVENT_FEED_SQL}),
rep AS (
    SELECT DISTINCT ON (payload_seq) payload_seq, event_id, body,
           try_strptime(json_extract_string(body, '$.timestamp'), '%Y-%m-%dT%H:%M:%SZ') AS snapshot_ts
    FROM odds_feed
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
      AND odds_format = 'decimal'
),
cand AS (
    SELECT e.id, e.commence_time, r.snapshot_ts, r.payload_seq, r.body,
           row_number() OVER (PARTITION BY e.id ORDER BY r.snapshot_ts DESC NULLS LAST, r.payload_seq) AS rn
    FROM ev e LEFT JOIN rep r ON r.event_id = e.id AND r.snapshot_ts <= e.commence_time
    WHERE e.commence_time IS NOT NULL
)
SELECT id, commence_time, snapshot_ts, payload_seq, body FROM cand WHERE rn = 1
"""

ODDS_SNAPSHOT_AT_FIRST_PITCH_SQL = f"""
SELECT id, commence_time, snapshot_ts, payload_seq FROM ({_CHOSEN_SNAPSHOT_SQL})
"""

FIRST_COMPLETE_QUOTE_SQL = f"""
WITH chosen AS ({_CHOSEN_SNAPSHOT_SQL}),
b AS (
    SELECT id, unnest(json_extract(body, '$.data.bookmakers[*]')) AS b,
           generate_subscripts(json_extract(body, '$.data.bookmakers[*]'), 1) AS book_pos
    FROM chosen WHERE body IS NOT NULL
),
m AS (
    SELECT id, book_pos, json_extract_string(b, '$.key') AS book, unnest(json_extract(b, '$.markets[*]')) AS m,
           generate_subscripts(json_extract(b, '$.markets[*]'), 1) AS market_pos
    FROM b
),
o AS (
    SELECT id, book_pos, market_pos, book, json_extract_string(m, '$.key') AS market_key,
           unnest(json_extract(m, '$.outcomes[*]')) AS o,
           generate_subscripts(json_extract(m, '$.outcomes[*]'), 1) AS outcome_pos
    FROM m
),
flat AS (
    SELECT id, book_pos, market_pos, outcome_pos, book, market_key, json_extract_string(o, '$.name') AS name,
           CAST(json_extract(o, '$.price') AS DOUBLE) AS price, CAST(json_extract(o, '$.point') AS DOUBLE) AS point
    FROM o
),
complete AS (
    SELECT id, book_pos, market_pos, any_value(book) AS book,
           arg_min_null(point, outcome_pos) FILTER (WHERE name = 'Over') AS line,
           arg_min_null(price, outcome_pos) FILTER (WHERE name = 'Over') AS over_price,
           arg_min_null(price, outcome_pos) FILTER (WHERE name = 'Under') AS under_price
    FROM flat WHERE market_key = 'totals'
    GROUP BY id, book_pos, market_pos
    HAVING count(*) FILTER (WHERE name = 'Over') > 0 AND count(*) FILTER (WHERE name = 'Under') > 0
),
first AS (
    SELECT id, arg_min_null(line, (book_pos, market_pos)) AS line,
           arg_min_null(over_price, (book_pos, market_pos)) AS o,
           arg_min_null(under_price, (book_pos, market_pos)) AS u, arg_min_null(book, (book_pos, market_pos)) AS book
    FROM complete GROUP BY id
)
SELECT c.id, f.line AS TotalRunsLine, f.o AS TotalOverOdds, f.u AS TotalUnderOdds, f.book AS Sportbook
FROM chosen c LEFT JOIN first f USING (id)
"""
