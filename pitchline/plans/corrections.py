"""Jobs that put right what was settled on a wrong game or start; each function takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.betting import settle
from pitchline.operators.matching import match_events_by_start
from pitchline.operators.pricing import settle_quotes
from pitchline.operators.routing import PRICING_CUTOFF
from pitchline.plans import enrichment as E
from pitchline.plans import jobs
from pitchline.plans.feeds import INGEST_EVENT_FEED_SQL
from pitchline.plans.landed import Landed
from pitchline.session import cut_lineage, scratch_path
from pitchline.sources.schedule import parse_schedule_feed
from pitchline.sources.tables import replace_table

# The stored table is taken to date from this instant (UTC) by default.
REFRESHED_SINCE = dt.datetime(2025, 7, 1)
CORRECTED_COLUMNS = ["cohort", "GameID", "StadiumID", "TotalRuns", "TotalRunsLine", "TotalOverOdds", "TotalUnderOdds",
                     "Sportbook", "Outcome", "OverPayout", "UnderPayout", "Temp_F", "WindSpeed_mph", "WindCategory",
                     "WindVector", "Precipitation", "Differential"]


def correct_rescheduled_events(spark: SparkSession, root: str) -> DataFrame:
    """Events stored with a start that did not hold, with what the study made of them and what it should have."""
    landed = Landed(spark, root)
    moved = cut_lineage(E.rescheduled_events(landed))
    old = E.final_table(landed, moved.drop("current_start")).select(
        "id", F.col("GameID").alias("OldGameID"), F.col("TotalRunsLine").alias("OldTotalRunsLine"),
        F.col("Outcome").alias("OldOutcome"))
    new = E.final_table(landed, E.at_current_start(moved)).select("id", *CORRECTED_COLUMNS)
    return (moved.select("id", F.col("commence_time").alias("OldCommenceTime"), F.col("current_start").alias("commence_time"))
            .join(old, "id", "left").join(new, "id", "left")
            .select("id", "OldCommenceTime", "commence_time", "OldGameID", "OldTotalRunsLine", "OldOutcome", *CORRECTED_COLUMNS))


def refresh_final_table(spark: SparkSession, root: str, since: dt.datetime = REFRESHED_SINCE) -> DataFrame:
    """What the replies fetched from ``since`` on add to, change in or remove from the stored final table."""
    out = scratch_path(spark, "refreshed")
    replace_table(E.final_table(Landed(spark, root, before=since)), f"{out}/final", ["cohort"])
    return jobs.refresh_final_table(spark, root, out)


def resettle_same_day_games(spark: SparkSession, root: str) -> DataFrame:
    """Bets settled by another game of the same teams and date, settled anew by the game that started at their time."""
    landed = Landed(spark, root)
    matched = match_events_by_start(E.events_table(landed), parse_schedule_feed(landed.table("schedule_feed"), dedupe=False))
    moved = matched.filter(F.col("GameID") != F.col("FirstGameID"))
    quoted = E.quote_rows(landed, moved)
    line = F.when(F.col("commence_time") >= F.lit(PRICING_CUTOFF), F.col("TotalRunsLine"))
    settled = settle_quotes(quoted.withColumn("TotalRunsLine", line), moved.columns)
    return settled.select(
        "id", "commence_time", F.col("FirstGameID").alias("OldGameID"), "GameID", "HomeScore", "AwayScore",
        F.col("FirstTotalRuns").alias("OldTotalRuns"), "TotalRuns", "TotalRunsLine",
        settle(F.col("FirstTotalRuns"), F.col("TotalRunsLine")).alias("OldOutcome"), "Outcome", "OverPayout", "UnderPayout")


# Events that another game of the same teams and date started nearer to: id, OldGameID, GameID and total runs of both.
# A DuckDB statement over the landed tables; tests/test_reference_sql.py compares it with the Spark query.
SAME_DAY_GAMES_SQL = f"""
WITH listed AS (
    SELECT payload_seq, date_pos, unnest(json_extract(d, '$.games[*]')) AS g,
           generate_subscripts(json_extract(d, '$.games[*]'), 1) AS game_pos
    FROM (SELECT payload_seq, unnest(json_extract(body, '$.dates[*]')) AS d,
                 generate_subscripts(json_extract(body, '$.dates[*]'), 1) AS date_pos
          FROM schedule_feed WHERE http_status = 200 AND json_valid(body))
), games AS (
    SELECT (payload_seq, date_pos, game_pos) AS landed, CAST(json_extract(g, '$.gamePk') AS BIGINT) AS pk,
           try_strptime(json_extract_string(g, '$.gameDate'), '%Y-%m-%dT%H:%M:%SZ') AS ts,
           json_extract_string(g, '$.teams.home.team.name') AS home, json_extract_string(g, '$.teams.away.team.name') AS away,
           CAST(json_extract(g, '$.teams.home.score') AS INT) + CAST(json_extract(g, '$.teams.away.score') AS INT) AS runs
    FROM listed
), plain AS (
    SELECT *, [trim(regexp_replace(regexp_replace(lower(t), '[^\\p{{L}}\\p{{N}}_\\s]', '', 'g'), '\\s+', ' ', 'g')) FOR t IN [home, away]] AS teams
    FROM games WHERE home IS NOT NULL AND away IS NOT NULL AND ts IS NOT NULL
), events AS (
    SELECT id, commence_time,
           [trim(regexp_replace(regexp_replace(lower(t), '[^\\p{{L}}\\p{{N}}_\\s]', '', 'g'), '\\s+', ' ', 'g')) FOR t IN [home_team, away_team]] AS teams
    FROM ({INGEST_EVENT_FEED_SQL}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL
), chosen AS (
    SELECT id, arg_min_null(pk, landed) AS OldGameID, arg_min_null(runs, landed) AS OldTotalRuns,
           arg_min_null(pk, (abs(epoch_us(ts) - epoch_us(commence_time)), landed)) AS GameID,
           arg_min_null(runs, (abs(epoch_us(ts) - epoch_us(commence_time)), landed)) AS TotalRuns
    FROM events JOIN plain ON CAST(ts AS DATE) = CAST(commence_time AS DATE) AND list_sort(events.teams) = list_sort(plain.teams)
    GROUP BY id
)
SELECT id, OldGameID, GameID, OldTotalRuns, TotalRuns FROM chosen WHERE OldGameID <> GameID
"""
