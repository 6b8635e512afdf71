"""From landed feeds to the final per-event table.

Stages: store events (first-landed version wins), match them to games, attach the park and route to a
cohort, split at the pricing cutoff, add the line in force at first pitch and settle it, attach weighted
weather over the hours of play, and add the line miss. The whole chain is one lazy plan; shuffles happen
at the event-id reduction, the match key, the snapshot choice, the weather (place, hour) join and the
per-event weather aggregate. The park list is the only broadcast side, and it is fixed-size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.wind import classify_wind
from pitchline.operators.asof import snapshot_at
from pitchline.operators.matching import match_events_to_games
from pitchline.operators.pricing import QUOTE_COLUMNS, settle_quotes
from pitchline.operators.routing import COHORTS, PRICING_CUTOFF, attach_venues_and_route, cutoff_split
from pitchline.operators.weather_join import WEIGHTED_VARIABLES, weighted_play_weather
from pitchline.plans.landed import Landed
from pitchline.sources.events import first_landed_events, parse_event_feed
from pitchline.sources.odds import first_complete_quote, odds_replies
from pitchline.sources.schedule import parse_schedule_feed
from pitchline.sources.venues import curated_venues
from pitchline.sources.weather import parse_weather_feed

def events_table(landed: Landed) -> DataFrame:
    """Every betting event once, from its first-landed listing."""
    return first_landed_events(parse_event_feed(landed.table("event_feed"), dedupe=False))


def rescheduled_events(landed: Landed) -> DataFrame:
    """Stored events that a later snapshot lists at another start, with that start as ``current_start``.

    The start that held is the one in the listing of the latest snapshot day, then of the latest landed reply.
    """
    parsed = parse_event_feed(landed.table("event_feed"), dedupe=False).filter(F.col("id").isNotNull())
    order = F.struct("snapshot_date", "payload_seq", "pos")
    last = (parsed.filter(F.col("commence_time").isNotNull()).groupBy("id")
            .agg(F.max_by("commence_time", order).alias("current_start")))
    return (first_landed_events(parsed).join(last, "id")
            .filter(~F.col("current_start").eqNullSafe(F.col("commence_time"))))


def at_current_start(moved: DataFrame) -> DataFrame:
    """``rescheduled_events`` as events that start when they really did."""
    return moved.withColumn("commence_time", F.col("current_start")).drop("current_start")


def matched_events(landed: Landed, events: DataFrame | None = None) -> DataFrame:
    events = events if events is not None else events_table(landed)
    return match_events_to_games(events, parse_schedule_feed(landed.table("schedule_feed"), dedupe=False))


def routed_events(landed: Landed, events: DataFrame | None = None) -> DataFrame:
    return attach_venues_and_route(matched_events(landed, events), curated_venues(landed.table("ballparks")))


def quoted_replies(landed: Landed, fmt: str = "decimal", odds_raw: DataFrame | None = None) -> DataFrame:
    """``payload_seq, event_id, snapshot_ts`` and the first complete quote ``q`` of every odds reply in one format."""
    def parse(raw: DataFrame) -> DataFrame:
        return odds_replies(raw, dedupe=False, fmt=fmt).select(
            "payload_seq", "event_id", "snapshot_ts", first_complete_quote(F.col("books")).alias("q"))

    return parse(odds_raw) if odds_raw is not None else landed.parsed(f"{fmt} quotes", lambda: parse(landed.table("odds_feed")))


def snapshots_at_first_pitch(landed: Landed, events: DataFrame, fmt: str = "decimal",
                             odds_raw: DataFrame | None = None) -> DataFrame:
    """``id, commence_time, snapshot_ts, payload_seq`` plus the first complete quote of that reply."""
    replies = quoted_replies(landed, fmt, odds_raw)
    return snapshot_at(events, replies, ["q"]).select(
        "id", "commence_time", "snapshot_ts", "payload_seq", *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS])


def quote_rows(landed: Landed, rows: DataFrame, odds_raw: DataFrame | None = None, fmt: str = "decimal") -> DataFrame:
    """``rows`` (one per event id) with the four quote columns of the snapshot at first pitch added.

    The rows' own columns ride through the as-of aggregation, so the upstream plan runs once.
    """
    replies = quoted_replies(landed, fmt, odds_raw)
    snap = snapshot_at(rows, replies, ["q"], carry=rows.columns)
    return snap.select(*rows.columns, *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS])


def current_events(landed: Landed, cutoff: dt.datetime = PRICING_CUTOFF, routed: DataFrame | None = None) -> DataFrame:
    """The events that get a price: those of the two cohorts that start at or after the cutoff."""
    routed = routed if routed is not None else routed_events(landed)
    return cutoff_split(routed.filter(F.col("cohort").isin(*COHORTS)), cutoff)[0]


def priced_events(landed: Landed, cutoff: dt.datetime = PRICING_CUTOFF, odds_raw: DataFrame | None = None,
                  routed: DataFrame | None = None) -> DataFrame:
    """Current rows of the two cohorts with the line at first pitch, settlement and payouts."""
    current = current_events(landed, cutoff, routed)
    return settle_quotes(quote_rows(landed, current, odds_raw), current.columns)


def scheduled_events(landed: Landed) -> DataFrame:
    """Events whose game is still to be played, at a park with known coordinates, shaped like the final table.

    The game is the one that ``matched_events`` finds, so none of these events is in the final table.
    """
    schedule = parse_schedule_feed(landed.table("schedule_feed"), dedupe=False)
    matched = match_events_to_games(events_table(landed), schedule, carry=["status_code"])
    ahead = matched.filter((F.col("status_code") == "S") & (F.col("HomeScore").isNull() | F.col("AwayScore").isNull()))
    placed = attach_venues_and_route(ahead.drop("status_code"), curated_venues(landed.table("ballparks")))
    outdoor = F.when(F.col("OutdoorOnly") == "Yes", COHORTS[0]).otherwise(COHORTS[1])
    located = placed.filter(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).withColumn("cohort", outdoor)
    quoted = settle_quotes(quote_rows(landed, located), located.columns)
    return attach_game_weather(quoted, imperial_hours(landed))


def imperial_hours(landed: Landed) -> DataFrame:
    """Every imperial reading, one per place and hour."""
    return landed.parsed("imperial hours", lambda: parse_weather_feed(landed.table("weather_feed"))
                         .filter(F.col("units") == "imperial"))


def attach_game_weather(priced: DataFrame, hours: DataFrame) -> DataFrame:
    """Weighted weather over the hours of play and the wind classified against the park's bearing."""
    joined = weighted_play_weather(priced, hours, carry=priced.columns)
    category, vector = classify_wind(F.col("CompassBearing"), F.col("WindDir"), F.col("WindSpeed_mph"))
    return joined.select(*priced.columns, *[F.col(c) for c in list(WEIGHTED_VARIABLES.values())[:8]],
                         category.alias("WindCategory"), vector.alias("WindVector"), F.col("Precipitation"))


def final_table(landed: Landed, events: DataFrame | None = None) -> DataFrame:
    """The final per-event table: priced rows with game weather and ``Differential`` (runs minus line)."""
    weathered = attach_game_weather(priced_events(landed, routed=routed_events(landed, events)), imperial_hours(landed))
    return weathered.withColumn("Differential", (F.col("TotalRuns") - F.col("TotalRunsLine")).cast("double"))
