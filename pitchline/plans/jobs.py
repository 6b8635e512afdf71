"""Jobs that write tables. Each stage is written under ``out`` and read back before the next stage, so a
lost executor costs at most the stage it was running (the written table cuts the lineage).

Tables are versioned (see ``sources/tables.py``): a job that stops at any step leaves each table as it was or as it
should be, and can run again. They are partitioned by cohort or route where the study splits them. Jobs return a
small dictionary of counts for their report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import reports
from pitchline.operators import venue_season as V
from pitchline.operators.columns import row_changes
from pitchline.operators.pricing import PRICE_COLUMNS, settle_quotes
from pitchline.operators.routing import COHORTS, PRICING_CUTOFF, cutoff_split
from pitchline.plans import enrichment as E
from pitchline.plans.landed import Landed
from pitchline.plans.venue_report import game_log, price_finished_games
from pitchline.sources.events import EVENT_COLUMNS, merge_events, parse_event_feed
from pitchline.sources.feeds import FEEDS
from pitchline.sources.rejects import reject_counts
from pitchline.sources.schedule import game_details
from pitchline.sources.venues import parse_venue_feed
from pitchline.sources.tables import current_version, read_table, replace_table


def ingest_events(spark: SparkSession, root: str, out: str) -> dict:
    """Build or extend the stored events table at ``out/events``: stored rows win, new ids take their
    first-landed version. A rerun neither loses nor doubles events."""
    landed = Landed(spark, root)
    landed.validate("event_feed")
    parsed = parse_event_feed(landed.table("event_feed"), dedupe=False)
    path = f"{out}/events"
    stored = (read_table(spark, path).select(*EVENT_COLUMNS) if current_version(spark, path)
              else spark.createDataFrame([], parsed.select(*EVENT_COLUMNS).schema))
    before = stored.count()
    after = replace_table(merge_events(stored, parsed), path).count()
    parsed_rows = parsed.filter(F.col("id").isNotNull()).count()
    return {"stored_before": before, "kept": after - before, "dropped": parsed_rows - (after - before),
            "stored_after": after}


def build_final_table(spark: SparkSession, root: str, out: str, cutoff: dt.datetime = PRICING_CUTOFF) -> dict:
    """The whole enrichment, stage by stage: events, matched (Main/Extras), routed (by cohort), priced
    (by cohort) with Old and Extras side tables, and the final table partitioned by cohort. Landed schemas
    are validated first; rejected replies are counted per feed and reason into ``out/rejects``."""
    landed = Landed(spark, root)
    landed.validate(*FEEDS, "ballparks")
    counts = {"rejects": {}}
    rejects = replace_table(reject_counts({name: landed.table(name) for name in FEEDS}), f"{out}/rejects")
    counts["rejects"] = {f"{r.feed}/{r.reason}": r.n for r in rejects.collect()}
    counts.update(ingest_events(spark, root, out))
    events = read_table(spark, f"{out}/events")
    matched = replace_table(E.matched_events(landed, events), f"{out}/matched", ["route"])
    counts["matched"] = matched.filter(F.col("route") == "Main").count()
    counts["unmatched"] = matched.filter(F.col("route") == "Extras").count()
    routed = replace_table(E.routed_events(landed, events), f"{out}/routed", ["cohort"])
    in_cohorts = routed.filter(F.col("cohort").isin(*COHORTS))
    current, old = cutoff_split(in_cohorts, cutoff)
    replace_table(routed.filter(F.col("cohort") == "Extras"), f"{out}/extras")
    replace_table(old, f"{out}/old", ["cohort"])
    priced = replace_table(E.settle_quotes(E.quote_rows(landed, current), current.columns), f"{out}/priced", ["cohort"])
    final = E.attach_game_weather(priced, E.imperial_hours(landed)).withColumn(
        "Differential", (F.col("TotalRuns") - F.col("TotalRunsLine")).cast("double"))
    written = replace_table(final, f"{out}/final", ["cohort"])
    counts["final"] = written.count()
    return counts


def repair_priced(spark: SparkSession, root: str, out: str) -> dict:
    """Re-price the rows of ``out/priced`` whose seven price columns are all null; partly priced rows stay as stored."""
    landed = Landed(spark, root)
    path = f"{out}/priced"
    stored = read_table(spark, path)
    base = [c for c in stored.columns if c not in PRICE_COLUMNS]
    old = stored.select(*base, *[F.col(c).alias(f"_old_{c}") for c in PRICE_COLUMNS])
    repriced = settle_quotes(E.quote_rows(landed, old), old.columns)
    blank = F.lit(True)
    for c in PRICE_COLUMNS:
        blank = blank & F.col(f"_old_{c}").isNull()
    repaired = repriced.select(*base, *[F.when(blank, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
                                        for c in PRICE_COLUMNS])
    blank_before = stored.filter(F.col("TotalRunsLine").isNull()).count()
    written = replace_table(repaired, path, ["cohort"])
    return {"rows": written.count(),
            "refilled": blank_before - written.filter(F.col("TotalRunsLine").isNull()).count()}


def refresh_final_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Bring ``out/final`` up to date with the replies landed by now; returns every row this adds, removes or changes."""
    old = read_table(spark, f"{out}/final")
    new = replace_table(E.final_table(Landed(spark, root)), f"{out}/final", ["cohort"])
    return row_changes(old, new, "id")


def correct_rescheduled_events(spark: SparkSession, root: str, out: str) -> dict:
    """Rebuild the rows of ``out/final`` whose event was rescheduled, at the start that held; all others stay."""
    landed = Landed(spark, root)
    stored = read_table(spark, f"{out}/final")
    moved = E.rescheduled_events(landed)
    corrected = E.final_table(landed, E.at_current_start(moved)).select(*stored.columns)
    written = replace_table(stored.join(moved.select("id"), "id", "left_anti").select(*stored.columns)
                            .unionByName(corrected), f"{out}/final", ["cohort"])
    return {"rows": written.count(), "corrected": moved.count()}


def weather_report_tables(spark: SparkSession, out: str) -> dict:
    """The six weather-versus-result tables from ``out/final``, each partitioned by cohort."""
    rows = reports.report_mode(read_table(spark, f"{out}/final"))
    labelled = reports.with_report_labels(rows)
    edges = reports.temperature_quartile_edges(rows)
    tables = {
        "correlation_matrix": reports.correlation_matrix(rows),
        "stats_by_outcome": reports.stats_by_outcome(rows),
        "stats_by_wind": reports.stats_by(rows, "WindCategory"),
        "stats_by_wind_strength": reports.stats_by(labelled, "WindStrength"),
        "stats_by_temperature_quartile": reports.stats_by_temperature_quartile(rows, edges),
        "stats_by_precipitation": reports.stats_by(labelled, "PrecipFlag"),
    }
    return {name: replace_table(df, f"{out}/reports/{name}", ["cohort"]).count() for name, df in tables.items()}


def venue_season_report(spark: SparkSession, root: str, out: str, venues=None, seasons=None) -> dict:
    """Game log, summary metrics, venue profile and finished-games sheet for the given venues and seasons
    (all by default), written under ``out/venue_report`` partitioned by venue and season."""
    landed = Landed(spark, root)
    log = game_log(landed)
    if venues is not None:
        log = log.filter(F.col("VenueID").isin(list(venues)))
    if seasons is not None:
        log = log.filter(F.col("Season").isin([str(s) for s in seasons]))
    log = replace_table(log, f"{out}/venue_report/game_log", ["VenueID", "Season"])
    tables = {
        "summary": V.season_summary(log),
        "profile": V.venue_profile(log, parse_venue_feed(landed.table("venue_feed"))),
        "finished_games": V.final_games_sheet(log, keep=["VenueID", "Season"]),
    }
    counts = {"game_log": log.count()}
    for name, df in tables.items():
        counts[name] = replace_table(df, f"{out}/venue_report/{name}", ["VenueID", "Season"]).count()
    return counts


def price_finished_games_sheet(spark: SparkSession, root: str, out: str) -> dict:
    """Validate keys, then overwrite ``out/finished_games`` with the sheet priced at game time."""
    priced = replace_table(price_finished_games(Landed(spark, root)), f"{out}/finished_games")
    return {"rows": priced.count(), "rejected": priced.filter(F.col("reject_reason").isNotNull()).count(),
            "priced": priced.filter(F.col("OverUnderLine").isNotNull()).count()}
