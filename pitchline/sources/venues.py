"""Venues: the league venue list and the curated park list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.feeds import usable_replies

VENUE_COLUMNS = ["StadiumID", "StadiumName", "City", "State", "Latitude", "Longitude", "FieldInfo",
                 "CompassBearing", "OutdoorOnly"]


def parse_venue_feed(raw: DataFrame) -> DataFrame:
    """One row per venue of the latest usable fetch (largest ``fetched_at``, then ``payload_seq``).

    The venue list is a small fixed reference feed, so the latest reply is chosen with one global
    ``max_by``. ``FieldInfo`` is '' when the field description is absent.
    """
    latest = (usable_replies(raw, "venue_feed", keep=["fetched_at"])
              .filter(F.col("j.venues").isNotNull())
              .agg(F.max_by(F.col("j.venues"), F.struct("fetched_at", "payload_seq")).alias("venues")))
    v = F.col("v")
    return latest.select(F.explode("venues").alias("v")).select(
        v["id"].alias("StadiumID"), v["name"].alias("StadiumName"),
        v["location"]["city"].alias("City"), v["location"]["state"].alias("State"),
        v["location"]["defaultCoordinates"]["latitude"].alias("Latitude"),
        v["location"]["defaultCoordinates"]["longitude"].alias("Longitude"),
        F.coalesce(v["fieldInfo"]["description"], F.lit("")).alias("FieldInfo"),
    )


def curated_venues(ballparks: DataFrame) -> DataFrame:
    """The curated park list made unique per ``StadiumID``: the entry with the largest ``entry_no`` wins."""
    cols = VENUE_COLUMNS[1:]
    return (
        ballparks.filter(F.col("StadiumID").isNotNull())
        .groupBy("StadiumID")
        .agg(F.max_by(F.struct(*cols), F.col("entry_no")).alias("v"))
        .select("StadiumID", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def venue_directory(venues: DataFrame) -> DataFrame:
    """Venues by name with placeholders: 'Unknown' name or city, 'N/A' state; sorted by name, then id."""
    return venues.select(
        "StadiumID",
        F.coalesce("StadiumName", F.lit("Unknown")).alias("StadiumName"),
        F.coalesce("City", F.lit("Unknown")).alias("City"),
        F.coalesce("State", F.lit("N/A")).alias("State"),
    ).orderBy("StadiumName", "StadiumID")
