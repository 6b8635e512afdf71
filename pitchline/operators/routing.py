"""Venue attributes and cohort routing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VENUE_ATTRIBUTES = ["StadiumName", "Latitude", "Longitude", "CompassBearing", "OutdoorOnly"]
COHORTS = ("Main", "IndoorExtras")
# Quotes are enriched only for games starting at or after this instant (UTC); earlier games form the
# unpriced 'Old' side tables.
PRICING_CUTOFF = dt.datetime(2023, 5, 3, 5, 30, 0)


def attach_venues_and_route(matched: DataFrame, venues: DataFrame) -> DataFrame:
    """Left lookup of the five park attributes by ``StadiumID``, then the cohort.

    'Main' for a complete match at an outdoor park with coordinates, 'IndoorExtras' for a roofed one with
    coordinates, 'Extras' for everything else. The park list is a small fixed dimension (one row per
    park); Spark broadcasts it when its measured size is under the broadcast threshold.
    """
    dim = venues.select("StadiumID", *VENUE_ATTRIBUTES)
    joined = matched.join(dim, "StadiumID", "left")
    located = (F.col("route") == "Main") & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    cohort = (F.when(located & (F.col("OutdoorOnly") == "Yes"), "Main")
              .when(located & (F.col("OutdoorOnly") == "No"), "IndoorExtras")
              .otherwise("Extras"))
    cols = [c for c in matched.columns if c != "route"]
    return joined.select(*cols, *VENUE_ATTRIBUTES, cohort.alias("cohort"))


def cutoff_split(df: DataFrame, cutoff: dt.datetime = PRICING_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(current, old): start at or after the cutoff, and before it. A null start is in neither."""
    ts = F.col("commence_time")
    return df.filter(ts >= F.lit(cutoff)), df.filter(ts < F.lit(cutoff))
