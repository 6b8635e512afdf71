"""Hourly weather replies: parallel arrays to one reading per place, unit system and UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.text import wall_clock_hour
from pitchline.schemas import WEATHER_VARS
from pitchline.sources.feeds import usable_replies

READING_COLUMNS = WEATHER_VARS + ["weathercode"]


def weather_readings(raw: DataFrame) -> DataFrame:
    """Every reading of every usable reply: place, units, UTC hour, ``payload_seq``, index ``i`` and values.

    Entry ``i`` of ``hourly.time`` is a wall-clock hour; the UTC hour subtracts ``utc_offset_seconds``.
    A variable whose array is absent or shorter than ``time`` gives null. The place is the requested one.
    """
    replies = (usable_replies(raw, "weather_feed", keep=["latitude", "longitude", "units"])
               .filter(F.col("j.hourly.time").isNotNull()))
    h = F.col("j.hourly")
    arrays = {v: h[v] for v in WEATHER_VARS}
    arrays["relative_humidity_2m"] = F.coalesce(h["relative_humidity_2m"], h["relativehumidity_2m"])
    arrays["weathercode"] = h["weathercode"]
    # Zipped before the explode, so that a reading carries its own values only and not the arrays of the whole reply.
    # An array longer than ``time`` adds readings without a time, which are dropped below.
    zipped = F.arrays_zip(h["time"].alias("t"), *[F.coalesce(a, F.array()).alias(v) for v, a in arrays.items()])
    exploded = (
        replies.select("latitude", "longitude", "units", "payload_seq",
                       F.coalesce(F.col("j.utc_offset_seconds"), F.lit(0)).alias("offset"), zipped.alias("readings"))
        .select("latitude", "longitude", "units", "payload_seq", "offset", F.posexplode("readings").alias("i", "r"))
        .select("*", "r.*"))
    values = {name: F.col(name).try_cast("double") for name in arrays}
    values["weathercode"] = values["weathercode"].cast("int")
    local = wall_clock_hour(F.col("t"))
    return exploded.select(
        "latitude", "longitude", "units",
        F.timestamp_seconds(F.unix_seconds(local) - F.col("offset")).alias("hour"),
        "payload_seq", F.col("i").cast("int").alias("i"),
        *[values[c].alias(c) for c in READING_COLUMNS],
    ).filter(F.col("hour").isNotNull())


def parse_weather_feed(raw: DataFrame) -> DataFrame:
    """One reading per (latitude, longitude, units, hour): the one with the largest ``(payload_seq, i)``,
    all its values together. Aggregated partially per task, so repeated replies cost no extra shuffle."""
    return (
        weather_readings(raw)
        .groupBy("latitude", "longitude", "units", "hour")
        .agg(F.max_by(F.struct(*READING_COLUMNS), F.struct("payload_seq", "i")).alias("r"))
        .select("latitude", "longitude", "units", "hour", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])
    )
