"""Time-window joins between games and hourly weather readings.

Spark has no range-join strategy, so each game is expanded to the few whole hours its window can touch and
joined on (place, hour) as an equi-join; exact window bounds are applied as a residual filter. The join
key includes the hour, so a park that hosts many games is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.weather import celsius_to_fahrenheit, mps_to_mph

# Hours after the floored start and their weights: the first two hours of play count fully, the third half.
PLAY_HOURS = ((0, 1.0), (1, 1.0), (2, 0.5))

# Weather variable -> output column of the game-weather table.
WEIGHTED_VARIABLES = {
    "temperature_2m": "Temp_F", "pressure_msl": "Pressure_msl", "relative_humidity_2m": "RelHumidity",
    "dew_point_2m": "DewPoint", "apparent_temperature": "ApparentTemp", "wind_speed_10m": "WindSpeed_mph",
    "wind_direction_10m": "WindDir", "wind_gusts_10m": "WindGusts_mph", "precipitation": "Precipitation",
}


def _hour_offsets(start: Column, offsets) -> Column:
    return F.inline(F.array(*[
        F.struct((start + F.make_dt_interval(F.lit(0), F.lit(k))).alias("hour"), F.lit(w).alias("w"))
        for k, w in offsets]))


def play_hours(games: DataFrame, carry: list[str], offsets=PLAY_HOURS) -> DataFrame:
    """``id, Latitude, Longitude, *carry, hour, w``: the whole hours of play of each game and their weights."""
    start = F.date_trunc("hour", F.col("commence_time"))
    return games.select("id", "Latitude", "Longitude", *carry, _hour_offsets(start, offsets))


def weighted_play_weather(games: DataFrame, hours: DataFrame, offsets=PLAY_HOURS,
                          carry: list[str] | None = None) -> DataFrame:
    """Weighted mean of each variable over the hours of play, per game ``id``.

    ``games`` has ``id, Latitude, Longitude, commence_time``; ``hours`` has ``latitude, longitude, hour``
    and the variables. The start is floored to the hour; each variable's mean is renormalised over its
    non-null readings and is null when there are none. Direction is averaged like the others.
    ``carry`` names game columns passed through (one row per id), so no join back is needed.
    """
    carry = [c for c in (carry or []) if c != "id"]
    games = games.withColumn("_game", F.struct(*[F.col(c) for c in carry])) if carry else games
    expanded = play_hours(games, ["_game"] if carry else [], offsets)
    h = hours.select("latitude", "longitude", "hour", *WEIGHTED_VARIABLES)
    joined = expanded.join(
        h, (expanded["Latitude"] == h["latitude"]) & (expanded["Longitude"] == h["longitude"])
        & (expanded["hour"] == h["hour"]), "left")
    w = F.col("w")
    aggs = [F.try_divide(F.sum(F.col(v) * w), F.sum(F.when(F.col(v).isNotNull(), w))).alias(out)
            for v, out in WEIGHTED_VARIABLES.items()]
    if not carry:
        return joined.groupBy("id").agg(*aggs)
    out = joined.groupBy("id").agg(F.any_value("_game").alias("_game"), *aggs)
    return out.select("id", *[F.col(f"_game.{c}").alias(c) for c in carry], *WEIGHTED_VARIABLES.values())


def game_window_weather(games: DataFrame, hours: DataFrame, radius_hours: int = 1) -> DataFrame:
    """Metric readings within ``radius_hours`` of each game's start (bounds inclusive), in imperial units.

    ``games`` has ``GameID, Latitude, Longitude, game_ts``; ``hours`` holds metric readings. Per variable
    null readings are skipped. Direction is the circular mean; the weather code is the most frequent one,
    ties going to the code seen at the earliest hour. Games without any sample are dropped.
    """
    start = F.date_trunc("hour", F.col("game_ts"))
    offsets = [(k, 1.0) for k in range(-radius_hours, radius_hours + 1)]
    expanded = games.select("GameID", "Latitude", "Longitude", "game_ts", _hour_offsets(start, offsets))
    radius = F.make_dt_interval(F.lit(0), F.lit(radius_hours))
    h = hours.select("latitude", "longitude", "hour", "temperature_2m", "relative_humidity_2m",
                     "wind_speed_10m", "wind_direction_10m", "weathercode")
    samples = expanded.join(
        h, (expanded["Latitude"] == h["latitude"]) & (expanded["Longitude"] == h["longitude"])
        & (expanded["hour"] == h["hour"]), "inner",
    ).filter(h["hour"].between(F.col("game_ts") - radius, F.col("game_ts") + radius))
    rad = F.radians("wind_direction_10m")
    per_game = samples.groupBy("GameID").agg(
        F.count(F.lit(1)).cast("int").alias("n_samples"),
        celsius_to_fahrenheit(F.avg("temperature_2m")).alias("TempF"),
        F.avg("relative_humidity_2m").alias("Humidity"),
        mps_to_mph(F.avg("wind_speed_10m")).alias("WindSpeedMPH"),
        F.pmod(F.degrees(F.atan2(F.avg(F.sin(rad)), F.avg(F.cos(rad)))), F.lit(360.0)).alias("WindDirection"),
    )
    codes = (samples.filter(F.col("weathercode").isNotNull())
             .groupBy("GameID", "weathercode")
             .agg(F.count(F.lit(1)).alias("n"), F.min(h["hour"]).alias("first_hour"))
             .groupBy("GameID")
             .agg(F.min_by("weathercode", F.struct(-F.col("n"), F.col("first_hour"))).alias("WeatherCode")))
    return per_game.join(codes, "GameID", "left")
