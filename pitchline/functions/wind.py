"""Wind relative to a park's orientation (bearing from home plate to centre field, in degrees)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_angle(wind_dir: Column, bearing: Column) -> Column:
    """``(direction - bearing) mod 360`` in [0, 360)."""
    return F.pmod(wind_dir.cast("double") - bearing.cast("double"), F.lit(360.0))


def classify_wind(bearing: Column, wind_dir: Column, speed: Column) -> tuple[Column, Column]:
    """(WindCategory, WindVector).

    Without speed or direction both are null. Without a bearing the category is 'Crosswind' and the vector
    null. Otherwise 'Headwind' if d <= 50 or d >= 310, 'Tailwind' if 130 <= d <= 230, else 'Crosswind';
    the vector is ``speed * cos(d)``.
    """
    d = relative_angle(wind_dir, bearing)
    no_wind = speed.isNull() | wind_dir.isNull()
    category = (F.when(no_wind, F.lit(None).cast("string"))
                .when(bearing.isNull(), "Crosswind")
                .when((d <= 50) | (d >= 310), "Headwind")
                .when((d >= 130) & (d <= 230), "Tailwind")
                .otherwise("Crosswind"))
    vector = F.when(~no_wind & bearing.isNotNull(), speed * F.cos(F.radians(d)))
    return category, vector.cast("double")


def wind_into(bearing: Column, wind_dir: Column) -> Column:
    """'Yes' when the wind blows in (d <= 45 or d >= 315), else 'No' (also when either is null)."""
    d = relative_angle(wind_dir, bearing)
    return F.when((d <= 45) | (d >= 315), "Yes").otherwise("No")


def wind_components(bearing: Column, wind_dir: Column, speed: Column, sign: int = 1) -> tuple[Column, Column]:
    """(along, cross): ``speed * cos(dir - bearing)`` and ``sign * speed * sin(dir - bearing)``.

    The classifier uses ``sign=1``; the regression features use ``sign=-1`` (angle measured the other way).
    """
    angle = F.radians(wind_dir.cast("double") - bearing.cast("double"))
    return speed * F.cos(angle), F.lit(float(sign)) * speed * F.sin(angle)


def bearing_xy(bearing: Column) -> tuple[Column, Column]:
    """Unit vector of the park orientation: (cos, sin) of the bearing."""
    r = F.radians(bearing.cast("double"))
    return F.cos(r), F.sin(r)


def wind_strength(category: Column, speed: Column, threshold: float = 10.0) -> Column:
    """Category plus '_Strong' above ``threshold`` mph, else '_Weak'; null category stays null."""
    return F.concat(category, F.when(speed > threshold, F.lit("_Strong")).otherwise(F.lit("_Weak")))
