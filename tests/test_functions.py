"""Column expressions on small hand-made rows, including nulls and boundary values."""

import math

from pyspark.sql import functions as F

from pitchline.functions.betting import american_to_decimal, payouts, settle
from pitchline.functions.text import normalize_name
from pitchline.functions.wind import classify_wind, wind_components, wind_into


def test_normalize_name(spark):
    df = spark.createDataFrame([("  St. Louis   Cardinals ",), ("Montréal",), ("Maran - Comets",), (None,)], "n string")
    out = [r[0] for r in df.select(normalize_name(F.col("n"))).collect()]
    assert out == ["st louis cardinals", "montréal", "maran comets", None]
    twice = [r[0] for r in df.select(normalize_name(normalize_name(F.col("n")))).collect()]
    assert twice == out


def test_american_to_decimal(spark):
    df = spark.createDataFrame([(150.0,), (-110.0,), (-160.0,), (0.0,), (None,)], "a double")
    assert [r[0] for r in df.select(american_to_decimal(F.col("a"))).collect()] == [2.5, 1.91, 1.62, None, None]


def test_settle_and_payouts(spark):
    df = spark.createDataFrame([(9, 8.0), (7, 8.0), (8, 8.0), (8, None), (None, 8.0)], "runs int, line double")
    outcome = settle(F.col("runs"), F.col("line"))
    over, under = payouts(outcome, F.lit(1.9), F.lit(2.0))
    rows = df.select(outcome.alias("o"), over.alias("a"), under.alias("b")).collect()
    assert [tuple(r) for r in rows] == [("Over", 190.0, 0.0), ("Under", 0.0, 200.0), ("Push", 100.0, 100.0),
                                        (None, None, None), (None, None, None)]
    winner_without_price = spark.range(1).select(payouts(F.lit("Over"), F.lit(None).cast("double"), F.lit(2.0))[0])
    assert winner_without_price.first()[0] == 0.0


def test_classify_wind_boundaries(spark):
    df = spark.createDataFrame([(0.0, float(d), 10.0) for d in (50, 51, 130, 230, 231, 310)]
                               + [(None, 90.0, 10.0), (0.0, None, 10.0)], "b double, d double, s double")
    cat, vec = classify_wind(F.col("b"), F.col("d"), F.col("s"))
    rows = df.select(cat.alias("c"), vec.alias("v")).collect()
    assert [r["c"] for r in rows] == ["Headwind", "Crosswind", "Tailwind", "Tailwind", "Crosswind", "Headwind",
                                     "Crosswind", None]
    assert rows[6]["v"] is None and rows[7]["v"] is None
    assert math.isclose(rows[0]["v"], 10 * math.cos(math.radians(50)))


def test_wind_into_and_components(spark):
    df = spark.createDataFrame([(0.0, 45.0), (0.0, 46.0), (0.0, 315.0), (None, 10.0)], "b double, d double")
    assert [r[0] for r in df.select(wind_into(F.col("b"), F.col("d"))).collect()] == ["Yes", "No", "Yes", "No"]
    one = spark.range(1)
    along, cross = wind_components(F.lit(0.0), F.lit(90.0), F.lit(10.0), sign=1)
    _, cross_n = wind_components(F.lit(0.0), F.lit(90.0), F.lit(10.0), sign=-1)
    r = one.select(along, cross, cross_n).first()
    assert abs(r[0]) < 1e-9 and math.isclose(r[1], 10.0) and math.isclose(r[2], -10.0)
