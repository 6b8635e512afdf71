"""Exact quantiles against Spark's own percentile, which gathers each group in one task."""

import random

from pyspark.sql import functions as F

from pitchline.operators import features as FT
from pitchline.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_equal_to_percentile_over_many_partitions(spark):
    draw = random.Random(5)
    rows = [("odd", draw.gauss(0, 9)) for _ in range(501)] + [("even", draw.gauss(0, 9)) for _ in range(300)]
    rows += [("repeated", float(draw.randrange(4))) for _ in range(200)] + [("one", 2.5), ("none", None), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r.g, r.share): r.quantile for r in exact_quantiles(df, "g", "v", SHARES).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    wanted = df.where("v is not null").groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, SHARES))).alias("q"))
    assert found == {(r.g, s): q for r in wanted.collect() for s, q in zip(SHARES, r.q)}


def test_medians_of_null_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1.0, None), (4.0, None), (None, None)], "`a.b` double, c double")
    assert FT.fit_medians(df, ["a.b", "c"]) == {"a.b": 2.5, "c": 0.0}
    assert FT.fit_medians(df.limit(0), ["a.b", "c"]) == {"a.b": 0.0, "c": 0.0}
    assert FT.medians(df.limit(0), ["c"]).count() == 0
