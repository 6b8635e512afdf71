"""Models on small made-up rows with a planted signal."""

import datetime as dt
import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pitchline.operators import models
from pitchline.plans import modeling


def test_network_learns_planted_signal_and_follows_early_stopping(spark):
    rows = [(i, [((i * 37) % 100) / 50.0 - 1.0, ((i * 11) % 100) / 50.0 - 1.0]) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, x array<double>").withColumn(
        "y", 8.0 + 3.0 * F.col("x")[0] - 2.0 * F.col("x")[1]).repartition(4)
    train, val = df.filter("id % 5 != 0").cache(), df.filter("id % 5 = 0").cache()
    baseline = val.agg(F.variance("y")).first()[0]
    best, history = models.train_network(train, val, 2, max_epochs=40, patience=5)
    assert sum(h["is_best"] for h in history) == 1
    best_epoch = next(h["epoch"] for h in history if h["is_best"])
    assert history[-1]["epoch"] in (best_epoch + 5, 40)
    assert min(h["val_loss"] for h in history) < 0.25 * baseline
    assert math.isclose(models.network_mse(val, best), min(h["val_loss"] for h in history), rel_tol=1e-9)


def test_forest_importances_and_reload(spark, tmp_path):
    rows = [(float(i % 10), float((i * 7) % 13), 1 if i % 10 >= 5 else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    model = models.train_forest(df, ["a", "b"], num_trees=20)
    imps = dict(models.importance_table(model, ["a", "b"]))
    assert math.isclose(sum(imps.values()), 1.0, abs_tol=1e-9) and imps["a"] > imps["b"]
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    first = [r.p for r in models.forest_probability(model, df, ["a", "b"]).collect()]
    again = [r.p for r in models.forest_probability(PipelineModel.load(path), df, ["a", "b"]).collect()]
    assert first == again
    acc = sum((p > 0.5) == (r[2] == 1) for p, r in zip(first, rows)) / len(rows)
    assert acc > 0.9


def test_forest_reads_names_with_dots(spark):
    df = spark.createDataFrame([(float(i % 2), float(i % 2), 1.0) for i in range(40)], ["label", "Park_St. X", "wind"])
    model = models.train_forest(df, ["Park_St. X", "wind"], num_trees=3)
    scored = models.forest_probability(model, df, ["Park_St. X", "wind"])
    assert scored.columns == [*df.columns, "p"] and all((r.p > 0.5) == (r.label == 1) for r in scored.collect())


def final_rows(spark, parks):
    """Final-table rows in which runs depend on the temperature alone."""
    rows = [(f"g{i}", dt.datetime(2024, 1 + i % 12, 1 + i % 28), park, i % 2, 50.0 + i % 40, 10.0 * (i % 36), (i % 40) // 4, 8.5)
            for i, park in enumerate(parks)]
    df = spark.createDataFrame(rows, "id string, commence_time timestamp, StadiumID int, is_indoor int, Temp_F double, "
                                     "WindDir double, TotalRuns int, TotalRunsLine double")
    numbers = ["Pressure_msl", "RelHumidity", "DewPoint", "ApparentTemp", "WindGusts_mph", "WindVector", "Precipitation",
               "CompassBearing", "WindSpeed_mph", "TotalOverOdds", "TotalUnderOdds", "OverPayout", "UnderPayout"]
    return df.withColumns({c: F.lit(1.0) for c in numbers} | {c: F.lit("s") for c in ("Sportbook", "Outcome")})


def test_weights_are_averaged_by_rows_and_batches_stay_apart(spark):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(50, 2)), rng.normal(size=50)
    start = models.init_weights(2)
    w, n, loss, steps = models.local_adam_epoch(start, iter([(x[:20], y[:20]), (x[20:], y[20:])]), batch=10)
    assert (n, steps) == (50, 5) and loss > 0 and all(a.shape == b.shape for a, b in zip(start, w))
    assert models.local_adam_epoch(start, iter([]))[1] == 0


def test_flat_stakes_return_the_payout_of_their_side(spark):
    at = dt.datetime(2024, 5, 1)
    rows = [("M", at, 2.0, 1.8, 200.0, 0.0, "Over"), ("M", at, None, 1.8, 0.0, 180.0, "Over"), ("M", at, 2.0, 1.8, 100.0, 100.0, None),
            ("M", at, 2.0, None, 200.0, 0.0, "Under"), ("M", at.replace(year=2023), None, None, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "cohort string, commence_time timestamp, TotalOverOdds double, TotalUnderOdds double, "
                                     "OverPayout double, UnderPayout double, pick string")
    found = {r.season: tuple(r)[2:] for r in modeling.returns_by_season(df).collect()}
    assert [round(v, 9) for v in found[2024]] == [3, 500.0, round(5 / 3 - 1, 9), 3, 280.0, round(2.8 / 3 - 1, 9), 1, 200.0, 1.0]
    assert found[2023] == (0, 0.0, None, 0, 0.0, None, 0, 0.0, None)


def test_a_forest_of_one_class_never_picks_the_other(spark):
    df = spark.createDataFrame([(float(i), 0) for i in range(20)], "a double, label int")
    model = models.train_forest(df, ["a"], num_trees=2)
    assert {r.p for r in models.forest_probability(model, df, ["a"]).collect()} == {0.0}


def test_walking_forward_trains_on_past_seasons_alone(spark):
    # Games at 60 degrees or more went Over until 2024, and Under from then on.
    rows = []
    for i in range(160):
        year, hot = 2021 + i // 40, i % 40 >= 12
        rows.append((f"g{i}", "Main", dt.datetime(year, 5, 1 + i % 28), 50.0 + i % 40 // 12 * 10, "Over" if hot == (year < 2024) else "Under"))
    rows += [("push", "Main", dt.datetime(2022, 6, 1), 80.0, "Push"), ("lone", "IndoorExtras", dt.datetime(2022, 6, 1), 80.0, "Over")]
    named = spark.createDataFrame(rows, "id string, cohort string, commence_time timestamp, Temp_F double, Outcome string")
    side = {s: F.when(F.col("Outcome") == s, 200.0).when(F.col("Outcome") == "Push", 100.0).otherwise(0.0) for s in ("Over", "Under")}
    final = final_rows(spark, [1]).drop("id", "cohort", "commence_time", "Temp_F", "Outcome").join(named).withColumns(
        {"TotalOverOdds": F.lit(2.0), "TotalUnderOdds": F.lit(None).cast("double"), "OverPayout": side["Over"], "UnderPayout": side["Under"]}
        | {c: F.lit("s") for c in ("StadiumName", "OutdoorOnly", "WindCategory")} | {c: F.col("Temp_F") for c in ("Latitude", "Longitude", "ApparentTemp", "DewPoint", "Pressure_msl", "RelHumidity", "WindGusts_mph")})
    found = {(r.cohort, r.season): tuple(r)[2:] for r in modeling.walk_forward(final, num_trees=10).collect()}
    assert found == {
        # Overs win 28 of 40 games a season; every Under lacks a price. The push returns its stake.
        ("Main", 2022): (40, 41, 1.0, 0.7, 29, 5700.0, 5700 / 2900 - 1), ("Main", 2023): (80, 40, 1.0, 0.7, 28, 5600.0, 1.0),
        ("Main", 2024): (120, 40, 0.0, 0.3, 28, 0.0, -1.0)}
    assert modeling.walk_forward(final.filter("cohort <> 'Main'")).collect() == []


def test_many_training_rows_are_spread_over_tasks(spark):
    rows = spark.range(3 * models.ROWS_PER_TASK).select(F.col("id").cast("string").alias("id")).coalesce(1)
    found = models.spread(rows)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and sum(sizes) == 3 * models.ROWS_PER_TASK and max(sizes) < 1.2 * min(sizes)
    assert models.spread(rows.limit(100)).rdd.getNumPartitions() == 1
