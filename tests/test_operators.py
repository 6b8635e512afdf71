"""Joins, as-of lookups, grouped statistics, splits, metrics and the duplicate audit on hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitchline.operators import columns, features as FT, metrics
from pitchline.operators.asof import snapshot_at, snapshots_at_times
from pitchline.operators.matching import match_events_to_games
from pitchline.operators.routing import attach_venues_and_route, cutoff_split
from pitchline.operators.weather_join import game_window_weather, weighted_play_weather

T = dt.datetime


def test_match_swaps_scores_and_first_listing_wins(spark):
    events = spark.createDataFrame([
        ("e1", T(2024, 6, 1, 17), "Home A", "Away B"), ("e2", T(2024, 6, 1, 23), "Home A", "Away B"),
        ("e3", None, "Home A", "Away B"), ("e4", T(2024, 6, 1, 17), None, "Away B"),
    ], "id string, commence_time timestamp, home_team string, away_team string")
    schedule = spark.createDataFrame([
        (1, 0, 0, 100, T(2024, 6, 1).date(), "away b", "home a", 5, 3, 7),
        (1, 0, 1, 101, T(2024, 6, 1).date(), "home a", "away b", 1, 1, 7),
    ], "payload_seq long, date_pos int, game_pos int, GameID long, game_date date, home_norm string, "
       "away_norm string, home_score int, away_score int, StadiumID int")
    out = {r.id: r for r in match_events_to_games(events, schedule).collect()}
    assert (out["e1"].GameID, out["e1"].HomeScore, out["e1"].AwayScore, out["e1"].TotalRuns) == (100, 3, 5, 8)
    assert out["e2"].GameID == 100 and out["e1"].route == "Main"
    assert out["e3"].GameID is None and out["e4"].GameID is None and out["e3"].route == "Extras"


def test_routing_and_cutoff(spark):
    matched = spark.createDataFrame([
        ("a", T(2023, 5, 3, 5, 29, 59), 1, "Main"), ("b", T(2023, 5, 3, 5, 30), 2, "Main"),
        ("c", None, 3, "Main"), ("d", T(2024, 1, 1), 1, "Extras")],
        "id string, commence_time timestamp, StadiumID int, route string")
    venues = spark.createDataFrame([(1, "P", 1.0, 2.0, 10.0, "Yes"), (2, "R", 1.0, 2.0, None, "No")],
                                   "StadiumID int, StadiumName string, Latitude double, Longitude double, "
                                   "CompassBearing double, OutdoorOnly string")
    routed = attach_venues_and_route(matched, venues)
    cohorts = {r.id: r.cohort for r in routed.collect()}
    assert cohorts == {"a": "Main", "b": "IndoorExtras", "c": "Extras", "d": "Extras"}
    current, old = cutoff_split(routed)
    assert sorted(r.id for r in current.collect()) == ["b", "d"]
    assert sorted(r.id for r in old.collect()) == ["a"]
    assert routed.count() == matched.count()


def test_snapshot_at_first_pitch(spark):
    events = spark.createDataFrame([("e", T(2024, 6, 1, 19)), ("f", T(2024, 6, 1, 19))], "id string, commence_time timestamp")
    replies = spark.createDataFrame([
        (1, "e", T(2024, 6, 1, 18, 30), "early"), (3, "e", T(2024, 6, 1, 19), "at"), (2, "e", T(2024, 6, 1, 19), "at2"),
        (4, "e", T(2024, 6, 1, 19, 30), "late"), (5, "f", T(2024, 6, 1, 19, 30), "late"),
    ], "payload_seq long, event_id string, snapshot_ts timestamp, q string")
    out = {r.id: (r.payload_seq, r.q) for r in snapshot_at(events, replies, ["q"]).collect()}
    assert out == {"e": (2, "at2"), "f": (None, None)}


def test_weighted_weather_and_window(spark):
    games = spark.createDataFrame([("g", 1.0, 2.0, T(2024, 6, 1, 23, 40))], "id string, Latitude double, Longitude double, commence_time timestamp")
    hours = spark.createDataFrame([
        (1.0, 2.0, T(2024, 6, 1, 23), 70.0, 350.0), (1.0, 2.0, T(2024, 6, 2, 0), None, 10.0),
        (1.0, 2.0, T(2024, 6, 2, 1), 80.0, 10.0), (1.0, 2.0, T(2024, 6, 2, 2), 99.0, 10.0)],
        "latitude double, longitude double, hour timestamp, temperature_2m double, wind_direction_10m double")
    for c in ["pressure_msl", "relative_humidity_2m", "dew_point_2m", "apparent_temperature", "wind_speed_10m",
              "wind_gusts_10m", "precipitation"]:
        hours = hours.withColumn(c, F.lit(None).cast("double"))
    r = weighted_play_weather(games, hours).first()
    assert math.isclose(r.Temp_F, (70 + 0.5 * 80) / 1.5) and r.Pressure_msl is None
    metric = hours.withColumn("weathercode", F.lit(61)).withColumn("wind_speed_10m", F.lit(1.0))
    wgames = spark.createDataFrame([(9, 1.0, 2.0, T(2024, 6, 2, 0, 0))], "GameID long, Latitude double, Longitude double, game_ts timestamp")
    w = game_window_weather(wgames, metric).first()
    assert w.n_samples == 3 and math.isclose(w.TempF, (70 + 80) / 2 * 9 / 5 + 32)
    rad = [math.radians(d) for d in (350, 10, 10)]
    expected = math.degrees(math.atan2(sum(map(math.sin, rad)) / 3, sum(map(math.cos, rad)) / 3)) % 360
    assert math.isclose(w.WindDirection, expected) and w.WeatherCode == 61


def test_splits_have_exact_sizes(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(11)], "id string")
    split = FT.train_test_split(df, test_share=0.2)
    assert split.filter(F.col("split") == "test").count() == 3
    again = FT.train_test_split(df.repartition(3), test_share=0.2)
    assert sorted(r.id for r in split.filter("split = 'test'").collect()) == \
        sorted(r.id for r in again.filter("split = 'test'").collect())
    labelled = spark.createDataFrame([(f"r{i}", "M", 1 if i < 7 else 0) for i in range(20)],
                                     "id string, cohort string, label int")
    strat = FT.stratified_split(labelled, ["cohort"], "label", test_share=0.1)
    counts = {r.label: r["count"] for r in strat.filter("split = 'test'").groupBy("label").count().collect()}
    assert sum(counts.values()) == 2 and counts.get(0) == 1 and counts.get(1) == 1


def test_refined_selection_takes_the_first_rows_in_hash_order(spark):
    df = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("id"), (F.col("id") % 3 == 0).alias("g")).withColumn(
        "g", F.when(F.col("g"), F.lit("a")))  # two groups, one of them null
    quotas = {("a",): 613, (None,): 0}
    coarse = FT.take_first_by_hash(df, "id", quotas, ["g"])
    fine = FT.take_first_by_hash(df, "id", quotas, ["g"], sorted_rows=0)
    taken = {r.id for r in coarse.filter("_take").collect()}
    assert len(taken) == 613 and taken == {r.id for r in fine.filter("_take").collect()}
    assert coarse.count() == fine.count() == 3000
    order = sorted((r.h % (1 << 64), r.id) for r in df.filter("g = 'a'").select("id", F.xxhash64(F.lit(42), "id").alias("h")).collect())
    assert taken == {i for _, i in order[:613]}
    same = spark.createDataFrame([("x",)] * 50, "id string")
    assert FT.take_first_by_hash(same, "id", {(): 7}, sorted_rows=3).filter("_take").count() == 7
    assert FT.take_first_by_hash(same, "id", {(): 50}, sorted_rows=3).filter("_take").count() == 50


def test_feature_roles_depend_on_the_lists_alone(spark):
    texts = [" 7.5 ", "-3", "1e2", "", "N/A", "NaN", "Infinity", "1e999", "1d", "0x1", "\u00a012\t", ".5", "5.", None]
    df = spark.createDataFrame([(i, t, t, 12345678901) for i, t in enumerate(texts)], "k int, a string, b string, c long")
    rows = columns.assign_feature_roles(df, ["a", "c"], keys=["k"]).orderBy("k").collect()
    assert [r.b for r in rows] == [7.5, -3.0, 100.0, None, None, None, None, None, None, None, 12.0, 0.5, 5.0, None]
    assert [r.a for r in rows] == texts and rows[0].c == "12345678901"


def test_conform_and_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, None)], "a int, b string, c string")
    assert columns.drop_empty_columns(df).columns == ["a", "c"]
    out = columns.conform_columns(df, add={"d": "double"}, reset={"c": "int"}, drop=["b", "z"], require=["a"])
    assert out.dtypes == [("a", "int"), ("c", "int"), ("d", "double")] and [tuple(r) for r in out.collect()] == [(1, None, None), (2, None, None)]
    with pytest.raises(ValueError):
        columns.conform_columns(df, require=["q"])


def test_snapshots_at_many_times_match_the_single_lookup(spark):
    replies = spark.createDataFrame([(i, f"e{i % 3}", T(2024, 6, 1, 10 + i % 7, 0), f"q{i}") for i in range(40)],
                                    "payload_seq long, event_id string, snapshot_ts timestamp, q string")
    times = [(f"e{e}", T(2024, 6, 1, h, m)) for e in range(4) for h in range(9, 18) for m in (0, 30)]
    found = snapshots_at_times(spark.createDataFrame(times, "id string, at timestamp"), replies, ["q"])
    got = {(r.id, r.at): (r.snapshot_ts, r.q) for r in found.collect()}
    single = snapshot_at(spark.createDataFrame(times, "id string, commence_time timestamp"), replies, ["q"])
    assert got == {(r.id, r.commence_time): (r.snapshot_ts, r.q) for r in single.collect()} and len(got) == len(times)


def test_median_scaler_and_indicators(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None), (4.0, "b")], "x double, c string")
    med = FT.fit_medians(df, ["x"])
    assert med == {"x": 2.5}
    stats = FT.fit_scaler(df, med)
    scaled = [r.x for r in FT.scale(FT.impute(df, med), stats).collect()]
    assert math.isclose(scaled[0], -1.341640786, rel_tol=1e-6) and math.isclose(scaled[3], 1.341640786, rel_tol=1e-6)
    levels = FT.fit_levels(df, ["c"])
    assert levels == {"c": ["a", "b", "nan"]}
    hot = FT.one_hot(df, {"c": ["a", "b"]}, drop_first=True)
    assert [r.c_b for r in hot.collect()] == [1, 0, 0, 1]


def test_classification_and_probability_metrics(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (0, 1, 0.6), (1, 1, 0.6), (0, 0, 0.2)], "actual int, predicted int, p double")
    m = metrics.classification_metrics(df).first()
    assert (m.accuracy, round(m.precision, 6), m.recall, round(m.f1, 6)) == (0.75, 0.666667, 1.0, 0.8)
    pm = metrics.probability_metrics(df).first()
    assert math.isclose(pm.brier, 0.1425)
    assert math.isclose(metrics.roc_auc(df), 0.875)
    assert metrics.roc_auc(df.filter("actual = 1")) is None
