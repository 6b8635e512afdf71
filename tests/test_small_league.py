"""The study's jobs over a small league made up for the tests, with results worked out by hand."""

import datetime as dt
import math

import pytest
from helpers import event, game, landed, odds_body
from pyspark.sql import functions as F

from pitchline.plans import collection, corrections, enrichment, jobs, markets, study
from pitchline.plans.landed import Landed
from pitchline.sources import tables

T = dt.datetime
DAY = T(2024, 6, 1)


def totals(line, over=1.9, under=1.8):
    return [("totals", [("Over", over, line), ("Under", under, line)])]


def weather(day, lat, lon):
    hours = [f"{day}T{h:02d}:00" for h in range(24)]
    # 70 degrees and 10 mph from 180 degrees, so with a bearing of 0 the wind blows out.
    values = {"temperature_2m": 70.0, "wind_speed_10m": 10.0, "wind_direction_10m": 180.0, "precipitation": 0.0}
    return {"utc_offset_seconds": 0, "timezone": "UTC", "hourly": {"time": hours} | {k: [v] * 24 for k, v in values.items()}}


def league(spark, root, extra_boxscores=()):
    """Two games of Ants and Bees on one day, Cats against Dogs indoors, and a game still to be played."""
    schedule = [
        game(1, "2024-06-01T17:00:00Z", "Ants", "Bees", 5, 3, venue=1, season="2024", dayNight="day",
             linescore={"teams": {"home": {"runs": 5}, "away": {"runs": 3}}}),
        game(2, "2024-06-01T21:00:00Z", "Bees", "Ants", 2, 1, venue=1, season="2024", dayNight="night",
             linescore={"teams": {"home": {"runs": 2}, "away": {"runs": 1}}}),
        game(3, "2024-06-02T17:00:00Z", "Cats", "Dogs", 4, 4, venue=2, season="2024"),
        game(None, "2024-06-02T19:00:00Z", "Elks", "Foxes", 1, 0, venue=1, season="2024"),
        game(4, "2024-06-03T17:00:00Z", "Ants", "Bees", venue=1, season="2024",
             status={"detailedState": "Scheduled", "statusCode": "S"}),
    ]
    events = [event("e1", "2024-06-01T17:00:00Z", "ANTS", "Bees"), event("e2", "2024-06-01T21:00:00Z", "Ants", "Bees"),
              event("e3", "2024-06-02T17:00:00Z", "Cats", "Dogs"), event("e4", "2024-06-03T17:00:00Z", "Ants", "Bees")]
    odds = [
        ("e1", "2024-06-01T16:00:00Z", [("x", totals(7.5)), ("y", totals(8.0)), ("x", totals(1.0))]),
        ("e1", "2024-06-01T16:30:00Z", [("x", totals(8.5)), ("y", totals(None)), ("z", [("totals", [("Over", 2.0, 9.0)])])]),
        ("e1", "2024-06-01T17:00:00Z", [("x", totals(8.5, 2.0, 2.5)), ("y", totals(8.0, 0.0, 2.0))]),
        ("e1", "2024-06-01T17:00:00Z", [("x", totals(99.0))]),
        ("e1", "2024-06-01T17:05:00Z", [("x", totals(3.0))]),
        ("e2", "2024-06-01T20:00:00Z", [("x", totals(4.5, 2.0, 1.8))]),
        ("e3", "2024-06-02T17:30:00Z", [("x", totals(8.0))]),
        ("e4", "2024-06-03T09:00:00Z", [("x", totals(9.0))]),
    ]
    american = [("e1", "2024-06-01T16:30:00Z", [("x", [("totals", [("Under", -120, 7.0), ("Over", 150, 7.0)])])])]
    box = {"teams": {side: {"teamStats": {"batting": {"homeRuns": 2}}} for side in ("home", "away")},
           "gameInfo": {"attendance": "1,500", "gameDurationMinutes": "170"}}
    feeds_rows = {
        "event_feed": [{"payload_seq": 1, "sport_key": "m", "snapshot_date": DAY.date(), "body": {"data": events}}],
        "schedule_feed": [{"payload_seq": 1, "sport_id": 1, "season": 2024, "request_date": DAY.date(),
                           "body": {"dates": [{"date": "2024-06-01", "games": schedule}]}}],
        "odds_feed": [{"payload_seq": i, "event_id": e, "requested_at": DAY, "odds_format": fmt, "body": odds_body(ts, books)}
                      for i, (fmt, (e, ts, books)) in enumerate([("decimal", o) for o in odds] + [("american", o) for o in american])],
        "boxscore_feed": [{"payload_seq": i, "game_pk": pk, "body": box} for i, pk in enumerate([1, *extra_boxscores])],
        "weather_feed": [{"payload_seq": 1, "latitude": 10.0, "longitude": 20.0, "start_date": DAY.date(), "end_date": DAY.date(),
                          "units": "imperial", "timezone": "UTC", "body": weather("2024-06-01", 10.0, 20.0)}],
        "venue_feed": [{"payload_seq": 1, "body": {"venues": [{"id": 1, "name": "Ant Hill", "location": {"city": "Ton"}}]}}],
        "ballparks": [dict(StadiumID=1, StadiumName="Ant Hill", City="Ton", State="TS", Latitude=10.0, Longitude=20.0, FieldInfo="",
                           CompassBearing=0.0, OutdoorOnly="Yes", entry_no=1),
                      dict(StadiumID=2, StadiumName="Cat Dome", City="Ton", State="TS", Latitude=11.0, Longitude=21.0, FieldInfo="",
                           CompassBearing=None, OutdoorOnly="No", entry_no=2)],
    }
    for feed, rows in feeds_rows.items():
        landed(spark, feed, rows).write.parquet(f"{root}/{feed}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return league(spark, tmp_path_factory.mktemp("league"))


def by(df, *key):
    rows = df.collect()
    found = {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_each_game_of_a_doubleheader_settles_its_own_bets(spark, root):
    assert {k: r.GameID for k, r in by(study.match_events_to_games(spark, root), "id").items()} == {"e1": 1, "e2": 1, "e3": 3, "e4": 4}
    rows = by(corrections.resettle_same_day_games(spark, root), "id")
    assert list(rows) == ["e2"]
    r = rows["e2"]
    # The second game lists the Bees at home, so the event's home team scored 1.
    assert (r.OldGameID, r.GameID, r.HomeScore, r.AwayScore, r.OldTotalRuns, r.TotalRuns) == (1, 2, 1, 2, 8, 3)
    assert (r.TotalRunsLine, r.OldOutcome, r.Outcome, r.OverPayout, r.UnderPayout) == (4.5, "Over", "Under", 0.0, 180.0)


def test_line_movement(spark, root):
    rows = by(markets.line_movement(spark, root), "id", "Sportbook")
    assert set(rows) == {("e1", "x"), ("e1", "y"), ("e2", "x"), ("e4", "x")}
    x, y = rows["e1", "x"], rows["e1", "y"]
    assert (x.n_snapshots, x.open_line, x.close_line, x.n_changes, x.line_move) == (3, 7.5, 8.5, 1, 1.0)
    assert (x.open_ts, x.close_ts) == (T(2024, 6, 1, 16), T(2024, 6, 1, 17))
    assert (y.n_snapshots, y.open_line, y.close_line, y.n_changes, y.line_move) == (2, 8.0, 8.0, 0, 0.0)


def test_line_before_first_pitch(spark, root):
    rows = by(markets.line_before_first_pitch(spark, root, (60, 30, 20, 0, 61)), "id", "minutes_before")
    assert {m: rows["e1", m].TotalRunsLine for m in (61, 60, 30, 20, 0)} == {61: None, 60: 7.5, 30: 8.5, 20: 8.5, 0: 8.5}
    assert rows["e3", 0].snapshot_ts is None


def test_bookmaker_report_and_best_prices(spark, root):
    rows = by(markets.bookmaker_report(spark, root), "Sportbook")
    x, y = rows["x"], rows["y"]
    assert (x.n_games, x.mean_miss, x.mean_abs_miss, x.over_rate) == (2, 1.5, 2.0, 0.5)
    assert math.isclose(x.mean_margin, ((1 / 2 + 1 / 2.5) + (1 / 2 + 1 / 1.8)) / 2 - 1)
    assert (y.n_games, y.mean_miss, y.over_rate, y.mean_margin) == (1, 0.0, None, None)
    best = by(markets.best_market_prices(spark, root), "id", "line")
    r = best["e1", 8.5]
    assert (r.n_books, r.BestOver, r.OverBook, r.BestUnder, r.UnderBook) == (1, 2.0, "x", 2.5, "x") and math.isclose(r.margin, -0.1)
    assert (best["e1", 8.0].BestOver, best["e1", 8.0].BestUnder, best["e1", 8.0].margin) == (None, 2.0, None)


def test_a_request_is_open_until_a_reply_answers_it(spark, root, tmp_path):
    rows = {tuple(r) for r in collection.missing_requests(spark, root).collect()}
    assert rows == {("boxscore_feed", "2", 1), ("boxscore_feed", "3", 1), ("odds_feed", "e3", 1), ("weather_feed", "2 2024-06-02", 1)}
    later = league(spark, tmp_path / "later", extra_boxscores=[2])
    assert rows - {tuple(r) for r in collection.missing_requests(spark, later).collect()} == {("boxscore_feed", "2", 1)}


def test_scheduled_games_carry_line_park_and_weather(spark, root):
    rows = by(enrichment.scheduled_events(Landed(spark, root)), "id")
    assert list(rows) == ["e4"]
    assert (rows["e4"].GameID, rows["e4"].cohort, rows["e4"].TotalRunsLine, rows["e4"].Temp_F) == (4, "Main", 9.0, None)


def test_final_table_and_weather_statistics(spark, root):
    rows = by(study.build_final_table(spark, root), "id")
    e1, e2, e3 = rows["e1"], rows["e2"], rows["e3"]
    assert (e1.TotalRunsLine, e1.Outcome, e1.Differential, e1.OverPayout, e1.UnderPayout) == (8.5, "Under", -0.5, 0.0, 250.0)
    assert (e1.Temp_F, e1.WindCategory, e1.WindVector, e2.Outcome) == (70.0, "Tailwind", -10.0, "Over")
    assert (e3.cohort, e3.TotalRunsLine, e3.Outcome, e3.Differential, e3.Temp_F) == ("IndoorExtras", None, None, None, None)
    for query, key, label in ((study.stats_by_wind, "WindCategory", "Tailwind"), (study.stats_by_wind_strength, "WindStrength", "Tailwind_Weak"),
                              (study.stats_by_precipitation, "PrecipFlag", "Dry")):
        r = by(query(spark, root), "cohort", key)["Main", label]
        assert (r.n, r.diff_mean, r.over_rate) == (2, 1.5, 0.5) and math.isclose(r.diff_std, math.sqrt(8))
    outcome = by(study.stats_by_outcome(spark, root), "cohort", "BinaryOutcome")
    assert (outcome["Main", 1].diff_mean, outcome["Main", 1].temp_mean, outcome["Main", 1].diff_std) == (3.5, 70.0, None)


# ------------------------------------------------------------------------------------------------ stored tables

def test_a_stopped_write_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    tables.replace_table(spark.range(3), path)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "make_current", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.replace_table(spark.range(5), path)
    assert tables.read_table(spark, path).count() == 3
    doubled = tables.read_table(spark, path).unionByName(tables.read_table(spark, path))
    assert tables.replace_table(doubled, path).count() == 6 == tables.read_table(spark, path).count()
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, str(tmp_path / "none"))
    assert not tables.parquet_exists(spark, str(tmp_path / "none"))


def test_stopped_jobs_can_run_again(spark, root, tmp_path, monkeypatch):
    """Stop the enrichment just before it switches to a new table; a rerun gives what an undisturbed run gives."""
    out, switch, stops = str(tmp_path / "out"), tables.make_current, ["events", "final"]

    def stop_once(spark, path, version):
        if stops and path == f"{out}/{stops[0]}":
            raise InterruptedError(stops.pop(0))
        switch(spark, path, version)

    monkeypatch.setattr(tables, "make_current", stop_once)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            jobs.build_final_table(spark, root, out)
    assert jobs.build_final_table(spark, root, out)["stored_after"] == 4
    assert sorted(r.id for r in tables.read_table(spark, f"{out}/final").collect()) == ["e1", "e2", "e3"]


def test_refresh_reports_added_removed_and_changed_rows(spark, root, tmp_path):
    out = str(tmp_path)
    final = study.build_final_table(spark, root)
    old = (final.filter("id <> 'e2'").withColumn("Temp_F", F.when(F.col("id") == "e1", 71.0).otherwise(F.col("Temp_F")))
           .withColumn("WindVector", F.col("WindVector") + 1e-13))
    gone = final.filter("id = 'e3'").withColumn("id", F.lit("e9"))
    tables.replace_table(old.unionByName(gone), f"{out}/final", ["cohort"])
    changes = {tuple(r) for r in jobs.refresh_final_table(spark, root, out).collect()}
    assert changes == {("e1", "changed", "Temp_F"), ("e2", "added", None), ("e9", "removed", None)}
    assert jobs.refresh_final_table(spark, root, out).collect() == []


def test_rescheduled_events_are_redone_at_the_start_that_held(spark, root, tmp_path):
    moved = str(tmp_path / "moved")
    league(spark, moved)
    # A later snapshot moves the first event to the day of the game still to be played, and e3 by an hour.
    later = [event("e1", "2024-06-03T17:00:00Z", "Ants", "Bees"), event("e3", "2024-06-02T18:00:00Z", "Cats", "Dogs")]
    landed(spark, "event_feed", [{"payload_seq": 2, "sport_key": "m", "snapshot_date": dt.date(2024, 6, 2), "body": {"data": later}}]) \
        .write.mode("append").parquet(f"{moved}/event_feed.parquet")
    rows = by(corrections.correct_rescheduled_events(spark, moved), "id")
    assert set(rows) == {"e1", "e3"}
    e1, e3 = rows["e1"], rows["e3"]
    assert (e1.OldCommenceTime, e1.commence_time, e1.OldGameID, e1.OldOutcome, e1.cohort, e1.GameID) == \
        (T(2024, 6, 1, 17), T(2024, 6, 3, 17), 1, "Under", None, None)
    assert (e3.OldTotalRunsLine, e3.TotalRunsLine, e3.Outcome, e3.OverPayout) == (None, 8.0, "Push", 100.0)
    tables.replace_table(study.build_final_table(spark, moved), f"{moved}/out/final", ["cohort"])
    assert jobs.correct_rescheduled_events(spark, moved, f"{moved}/out") == {"rows": 2, "corrected": 2}
    assert by(tables.read_table(spark, f"{moved}/out/final"), "id")["e3"].Outcome == "Push"


def test_stored_quotes_and_weather_serve_several_steps(spark, root):
    plain, stored = Landed(spark, root), Landed(spark, root, store=True)
    for parse in (enrichment.imperial_hours, enrichment.quoted_replies):
        rows = parse(stored).collect()
        assert rows and set(rows) == set(parse(plain).collect())
    read = " ".join(enrichment.scheduled_events(stored).inputFiles())
    assert "schedule_feed" in read and "odds_feed" not in read and "weather_feed" not in read
