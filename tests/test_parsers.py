"""Parsers of landed replies: usable-reply rule, positions, copies and defaults."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import event, game, landed, odds_body
from pitchline.sources.events import first_landed_events, parse_event_feed
from pitchline.sources.odds import first_complete_quote, first_market_quote, first_over_quote, parse_odds_feed, odds_replies
from pitchline.sources.rejects import reject_counts
from pitchline.sources.schedule import game_details, parse_schedule_feed
from pitchline.sources.venues import curated_venues
from pitchline.sources.weather import parse_weather_feed, weather_readings

D = dt.date(2024, 6, 1)


def events_feed(spark):
    body1 = {"data": [event("a", "2024-06-01T18:00:00Z", "Home A", "Away B"), event("b", None, "C", "D")]}
    body2 = {"data": [event("a", "2024-06-01T20:00:00Z", "Home A", "Away B"), event("c", "bad", "E", "F")]}
    return landed(spark, "event_feed", [
        {"payload_seq": 1, "sport_key": "baseball_majors", "snapshot_date": D, "body": body1},
        {"payload_seq": 1, "sport_key": "baseball_majors", "snapshot_date": D, "body": body1},  # landed twice
        {"payload_seq": 2, "sport_key": "baseball_majors", "snapshot_date": D, "body": body2},
        {"payload_seq": 3, "sport_key": "baseball_majors", "snapshot_date": D, "body": '{"data": [{"id": "z"'},
        {"payload_seq": 4, "sport_key": "baseball_majors", "snapshot_date": D, "body": "<html>503</html>"},
        {"payload_seq": 5, "sport_key": "baseball_majors", "snapshot_date": D, "body": None, "http_status": 504},
        {"payload_seq": 6, "sport_key": "baseball_majors", "snapshot_date": D, "body": {"message": "quota"}},
    ])


def test_parse_event_feed_usable_and_copies(spark):
    rows = parse_event_feed(events_feed(spark)).orderBy("payload_seq", "pos").collect()
    assert [(r.payload_seq, r.pos, r.id) for r in rows] == [(1, 0, "a"), (1, 1, "b"), (2, 0, "a"), (2, 1, "c")]
    assert rows[1].commence_time is None and rows[3].commence_time is None


def test_first_landed_event_wins(spark):
    stored = {r.id: r for r in first_landed_events(parse_event_feed(events_feed(spark), dedupe=False)).collect()}
    assert set(stored) == {"a", "b", "c"}
    assert stored["a"].commence_time == dt.datetime(2024, 6, 1, 18, 0)


def test_reject_counts(spark):
    counts = {(r.feed, r.reason): r.n for r in reject_counts({"event_feed": events_feed(spark)}).collect()}
    assert counts == {("event_feed", "bad_json"): 2, ("event_feed", "http_error"): 1, ("event_feed", "no_data"): 1}


def test_schedule_and_game_details_defaults(spark):
    g1 = game(10, "2024-06-01T23:10:00Z", "  ST QUINAN ANCHORS. ", "Maran - Comets", 3, 5,
              linescore={"teams": {"home": {"runs": 3}, "away": {"runs": 5, "hits": 9}}}, weather={"temp": "71"},
              decisions={"winner": {"id": 7, "fullName": "Pitcher One"}})
    g2 = game(11, "2024-06-02T01:00:00Z", "X", "Y", linescore={}, gameNumber=2)
    raw = landed(spark, "schedule_feed", [{"payload_seq": 1, "sport_id": 1, "season": 2024, "request_date": D,
                                           "body": {"dates": [{"date": "2024-06-01", "games": [g1, g2]}]}}])
    sched = parse_schedule_feed(raw).orderBy("game_pos").collect()
    assert sched[0].home_norm == "st quinan anchors" and sched[0].away_norm == "maran comets"
    assert sched[1].game_date == dt.date(2024, 6, 2) and sched[1].home_score is None
    det = {r.GameID: r for r in game_details(raw).collect()}
    assert (det[10].HomeScore, det[10].AwayScore, det[10].AwayHits, det[10].HomeHits) == (3, 5, 9, 0)
    assert det[10].InningState == "" and det[10].CurrentInning is None
    assert (det[10].Temperature, det[10].Wind, det[10].WinningPitcher, det[10].SavePitcher) == ("71", "", "Pitcher One", "")
    assert det[10].SavePitcherID is None and det[10].GameNumber == 1 and det[10].DoubleHeader == "N"
    assert det[11].HomeScore is None and det[11].InningState is None and det[11].Temperature is None
    assert det[11].GameNumber == 2 and det[11].ScheduledInnings == 9


def test_quote_rules_separate(spark):
    # Book A has only an Over; book B has an Over, then an Under at another point.
    body = odds_body("2024-06-01T17:00:00Z", [
        ("bookA", [("h2h", [("Home A", 1.9, None)]), ("totals", [("Over", -110.0, 8.5)])]),
        ("bookB", [("totals", [("Over", 105.0, 9.0), ("Under", -125.0, 9.5)])]),
    ])
    raw = landed(spark, "odds_feed", [{"payload_seq": 1, "event_id": "e", "odds_format": "american",
                                        "requested_at": None, "body": body}])
    r = odds_replies(raw).select(first_complete_quote(F.col("books")).alias("c"), first_over_quote(F.col("books")).alias("o"),
                                 first_market_quote(F.col("books")).alias("m")).first()
    assert (r.c.Sportbook, r.c.TotalRunsLine) == ("bookB", 9.0)
    assert (r.o.OverUnderTotal, r.o.price) == (8.5, -110.0)
    assert r.m.OddsUnder is None  # first totals market (book A) lacks an Under: rejected


def test_parse_odds_keeps_empty_snapshot(spark):
    raw = landed(spark, "odds_feed", [
        {"payload_seq": 1, "event_id": "e", "odds_format": "decimal", "body": odds_body("2024-06-01T17:00:00Z", [])},
        {"payload_seq": 2, "event_id": "e", "odds_format": "decimal",
         "body": odds_body("2024-06-01T17:05:00Z", [("b", [])])},
    ])
    rows = parse_odds_feed(raw).orderBy("payload_seq").collect()
    assert len(rows) == 2 and rows[0].book_pos is None and rows[1].book_pos == 0 and rows[1].market_pos is None


def test_parse_weather_offsets_short_arrays_and_repeats(spark):
    body1 = {"utc_offset_seconds": -14400, "hourly": {"time": ["2024-06-01T10:00", "2024-06-01T11:00"],
                                                     "temperature_2m": [20.0], "relativehumidity_2m": [50.0, 60.0]}}
    body2 = {"utc_offset_seconds": -14400, "hourly": {"time": ["2024-06-01T11:00", "2024-06-01T11:00"],
                                                     "temperature_2m": [21.0, 22.0]}}
    raw = landed(spark, "weather_feed", [
        {"payload_seq": 1, "latitude": 1.0, "longitude": 2.0, "units": "metric", "timezone": "auto", "body": body1},
        {"payload_seq": 2, "latitude": 1.0, "longitude": 2.0, "units": "metric", "timezone": "auto", "body": body2},
    ])
    rows = parse_weather_feed(raw).orderBy("hour").collect()
    assert [r.hour for r in rows] == [dt.datetime(2024, 6, 1, 14), dt.datetime(2024, 6, 1, 15)]
    assert rows[0].temperature_2m == 20.0 and rows[0].relative_humidity_2m == 50.0
    assert rows[1].temperature_2m == 22.0 and rows[1].relative_humidity_2m is None


def test_curated_venues_later_entry_wins(spark):
    rows = [(1, "P", "C", "S", 1.0, 2.0, "", 10.0, "Yes", 1), (1, "P", "C", "S", 1.0, 2.0, "", 12.0, "Yes", 5),
            (1, "P", "C", "S", 1.0, 2.0, "", 12.0, "Yes", 5), (2, "Q", "C", "S", 3.0, 4.0, "", None, "No", 2)]
    df = spark.createDataFrame(rows, "StadiumID int, StadiumName string, City string, State string, Latitude double, "
                                     "Longitude double, FieldInfo string, CompassBearing double, OutdoorOnly string, entry_no int")
    out = {r.StadiumID: r.CompassBearing for r in curated_venues(df).collect()}
    assert out == {1: 12.0, 2: None}


def test_each_reply_is_parsed_once_and_readings_carry_only_their_own_values(spark):
    raw = {feed: landed(spark, feed, []) for feed in ("event_feed", "schedule_feed", "odds_feed", "weather_feed")}
    tables = [parse_event_feed(raw["event_feed"]), parse_schedule_feed(raw["schedule_feed"]),
              odds_replies(raw["odds_feed"], fmt="decimal"), weather_readings(raw["weather_feed"])]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in tables]
    assert [plan.count("from_json(") for plan in plans] == [1, 1, 1, 1]
    exploded = next(line for line in plans[3].splitlines() if "Generate posexplode(readings" in line)
    assert "j#" not in exploded


def test_weather_arrays_longer_than_their_hours_add_no_reading(spark):
    hourly = {"time": ["2024-06-01T12:00", None], "temperature_2m": [70.0, 71.0, 72.0], "weathercode": [3, 4, 5]}
    raw = landed(spark, "weather_feed", [
        {"payload_seq": 1, "latitude": 1.0, "longitude": 2.0, "units": "imperial", "body": {"hourly": hourly}},
        {"payload_seq": 2, "latitude": 1.0, "longitude": 2.0, "units": "imperial", "body": {"hourly": {"temperature_2m": [1.0]}}}])
    assert [(r.i, r.temperature_2m, r.weathercode, r.wind_speed_10m) for r in weather_readings(raw).collect()] == [(0, 70.0, 3, None)]
