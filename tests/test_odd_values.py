"""One value of an unexpected type costs that value, not its reply. All replies are made up for the tests."""

import pytest
from pitchline.sources.events import parse_event_feed
from pitchline.sources.odds import parse_odds_feed
from pitchline.sources.rejects import reject_counts
from pitchline.sources.schedule import game_details, parse_schedule_feed
from pitchline.sources.venues import parse_venue_feed
from pitchline.sources.weather import parse_weather_feed
from helpers import T0, event, game, landed, odds_body


def test_odds_price_as_text(spark):
    body = odds_body("2024-06-01T12:00:00Z", [("a", [("totals", [("Over", "1.9", 8.5), ("Under", 1.95, 8.5)])]),
                                              ("b", [("totals", [("Over", 2.0, 9.0), ("Under", 1.8, 9.0)])])])
    raw = landed(spark, "odds_feed", [{"payload_seq": 1, "event_id": "e", "requested_at": T0, "odds_format": "decimal", "body": body}])
    rows = {(r.Sportbook, r.name): r.price for r in parse_odds_feed(raw).collect()}
    assert rows == {("a", "Over"): None, ("a", "Under"): 1.95, ("b", "Over"): 2.0, ("b", "Under"): 1.8}
    assert reject_counts({"odds_feed": raw}).count() == 0


def test_totals_with_an_unnamed_outcome_are_incomplete(spark):
    body = odds_body("2024-06-01T12:00:00Z", [("a", [("totals", [("Over", 1.9, 8.5), (None, 1.9, 8.5)])])])
    raw = landed(spark, "odds_feed", [{"payload_seq": 1, "event_id": "e", "requested_at": T0, "odds_format": "decimal", "body": body}])
    assert [tuple(r) for r in reject_counts({"odds_feed": raw}).collect()] == [("odds_feed", "incomplete_totals", 1)]


def test_schedule_score_as_text_and_parts_of_unknown_fields(spark):
    games = [game(1, "2024-06-01T17:00:00Z", "A", "B", "5", 3, linescore={"scheduledInnings": 9}, weather={}, decisions={"x": 1}),
             game(2, "2024-06-01T18:00:00Z", "C", "D", 4, 2)]
    raw = landed(spark, "schedule_feed", [{"payload_seq": 1, "sport_id": 1, "season": 2024, "request_date": T0.date(),
                                           "body": {"dates": [{"date": "2024-06-01", "games": games}]}}])
    rows = {r.GameID: r for r in parse_schedule_feed(raw).collect()}
    assert set(rows) == {1, 2} and rows[1].home_score is None and (rows[2].home_score, rows[2].away_score) == (4, 2)
    details = {r.GameID: r for r in game_details(raw).collect()}
    assert details[1].HomeScore == 0 and details[1].InningState == "" and details[1].WinningPitcher == ""
    assert details[1].Temperature is None and details[2].HomeScore is None
    assert reject_counts({"schedule_feed": raw}).count() == 0


def test_weather_readings_of_other_types(spark):
    hourly = {"time": ["2024-06-01T12:00", "2024-06-01T13:00"], "temperature_2m": ["n/a", 71.5], "weathercode": [3.0, 61]}
    raw = landed(spark, "weather_feed", [{"payload_seq": 1, "latitude": 1.0, "longitude": 2.0, "units": "metric",
                                          "timezone": "auto", "body": {"utc_offset_seconds": 0, "hourly": hourly}}])
    rows = sorted((r.hour.hour, r.temperature_2m, r.weathercode) for r in parse_weather_feed(raw).collect())
    assert [r[1:] for r in rows] == [(None, 3), (71.5, 61)]


def test_venue_latitude_as_text(spark):
    venues = [{"id": 1, "name": "One", "location": {"city": "X", "defaultCoordinates": {"latitude": "north", "longitude": 2.5}}},
              {"id": 2, "name": "Two"}]
    raw = landed(spark, "venue_feed", [{"payload_seq": 1, "body": {"venues": venues}}])
    rows = {r.StadiumID: r for r in parse_venue_feed(raw).collect()}
    assert set(rows) == {1, 2} and rows[1].Latitude is None and rows[1].City == "X"


def test_event_name_as_number(spark):
    body = {"data": [event("a", "2024-06-01T17:00:00Z", 5, "B"), event("b", "2024-06-01T17:00:00Z", "C", "D")]}
    raw = landed(spark, "event_feed", [{"payload_seq": 1, "sport_key": "k", "snapshot_date": T0.date(), "body": body}])
    assert {r.id for r in parse_event_feed(raw).collect()} == {"a", "b"}
