"""Recent form of teams and weather effects per park, against plain Python on rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from pitchline.functions.text import normalize_name
from pitchline.operators.form import team_recent_form
from pitchline.plans import feeds, study
from pitchline.sources.schedule import parse_schedule_feed, select_games

GAMES = ("GameID long, game_ts timestamp, season int, home_team string, away_team string, home_score int, away_score int")


def form_by_hand(games, n_latest=10):
    """``games``: (GameID, start, season, home, away, home score, away score) with normalised names."""
    found = {}
    for pk, start, season, home, away, *_ in games:
        if pk is None or start is None:
            continue
        for side, team in (("home", home), ("away", away)):
            if team is None:
                continue
            earlier = sorted(((s, p, h, hs, as_) for p, s, y, h, a, hs, as_ in games if p is not None and s is not None and y == season
                              and team in (h, a) and None not in (hs, as_) and s < start), reverse=True)[:n_latest]
            own = [hs if h == team else as_ for _, _, h, hs, as_ in earlier]
            other = [as_ if h == team else hs for _, _, h, hs, as_ in earlier]
            n = len(earlier)
            found[pk, side] = (team, n, sum(own) / n if n else None, sum(other) / n if n else None,
                               (start - earlier[0][0]) / dt.timedelta(days=1) if n else None)
    return found


def same_form(rows, expected):
    got = {(r.GameID, r.side): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value), key


def test_recent_form_matches_plain_python(spark):
    rng = random.Random(5)
    teams = ["ants", "bees", "cats", None]
    # Few start times, so that games of a team start together; some games have no score, id, start or team.
    games = [(i if i % 29 else None, dt.datetime(2023 + i % 2, 5, rng.randint(1, 28), rng.choice([17, 20])) if i % 31 else None,
              2023 + i % 2, *rng.choices(teams, [5, 3, 3, 1], k=2), rng.choice([None, 1, 4, 7]), rng.randint(0, 9))
             for i in range(200)]
    for n_latest in (1, 10):
        same_form(team_recent_form(spark.createDataFrame(games, GAMES), n_latest).collect(), form_by_hand(games, n_latest))
    assert team_recent_form(spark.createDataFrame([], GAMES)).count() == 0


def test_recent_form_over_the_sample_schedule(spark, small):
    listed = select_games(parse_schedule_feed(spark.read.parquet(f"{small}/schedule_feed.parquet")), scored_only=False)
    games = [tuple(r) for r in listed.select("GameID", "game_ts", "season", normalize_name("home_team"), normalize_name("away_team"),
                                             "home_score", "away_score").collect()]
    same_form(feeds.team_recent_form(spark, small).collect(), form_by_hand(games))


def least_squares(rows):
    """base, slopes and their standard errors of (Differential, Temp_F, WindVector) rows."""
    y, x = np.array([r[0] for r in rows]), np.array([[1, *r[1:]] for r in rows], float)
    if len(rows) < 4 or np.linalg.matrix_rank(x) < 3:
        return [None] * 5
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    residuals = y - x @ fit
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (residuals @ residuals) / (len(rows) - 3))
    return [*fit, *errors[1:]]


def same_effects(rows, values):
    assert {r.StadiumID for r in rows} == values.keys() and len(rows) == len(values)
    for r in rows:
        known = [v for v in values[r.StadiumID] if None not in v]
        assert r.n_games == len(known)
        expected = least_squares(known)
        assert list(r)[3:] == (expected if None in expected else pytest.approx(expected, rel=1e-6, abs=1e-6)), r


def test_park_effects_over_the_sample_study(spark, small):
    values = {}
    for r in study.build_final_table(spark, small).select("StadiumID", "Differential", "Temp_F", "WindVector").collect():
        values.setdefault(r.StadiumID, []).append(tuple(r)[1:])
    same_effects(study.park_weather_effects(spark, small).collect(), values)
