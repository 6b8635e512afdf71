"""Builders of small landed tables for tests. All bodies, names and ids here are made up for the tests."""

import datetime as dt
import json

from pitchline.schemas import RAW

T0 = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def landed(spark, feed, rows):
    """rows: dicts with the feed's columns; ``body`` may be a dict (dumped to JSON) or raw text."""
    fields = [f.name for f in RAW[feed].fields]
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("fetched_at", T0)
        r.setdefault("http_status", 200)
        if isinstance(r.get("body"), (dict, list)):
            r["body"] = json.dumps(r["body"])
        out.append(tuple(r.get(f) for f in fields))
    return spark.createDataFrame(out, RAW[feed])


def event(i, start, home, away):
    return {"id": i, "sport_key": "baseball_majors", "sport_title": "Majors", "commence_time": start,
            "home_team": home, "away_team": away}


def game(pk, date, home, away, hs=None, as_=None, venue=1, **extra):
    g = {"gamePk": pk, "gameDate": date, "gameType": "R", "venue": {"id": venue},
         "status": {"detailedState": "Final", "statusCode": "F"},
         "teams": {"home": {"team": {"name": home}}, "away": {"team": {"name": away}}}}
    if hs is not None:
        g["teams"]["home"]["score"] = hs
    if as_ is not None:
        g["teams"]["away"]["score"] = as_
    g.update(extra)
    return g


def odds_body(ts, books):
    """books: list of (key, [(market_key, [(name, price, point), ...]), ...])."""
    return {"timestamp": ts, "data": {"id": "x", "bookmakers": [
        {"key": k, "markets": [{"key": mk, "outcomes": [{"name": n, "price": p, "point": pt} for n, p, pt in outs]}
                               for mk, outs in markets]} for k, markets in books]}}
