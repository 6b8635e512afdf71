"""Declared schemas: the landed feed tables, the JSON reply bodies, and the curated park list.

Body schemas list only the fields the jobs read, so the JSON parser skips the rest. Every body schema
carries ``_corrupt_record``: a reply whose text is not a JSON object (HTML error page, text cut off
mid-reply, an array) fills it and is treated as unusable.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DATE, B = T.TimestampType(), T.DateType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def array_of(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(struct(*fields))


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, S, True)])


# ---------------------------------------------------------------------------------------------- landed tables

_LANDED = [("payload_seq", L), ("fetched_at", TS), ("http_status", I), ("body", S)]

RAW = {
    "event_feed": struct(("payload_seq", L), ("sport_key", S), ("snapshot_date", DATE), *_LANDED[1:]),
    "schedule_feed": struct(("payload_seq", L), ("sport_id", I), ("season", I), ("request_date", DATE), *_LANDED[1:]),
    "boxscore_feed": struct(("payload_seq", L), ("game_pk", L), *_LANDED[1:]),
    "odds_feed": struct(("payload_seq", L), ("event_id", S), ("requested_at", TS), ("odds_format", S), *_LANDED[1:]),
    "weather_feed": struct(
        ("payload_seq", L), ("latitude", D), ("longitude", D), ("start_date", DATE), ("end_date", DATE),
        ("units", S), ("timezone", S), *_LANDED[1:],
    ),
    "venue_feed": struct(*_LANDED),
    "ballparks": struct(
        ("StadiumID", I), ("StadiumName", S), ("City", S), ("State", S), ("Latitude", D), ("Longitude", D),
        ("FieldInfo", S), ("CompassBearing", D), ("OutdoorOnly", S), ("entry_no", I),
    ),
}

# ---------------------------------------------------------------------------------------------- reply bodies

EVENT_BODY = with_corrupt(struct(
    ("timestamp", S),
    ("data", array_of(("id", S), ("sport_key", S), ("sport_title", S), ("commence_time", S),
                      ("home_team", S), ("away_team", S))),
))

OUTCOME = struct(("name", S), ("price", D), ("point", D))
MARKET = struct(("key", S), ("outcomes", T.ArrayType(OUTCOME)))
BOOK = struct(("key", S), ("markets", T.ArrayType(MARKET)))
ODDS_BODY = with_corrupt(struct(
    ("timestamp", S),
    ("data", struct(("id", S), ("bookmakers", T.ArrayType(BOOK)))),
))

_PERSON = struct(("id", L), ("fullName", S))
_LINE = struct(("runs", I), ("hits", I), ("errors", I), ("leftOnBase", I))
_SIDE = struct(("score", I), ("team", struct(("name", S), ("abbreviation", S))))
GAME = struct(
    ("gamePk", L), ("gameDate", S), ("dayNight", S), ("gameType", S), ("season", S),
    ("seriesDescription", S), ("seriesGameNumber", I), ("gameNumber", I), ("doubleHeader", S),
    ("scheduledInnings", I),
    ("venue", struct(("id", I), ("name", S))),
    ("status", struct(("abstractGameState", S), ("detailedState", S), ("statusCode", S))),
    ("teams", struct(("home", _SIDE), ("away", _SIDE))),
    ("linescore", S), ("weather", S), ("decisions", S),
)
# Parts of a game that are read as text first, since it matters whether they hold anything at all.
GAME_PARTS = {
    "linescore": struct(("currentInning", I), ("inningState", S), ("teams", struct(("home", _LINE), ("away", _LINE)))),
    "weather": struct(("temp", S), ("condition", S), ("wind", S), ("windSpeed", S), ("windDirection", S)),
    "decisions": struct(("winner", _PERSON), ("loser", _PERSON), ("save", _PERSON)),
}
SCHEDULE_BODY = with_corrupt(struct(
    ("dates", array_of(("date", S), ("games", T.ArrayType(GAME)))),
))

BATTING_FIELDS = ["atBats", "runs", "hits", "rbi", "baseOnBalls", "strikeOuts", "stolenBases", "doubles",
                  "triples", "homeRuns"]
PITCHING_FIELDS = ["numberOfPitches", "strikes", "earnedRuns", "inningsPitched", "hits", "baseOnBalls",
                   "strikeOuts"]
_BOX = struct(("teamStats", struct(
    ("batting", struct(*[(f, I) for f in BATTING_FIELDS])),
    ("pitching", struct(*[(f, S if f == "inningsPitched" else I) for f in PITCHING_FIELDS])),
)))
BOXSCORE_BODY = with_corrupt(struct(
    ("teams", struct(("home", _BOX), ("away", _BOX))),
    ("gameInfo", struct(("attendance", S), ("gameDurationMinutes", S), ("firstPitch", S))),
))

# Hourly variables of the weather service, in output order. ``relativehumidity_2m`` is the older
# spelling used by metric replies; it fills ``relative_humidity_2m``. Readings are declared as text and cast one by
# one: a single odd entry would otherwise null its whole array.
WEATHER_VARS = ["temperature_2m", "pressure_msl", "relative_humidity_2m", "dew_point_2m",
                "apparent_temperature", "wind_speed_10m", "wind_direction_10m", "wind_gusts_10m",
                "precipitation"]
WEATHER_BODY = with_corrupt(struct(
    ("utc_offset_seconds", L),
    ("hourly", struct(
        ("time", T.ArrayType(S)),
        *[(v, T.ArrayType(S)) for v in WEATHER_VARS],
        ("relativehumidity_2m", T.ArrayType(S)),
        ("weathercode", T.ArrayType(S)),
    )),
))

VENUE_BODY = with_corrupt(struct(
    ("venues", array_of(
        ("id", I), ("name", S),
        ("location", struct(("city", S), ("state", S),
                            ("defaultCoordinates", struct(("latitude", D), ("longitude", D))))),
        ("fieldInfo", struct(("description", S))),
    )),
))

BODY = {
    "event_feed": EVENT_BODY,
    "schedule_feed": SCHEDULE_BODY,
    "boxscore_feed": BOXSCORE_BODY,
    "odds_feed": ODDS_BODY,
    "weather_feed": WEATHER_BODY,
    "venue_feed": VENUE_BODY,
}
