"""League schedule replies: ``dates[].games[]`` flattened to games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.text import normalize_name, utc_instant
from pitchline.schemas import GAME_PARTS
from pitchline.sources.feeds import distinct_replies, usable_replies


def schedule_games(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """``payload_seq, date_pos, game_pos, g`` with ``g`` the parsed game object."""
    replies = usable_replies(raw, "schedule_feed")
    if dedupe:
        replies = distinct_replies(replies)
    return (
        replies.select("payload_seq", F.posexplode("j.dates").alias("date_pos", "d"))
        .select("payload_seq", F.col("date_pos").cast("int").alias("date_pos"),
                F.posexplode("d.games").alias("game_pos", "g"))
        .withColumn("game_pos", F.col("game_pos").cast("int"))
    )


def parse_schedule_feed(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per listed game with UTC start, date and season, raw and normalised team names,
    nullable scores and venue id. Re-fetched dates repeat games; all rows are kept."""
    g = F.col("g")
    game_ts = utc_instant(g["gameDate"])
    return (
        schedule_games(raw, dedupe)
        .select(
            "payload_seq", "date_pos", "game_pos",
            g["gamePk"].alias("GameID"),
            game_ts.alias("game_ts"),
            F.to_date(game_ts).alias("game_date"),
            F.year(F.to_date(game_ts)).alias("season"),
            g["gameType"].alias("game_type"),
            g["status"]["statusCode"].alias("status_code"),
            g["teams"]["home"]["team"]["name"].alias("home_team"),
            g["teams"]["away"]["team"]["name"].alias("away_team"),
            normalize_name(g["teams"]["home"]["team"]["name"]).alias("home_norm"),
            normalize_name(g["teams"]["away"]["team"]["name"]).alias("away_norm"),
            g["teams"]["home"]["score"].alias("home_score"),
            g["teams"]["away"]["score"].alias("away_score"),
            g["venue"]["id"].alias("StadiumID"),
        )
    )


def first_listing_per_game(parsed_schedule: DataFrame) -> DataFrame:
    """One row per non-null GameID: the listing with the smallest ``(payload_seq, date_pos, game_pos)``."""
    cols = [c for c in parsed_schedule.columns if c != "GameID"]
    return (
        parsed_schedule.filter(F.col("GameID").isNotNull())
        .groupBy("GameID")
        .agg(F.min_by(F.struct(*cols), F.struct("payload_seq", "date_pos", "game_pos")).alias("r"))
        .select("GameID", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def select_games(parsed_schedule: DataFrame, seasons=None, venue_ids=None, game_types=("R",),
                 scored_only: bool = True) -> DataFrame:
    """Games by season, venue and type, one row per GameID (its first listing).

    A parameter left as ``None`` keeps every value, null included; a given list never matches null.
    """
    games = first_listing_per_game(parsed_schedule)
    cond = F.lit(True)
    for col, values in (("season", seasons), ("StadiumID", venue_ids), ("game_type", game_types)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    if scored_only:
        cond = cond & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return games.filter(cond).select(
        "GameID", "game_ts", "game_date", "season", "game_type", "StadiumID",
        "home_team", "away_team", "home_score", "away_score")


def _part(game: Column, name: str) -> tuple[Column, Column]:
    """A part of a game, and whether it is an object that holds anything."""
    return F.from_json(game[name], GAME_PARTS[name]), F.coalesce(F.size(F.json_object_keys(game[name])) > 0, F.lit(False))


def game_details(raw: DataFrame) -> DataFrame:
    """The 37 venue-report fields of each game, plus its venue id, one row per distinct gamePk (null included).

    A game is taken from its first listing (smallest payload, date and game position). Defaults follow the
    report: absent text is '', absent ``gameNumber`` 1, ``doubleHeader`` 'N', ``scheduledInnings`` 9. The
    linescore, weather and decisions groups get defaults only when their object is present and non-empty;
    otherwise the whole group is null.
    """
    g = (schedule_games(raw, dedupe=False).groupBy(F.col("g.gamePk").alias("GameID"))
         .agg(F.min_by("g", F.struct("payload_seq", "date_pos", "game_pos")).alias("g")))
    game = F.col("g")

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    ls, ls_on = _part(game, "linescore")

    def ls_count(side: str, field: str) -> Column:
        return F.when(ls_on, F.coalesce(ls["teams"][side][field], F.lit(0)))

    wx, wx_on = _part(game, "weather")
    dec, dec_on = _part(game, "decisions")

    def pitcher(role: str, label: str) -> list[Column]:
        return [F.when(dec_on, text(dec[role]["fullName"])).alias(label),
                F.when(dec_on, dec[role]["id"]).alias(f"{label}ID")]

    return g.select(
        "GameID",
        text(game["gameDate"]).alias("GameDate"),
        text(game["dayNight"]).alias("DayNight"),
        text(game["gameType"]).alias("GameType"),
        text(game["season"]).alias("Season"),
        text(game["seriesDescription"]).alias("SeriesDescription"),
        game["seriesGameNumber"].alias("SeriesGameNumber"),
        F.coalesce(game["gameNumber"], F.lit(1)).alias("GameNumber"),
        F.coalesce(game["doubleHeader"], F.lit("N")).alias("DoubleHeader"),
        F.coalesce(game["scheduledInnings"], F.lit(9)).alias("ScheduledInnings"),
        text(game["teams"]["away"]["team"]["name"]).alias("AwayTeam"),
        text(game["teams"]["away"]["team"]["abbreviation"]).alias("AwayTeamAbbr"),
        text(game["teams"]["home"]["team"]["name"]).alias("HomeTeam"),
        text(game["teams"]["home"]["team"]["abbreviation"]).alias("HomeTeamAbbr"),
        text(game["status"]["detailedState"]).alias("GameStatus"),
        text(game["status"]["statusCode"]).alias("StatusCode"),
        F.when(ls_on, ls["currentInning"]).alias("CurrentInning"),
        F.when(ls_on, text(ls["inningState"])).alias("InningState"),
        ls_count("away", "runs").alias("AwayScore"),
        ls_count("home", "runs").alias("HomeScore"),
        ls_count("away", "hits").alias("AwayHits"),
        ls_count("home", "hits").alias("HomeHits"),
        ls_count("away", "errors").alias("AwayErrors"),
        ls_count("home", "errors").alias("HomeErrors"),
        ls_count("away", "leftOnBase").alias("AwayLeftOnBase"),
        ls_count("home", "leftOnBase").alias("HomeLeftOnBase"),
        F.when(wx_on, text(wx["temp"])).alias("Temperature"),
        F.when(wx_on, text(wx["condition"])).alias("Condition"),
        F.when(wx_on, text(wx["wind"])).alias("Wind"),
        F.when(wx_on, text(wx["windSpeed"])).alias("WindSpeed"),
        F.when(wx_on, text(wx["windDirection"])).alias("WindDirection"),
        *pitcher("winner", "WinningPitcher"), *pitcher("loser", "LosingPitcher"),
        *pitcher("save", "SavePitcher"),
        game["venue"]["id"].alias("VenueID"),
    )
