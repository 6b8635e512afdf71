"""Entity matching between betting events and league games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.text import normalize_name

MATCH_COLUMNS = ["GameID", "HomeScore", "AwayScore", "TotalRuns", "StadiumID"]


def _pair_key(date, a, b):
    return [date.alias("k_date"), F.least(a, b).alias("k_lo"), F.greatest(a, b).alias("k_hi")]


def _listed(schedule: DataFrame, carry: list[str]) -> DataFrame:
    """Schedule rows that can match: their key, the game ``g`` and its order ``o`` of landing."""
    return (
        schedule.filter(F.col("game_date").isNotNull() & F.col("home_norm").isNotNull()
                        & F.col("away_norm").isNotNull())
        .select(*_pair_key(F.col("game_date"), F.col("home_norm"), F.col("away_norm")), *carry,
                F.struct("GameID", "home_norm", "home_score", "away_score", "StadiumID", *carry).alias("g"),
                F.struct("payload_seq", "date_pos", "game_pos").alias("o"))
    )


def _keyed(events: DataFrame) -> DataFrame:
    """Events with their match key; null where the start or a name is unknown."""
    home_norm, away_norm = normalize_name(F.col("home_team")), normalize_name(F.col("away_team"))
    keyed = events.select("*", *_pair_key(F.to_date("commence_time"), home_norm, away_norm),
                          home_norm.alias("_home_norm"))
    return keyed.withColumn(
        "k_lo", F.when(F.col("_home_norm").isNotNull() & away_norm.isNotNull(), F.col("k_lo")))


def _game_columns(g: Column, home_norm: Column) -> list[Column]:
    """``MATCH_COLUMNS`` of a game, its scores swapped if it lists the event's home team as away."""
    swapped = g["home_norm"] != home_norm
    home = F.when(swapped, g["away_score"]).otherwise(g["home_score"])
    away = F.when(swapped, g["home_score"]).otherwise(g["away_score"])
    return [g["GameID"].alias("GameID"), home.alias("HomeScore"), away.alias("AwayScore"),
            (home + away).alias("TotalRuns"), g["StadiumID"].alias("StadiumID")]


def _with_route(matched: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in MATCH_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return matched.withColumn("route", F.when(complete, "Main").otherwise("Extras"))


def match_events_to_games(events: DataFrame, schedule: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Left-match each event to its game by UTC date and normalised team names in either order.

    Candidates share the event's UTC date and its two normalised names, home and away in either order. The
    first listing (smallest ``payload_seq, date_pos, game_pos``) wins, scored or not, so two events of one
    pairing and date get the same game. Scores are swapped when the game lists the event's home team as
    away. ``route`` is 'Main' when id, both scores, total and venue are all known, else 'Extras'. ``carry``
    names further schedule columns to add.

    The schedule is reduced to one row per match key before the join (partial aggregation), so the join is
    a plain equi-join on a canonical key instead of a scan with an OR per event.
    """
    games = (_listed(schedule, carry or []).groupBy("k_date", "k_lo", "k_hi").agg(F.min_by("g", "o").alias("g")))
    joined = _keyed(events).join(games, ["k_date", "k_lo", "k_hi"], "left")
    g = F.col("g")
    return _with_route(joined.select(*events.columns, *_game_columns(g, F.col("_home_norm")),
                                     *[g[c].alias(c) for c in carry or []]))


def match_events_by_start(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """``match_events_to_games``, but among its candidates the game that starts nearest to the event wins.

    This tells the games of a doubleheader apart, and a night game from one of the next day. Equally near games
    go by first listing. ``FirstGameID`` and ``FirstTotalRuns`` hold what ``match_events_to_games`` gives. Events
    are unique by id.

    Repeated listings of a start are reduced before the join, so an event meets one row per different start.
    """
    games = (_listed(schedule, ["game_ts"]).groupBy("k_date", "k_lo", "k_hi", "game_ts")
             .agg(F.min_by("g", "o").alias("g"), F.min("o").alias("o")).drop("game_ts"))
    joined = _keyed(events).join(games, ["k_date", "k_lo", "k_hi"], "left")
    apart = F.abs(F.unix_micros("g.game_ts") - F.unix_micros("commence_time"))
    own = joined.groupBy("id").agg(
        F.any_value(F.struct(*events.columns, "_home_norm")).alias("e"), F.min_by("g", "o").alias("first"),
        F.min_by("g", F.struct(apart, F.col("o"))).alias("g"))
    first = _game_columns(F.col("first"), F.col("e._home_norm"))
    return _with_route(own.select(
        *[F.col(f"e.{c}").alias(c) for c in events.columns], *_game_columns(F.col("g"), F.col("e._home_norm")),
        first[0].alias("FirstGameID"), first[3].alias("FirstTotalRuns")))


def team_name_variants(event_rows: DataFrame, schedule_rows: DataFrame) -> DataFrame:
    """Per normalised team name: distinct raw spellings across both feeds and name occurrences in each."""
    def names(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"),
                         F.explode(F.array("home_team", "away_team")).alias("raw")).filter(F.col("raw").isNotNull())

    both = names(event_rows, "event").unionByName(names(schedule_rows, "schedule"))
    return (
        both.groupBy(normalize_name(F.col("raw")).alias("norm_name"))
        .agg(F.count_distinct("raw").alias("n_spellings"),
             F.count_if(F.col("feed") == "event").alias("n_event_rows"),
             F.count_if(F.col("feed") == "schedule").alias("n_schedule_rows"))
    )
