"""Recent form of teams: what each had scored, allowed and rested before a game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.text import normalize_name


def _sides(games: DataFrame) -> DataFrame:
    """One row per game and named side, with the runs of both teams from that side's view.

    ``counts`` marks the rows that add to a team's record: both scores are known, and a game that lists one team on
    both sides counts once.
    """
    home, away = normalize_name(F.col("home_team")), normalize_name(F.col("away_team"))
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()

    def side(name: str, team: Column, own: str, other: str, counts: Column) -> Column:
        return F.struct(F.lit(name).alias("side"), team.alias("team"), F.col(own).alias("own"), F.col(other).alias("other"),
                        counts.alias("counts"))

    return (games.where("GameID is not null and game_ts is not null")
            .select("GameID", "season", "game_ts", F.inline(F.array(
                side("home", home, "home_score", "away_score", scored),
                side("away", away, "away_score", "home_score", scored & ~home.eqNullSafe(away)))))
            .where("team is not null"))


def team_recent_form(games: DataFrame, n_latest: int = 10) -> DataFrame:
    """(GameID, side, team, n_games, runs_for, runs_against, rest_days) for both teams of every game.

    Form covers a team's ``n_latest`` latest scored games of the season that started strictly earlier; of games that
    started together the larger GameID is the later one. No result of the game itself or a later one affects a row.

    Games of a team that start together become one row first. Each such row then needs only the ``n_latest`` rows before
    it, so a long season costs no more per game than a short one.
    """
    record = F.when(F.col("counts"), F.struct("GameID", "own", "other"))
    starts = _sides(games).groupBy("team", "season", "game_ts").agg(
        F.collect_list(F.struct("GameID", "side")).alias("rows"),
        F.slice(F.sort_array(F.collect_list(record), asc=False), 1, n_latest).alias("results"))
    in_order = Window.partitionBy("team", "season").orderBy("game_ts")
    among_played = Window.partitionBy("team", "season", "played").orderBy("game_ts").rowsBetween(1 - n_latest, 0)
    latest = F.slice(F.flatten(F.reverse(F.collect_list("results").over(among_played))), 1, n_latest)
    before = F.last(F.when(F.col("played"), F.struct("game_ts", "latest")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = (starts.withColumn("played", F.size("results") > 0).withColumn("latest", latest).withColumn("before", before)
             .select("team", "game_ts", "before", F.inline("rows")))

    def mean(runs: str) -> Column:
        total = F.aggregate(F.col(f"before.latest.{runs}"), F.lit(0).cast("long"), lambda total, x: total + x)
        return F.when(F.col("before").isNotNull(), total / F.size("before.latest"))

    rest = (F.unix_micros("game_ts") - F.unix_micros("before.game_ts")) / 86_400_000_000
    return found.select("GameID", "side", "team", F.when(F.col("before").isNull(), 0).otherwise(F.size("before.latest")).alias("n_games"),
                        mean("own").alias("runs_for"), mean("other").alias("runs_against"), rest.alias("rest_days"))
