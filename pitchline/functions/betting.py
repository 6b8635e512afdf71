"""Odds conversion, bet settlement and payouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAKE = 100.0


def american_to_decimal(price: Column) -> Column:
    """American price to decimal odds, rounded half-to-even to 2 places.

    ``a/100 + 1`` for a positive price, ``100/|a| + 1`` for a negative one; 0 or null gives null.
    150 gives 2.5, -110 gives 1.91, -160 gives 1.62.
    """
    a = price.cast("double")
    return (F.when(a > 0, F.bround(a / 100.0 + 1.0, 2))
            .when(a < 0, F.bround(100.0 / F.abs(a) + 1.0, 2)))


def settle(total_runs: Column, line: Column) -> Column:
    """'Over', 'Under' or 'Push' of the runs against the line; null if either is null."""
    return (F.when(line.isNull() | total_runs.isNull(), F.lit(None).cast("string"))
            .when(total_runs == line, "Push")
            .when(total_runs > line, "Over")
            .otherwise("Under"))


def payouts(outcome: Column, over_odds: Column, under_odds: Column, stake: float = STAKE) -> tuple[Column, Column]:
    """Gross return of a stake on each side: the winner gets stake x price (a null price counts as 0),
    the loser 0, a push returns both stakes, no outcome gives nulls."""
    s = F.lit(float(stake))
    over = (F.when(outcome == "Over", s * F.coalesce(over_odds, F.lit(0.0)))
            .when(outcome == "Under", F.lit(0.0))
            .when(outcome == "Push", s))
    under = (F.when(outcome == "Under", s * F.coalesce(under_odds, F.lit(0.0)))
             .when(outcome == "Over", F.lit(0.0))
             .when(outcome == "Push", s))
    return over.cast("double"), under.cast("double")
