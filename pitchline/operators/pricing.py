"""Settlement of the total-runs line and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.betting import payouts, settle

QUOTE_COLUMNS = ["TotalRunsLine", "TotalOverOdds", "TotalUnderOdds", "Sportbook"]
PRICE_COLUMNS = QUOTE_COLUMNS + ["Outcome", "OverPayout", "UnderPayout"]


def settle_quotes(quoted: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that already carry the four quote columns, settled and paid out on a 100 stake."""
    outcome = settle(F.col("TotalRuns"), F.col("TotalRunsLine"))
    over, under = payouts(outcome, F.col("TotalOverOdds"), F.col("TotalUnderOdds"))
    return quoted.select(*columns, *QUOTE_COLUMNS, outcome.alias("Outcome"),
                         over.alias("OverPayout"), under.alias("UnderPayout"))
