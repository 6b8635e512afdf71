"""Feature preparation: seeded splits of exact size, median fill, z-scaling, category levels, indicators.

Fitting returns small driver-side statistics (one number per feature, one row per level, one count per
hash bucket); applying them is a single projection over the rows, like an MLlib model's ``transform``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.calendar import cyclic_calendar
from pitchline.functions.weather import precip_flag
from pitchline.functions.wind import bearing_xy, wind_components
from pitchline.operators.quantiles import exact_quantiles

WEATHER_FEATURES = ["Temp_F", "Pressure_msl", "RelHumidity", "DewPoint", "ApparentTemp", "WindGusts_mph",
                    "WindVector", "Precipitation"]
CATEGORY_FEATURES = ["StadiumName", "OutdoorOnly", "Sportbook", "WindCategory", "StadiumID"]
ODDS_COLUMNS = ["TotalRunsLine", "TotalOverOdds", "TotalUnderOdds", "Sportbook", "Outcome", "OverPayout",
                "UnderPayout"]
NULL_LEVEL = "nan"
_BUCKET_BITS = 10


def combine_cohorts(final: DataFrame) -> DataFrame:
    """Both cohorts in one table with ``is_indoor`` 1 for roofed parks, else 0."""
    return (final.filter(F.col("cohort").isin("Main", "IndoorExtras"))
            .withColumn("is_indoor", F.when(F.col("cohort") == "IndoorExtras", 1).otherwise(0)))


# ------------------------------------------------------------------------------------------------ splits

def _boundary(buckets: list[tuple[int, int]], need: int) -> tuple[int, int, int]:
    """Of (bucket, rows) in order: the bucket in which the first ``need`` rows end, how many it gives, and its rows."""
    done = 0
    for bucket, n in sorted(buckets):
        if done + n > need:
            return bucket, need - done, n
        done += n
    return (1 << _BUCKET_BITS) - 1, done, done  # every row is wanted


def take_first_by_hash(df: DataFrame, key: str, quotas, group_cols: Sequence[str] = (),
                       seed: int = 42, flag: str = "_take", sorted_rows: int = 10_000) -> DataFrame:
    """Flag, in each group, the first rows of a seeded hash order of ``key``.

    ``quotas`` maps a group (tuple of group values) to its count, or is a function of the group totals
    (``{group: rows}``) returning that mapping. Exact counts without a global sort: rows are counted per leading bits
    of the hash (1,024 buckets per group, a bounded table that reaches the driver; the group totals come from the same
    pass). The one bucket per group in which the quota ends is counted again by its next bits until it has at most
    ``sorted_rows`` rows, and only those are ranked. Each further count divides the bucket by about a thousand.
    """
    gcols = list(group_cols)
    ordered = df.withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key)))

    def counts(rows: DataFrame, bits: int) -> dict[tuple, list[tuple[int, int]]]:
        bucket = F.shiftrightunsigned("_hash", 64 - bits).bitwiseAND(F.lit((1 << _BUCKET_BITS) - 1)).alias("_bucket")
        found: dict[tuple, list[tuple[int, int]]] = {}
        for r in rows.groupBy(*gcols, bucket).count().collect():
            found.setdefault(tuple(r[c] for c in gcols), []).append((r["_bucket"], r["count"]))
        return found

    def with_cuts(rows: DataFrame, cuts: dict[tuple, tuple[int, int, int]]) -> DataFrame:
        """Add the cut of each row's group, and the row's own leading bits to compare with it."""
        fields = ["_bits", "_prefix", "_need"]
        if gcols:
            schema = ", ".join([f"_g{i} {dict(df.dtypes)[c]}" for i, c in enumerate(gcols)]
                               + ["_bits int", "_prefix long", "_need long"])
            plan = df.sparkSession.createDataFrame([(*g, *cut) for g, cut in cuts.items()], schema)
            same = [F.col(f"`{c}`").eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(gcols)]
            rows = rows.join(F.broadcast(plan), same).drop(*[f"_g{i}" for i in range(len(gcols))])  # one row per group
        else:
            rows = rows.withColumns(dict(zip(fields, map(F.lit, cuts.get((), (1, 0, 0))))))
        return rows.withColumn("_own", F.expr("shiftrightunsigned(_hash, 64 - _bits)"))

    first = counts(ordered, _BUCKET_BITS)
    if callable(quotas):
        quotas = quotas({g: sum(n for _, n in b) for g, b in first.items()})
    cuts, sizes, bits = {}, {}, _BUCKET_BITS
    for g, buckets in first.items():
        bucket, need, sizes[g] = _boundary(buckets, quotas.get(g, 0))
        cuts[g] = (bits, bucket, need)
    while bits + _BUCKET_BITS < 64 and (large := {g: cuts[g] for g, n in sizes.items() if n > sorted_rows and cuts[g][2] < n}):
        bits += _BUCKET_BITS
        for g, buckets in counts(with_cuts(ordered, large).filter("_own = _prefix"), bits).items():
            bucket, need, sizes[g] = _boundary(buckets, cuts[g][2])
            cuts[g] = (bits, (cuts[g][1] << _BUCKET_BITS) + bucket, need)
    placed = with_cuts(ordered, cuts)
    low = F.col("_hash").bitwiseAND(F.lit((1 << (64 - _BUCKET_BITS)) - 1))
    rank = F.row_number().over(Window.partitionBy(*gcols, "_prefix").orderBy(low, key))
    ends = placed.filter("_own = _prefix").withColumn(flag, rank <= F.col("_need"))
    rest = placed.filter("_own <> _prefix").withColumn(flag, F.col("_own") < F.col("_prefix"))
    return ends.unionByName(rest).drop("_hash", "_bits", "_prefix", "_need", "_own")


def test_rows(share: float, n: int) -> int:
    """``ceil(share * n)``, robust to binary rounding (0.2 * 15 is 3.0000000000000004)."""
    return math.ceil(round(share * n, 9))


def train_test_split(df: DataFrame, key: str = "id", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` = 'test' for exactly ``ceil(test_share * n)`` rows chosen by a seeded hash of ``key``."""
    flagged = take_first_by_hash(df, key, lambda totals: {g: test_rows(test_share, n) for g, n in totals.items()},
                                 seed=seed)
    return flagged.withColumn("split", F.when(F.col("_take"), "test").otherwise("train")).drop("_take")


def stratified_quotas(counts: dict[tuple, dict[int, int]], test_share: float) -> dict[tuple, int]:
    """Test rows per (group, label): ``T = ceil(share * n)`` per group, split by label share rounded down,
    the remainder going to the largest fractional parts (ties to the smaller label)."""
    quotas = {}
    for group, by_label in counts.items():
        n = sum(by_label.values())
        total = test_rows(test_share, n)
        exact = {lab: total * c / n for lab, c in by_label.items()}
        base = {lab: math.floor(v) for lab, v in exact.items()}
        left = total - sum(base.values())
        for lab in sorted(by_label, key=lambda lab: (-(exact[lab] - base[lab]), lab))[:left]:
            base[lab] += 1
        for lab, q in base.items():
            quotas[(*group, lab)] = q
    return quotas


def stratified_split(df: DataFrame, group_cols: Sequence[str], label: str, key: str = "id",
                     test_share: float = 0.1, seed: int = 42) -> DataFrame:
    """Per group, ``ceil(test_share * n)`` test rows shared between labels by their proportions."""
    gcols = list(group_cols)

    def quotas(totals: dict[tuple, int]) -> dict[tuple, int]:
        counts: dict[tuple, dict[int, int]] = {}
        for g, n in totals.items():
            counts.setdefault(g[:-1], {})[g[-1]] = n
        return stratified_quotas(counts, test_share)

    flagged = take_first_by_hash(df, key, quotas, [*gcols, label], seed=seed)
    return flagged.withColumn("split", F.when(F.col("_take"), "test").otherwise("train")).drop("_take")


# ------------------------------------------------------------------------------------------ fitted statistics

def stacked(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row (feature, value: double) per row and column."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols])))


def medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, median): exact median of each column over non-null values, the mean of the two middle values when
    even; 0 for a column that is null everywhere."""
    found = exact_quantiles(stacked(df, cols), "feature", "value", [0.5])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    seen = stacked(df.limit(1), cols).select("feature").distinct()  # an empty table has no features
    return (names.join(seen, "feature", "left_semi").join(found, "feature", "left")
            .select("feature", F.coalesce("quantile", F.lit(0.0)).alias("median")))


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """``medians`` as a mapping; 0 for every column of an empty table."""
    if not cols:
        return {}
    return dict.fromkeys(cols, 0.0) | {r["feature"]: r["median"] for r in medians(df, cols).collect()}


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(m)) for c, m in medians.items()})


def fit_scaler(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column after median fill."""
    cols = list(medians)
    if not cols:
        return {}
    filled = impute(df, medians)
    row = filled.agg(*[x for i, c in enumerate(cols) for x in (
        F.avg(f"`{c}`").alias(f"a{i}"), F.stddev_pop(f"`{c}`").alias(f"s{i}"))]).first()
    return {c: (float(row[f"a{i}"] or 0.0), float(row[f"s{i}"] or 0.0)) for i, c in enumerate(cols)}


def scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-score; a constant column (std 0) becomes 0."""
    return df.withColumns({
        c: (F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0) for c, (m, s) in stats.items()})


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, level, level_index``: distinct non-null values as text in code-point order, then 'nan'
    last when the feature has nulls."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols]))).distinct()
    order = Window.partitionBy("feature").orderBy(F.col("value").isNull(), F.col("value"))
    return stacked.select(
        "feature", F.coalesce(F.col("value"), F.lit(NULL_LEVEL)).alias("level"),
        (F.row_number().over(order) - 1).cast("int").alias("level_index"))


def fit_levels(df: DataFrame, cols: Sequence[str], null_level: bool = True) -> dict[str, list[str]]:
    """Level lists per categorical column (small: one row per distinct value)."""
    levels: dict[str, list[str]] = {c: [] for c in cols}
    src = category_levels(df, cols)
    if not null_level:
        src = src.filter(F.col("level") != NULL_LEVEL)
    for r in src.orderBy("feature", "level_index").collect():
        levels[r["feature"]].append(r["level"])
    return levels


def one_hot(df: DataFrame, levels: dict[str, list[str]], drop_first: bool = False, keep_source: bool = False) -> DataFrame:
    """Indicator columns ``<col>_<level>`` (0/1) from fitted levels; an unseen value gives all zeros.

    With ``drop_first`` the first level has no column. The level 'nan' matches null.
    """
    cols = []
    for c, lvls in levels.items():
        text = F.col(c).cast("string")
        for k, lvl in enumerate(lvls):
            if drop_first and k == 0:
                continue
            hit = text.isNull() if lvl == NULL_LEVEL else text.eqNullSafe(lvl)
            cols.append(hit.cast("int").alias(f"{c}_{lvl}"))
    kept = [F.col(f"`{c}`") for c in df.columns if keep_source or c not in levels]
    return df.select(*kept, *cols)


# ------------------------------------------------------------------------------------------ engineered columns

def regression_features(df: DataFrame) -> DataFrame:
    """Calendar, along/cross wind (normaliser sign), bearing components and the precipitation flag."""
    along, cross = wind_components(F.col("CompassBearing"), F.col("WindDir"), F.col("WindSpeed_mph"), sign=-1)
    bx, by = bearing_xy(F.col("CompassBearing"))
    return df.withColumns({
        **cyclic_calendar(F.col("commence_time")),
        "wind_parallel": along, "wind_cross": cross, "batt_x": bx, "batt_y": by,
        "precip_flag": F.when(precip_flag(F.col("Precipitation")) == "Wet", 1).otherwise(0),
    })


REGRESSION_NUMERIC = WEATHER_FEATURES + ["month_sin", "month_cos", "dow_sin", "dow_cos", "wind_parallel",
                                         "wind_cross", "batt_x", "batt_y"]
REGRESSION_CATEGORIES = ["StadiumID", "is_indoor", "precip_flag"]
# Columns left out of the classifier's features: the park id, the longitude, the line, and indicators of single
# bookmakers and parks.
CLASSIFIER_EXTRA_DROP = [
    "TotalRunsLine", "Longitude", "StadiumID",
    "Sportbook_draftkings", "Sportbook_fanduel", "Sportbook_betonlineag",
    "StadiumName_Globe Life Field", "StadiumName_Rogers Centre",
    "StadiumName_loanDepot park", "StadiumName_Daikin Park",
    "StadiumName_T-Mobile Park", "StadiumName_Chase Field",
    "Sportbook_unibet_us", "Sportbook_betrivers", "Sportbook_pointsbetus",
]
CLASSIFIER_CATEGORIES = ["StadiumName", "OutdoorOnly", "Sportbook", "WindCategory"]
CLASSIFIER_NUMERIC = ["Latitude", "Longitude", "TotalRunsLine", "TotalOverOdds", "Temp_F", "Pressure_msl",
                      "RelHumidity", "DewPoint", "ApparentTemp", "WindSpeed_mph", "WindGusts_mph", "WindVector",
                      "Precipitation", "wind_head", "wind_cross", "StadiumID"]


def model_mode(final: DataFrame) -> DataFrame:
    """Only settled Over/Under rows, with ``label`` 1 for Over and 0 for Under."""
    return (final.filter(F.col("Outcome").isin("Over", "Under"))
            .withColumn("label", F.when(F.col("Outcome") == "Over", 1).otherwise(0)))


def classifier_columns(df: DataFrame) -> DataFrame:
    """Add the classifier's wind components (forest sign)."""
    head, cross = wind_components(F.col("CompassBearing"), F.col("WindDir"), F.col("WindSpeed_mph"), sign=1)
    return df.withColumns({"wind_head": head, "wind_cross": cross})
