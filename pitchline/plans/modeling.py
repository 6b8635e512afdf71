"""Feature tables, splits, the Over/Under forest and the total-runs network.

Each public function takes ``(spark, root)``. Models are saved below the session's checkpoint folder
(``spark.checkpoint.dir``), under a key derived from ``root``, so scoring jobs load what training wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.betting import STAKE
from pitchline.operators import audit, features as FT, metrics, models
from pitchline.plans import enrichment as E
from pitchline.plans.landed import Landed
from pitchline.plans.saved_models import (Preparation, load_forests, load_network, model_path, save_forests,
                                          save_network)
from pitchline.session import cut_lineage
from pitchline.sources.tables import current_version


def final_rows(spark: SparkSession, root: str) -> DataFrame:
    return FT.combine_cohorts(E.final_table(Landed(spark, root)))


# ---------------------------------------------------------------------------------------- fitted statistics

def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median per weather feature over both cohorts; 0 for a feature null everywhere."""
    return FT.medians(cut_lineage(final_rows(spark, root).select(*FT.WEATHER_FEATURES)), FT.WEATHER_FEATURES)


def approx_feature_medians(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error about 1/accuracy) for data too large for exact ones."""
    return (FT.stacked(final_rows(spark, root), FT.WEATHER_FEATURES).groupBy("feature")
            .agg(F.coalesce(F.percentile_approx("value", 0.5, accuracy), F.lit(0.0)).alias("median")))


def feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std per weather feature after filling nulls with the feature's median."""
    rows = cut_lineage(final_rows(spark, root).select(*FT.WEATHER_FEATURES))
    stacked, medians = FT.stacked(rows, FT.WEATHER_FEATURES), FT.medians(rows, FT.WEATHER_FEATURES)
    filled = stacked.join(F.broadcast(medians), "feature").withColumn("v", F.coalesce("value", "median"))
    return filled.groupBy("feature").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std_pop"))


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level lists of the categorical features (code-point order, 'nan' last when nulls occur)."""
    return FT.category_levels(final_rows(spark, root), FT.CATEGORY_FEATURES)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the final rows with exactly ceil(0.2 n) test rows."""
    return FT.train_test_split(cut_lineage(final_rows(spark, root).select("id"))).select("id", "split")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded per-cohort 90/10 split of settled rows keeping the Over and Under shares."""
    rows = cut_lineage(FT.model_mode(E.final_table(Landed(spark, root))).select("id", "cohort", "label"))
    return FT.stratified_split(rows, ["cohort"], "label", test_share=0.1).select("id", "cohort", "label", "split")


# ---------------------------------------------------------------------------------------- datasets

def regression_split(final: DataFrame) -> DataFrame:
    """Regression rows with engineered columns and ``split``, not yet filled, scaled or encoded."""
    return cut_lineage(FT.train_test_split(cut_lineage(FT.regression_features(final)), test_share=0.2))


def fit_regression(split: DataFrame, keep_leaky: bool = False) -> Preparation:
    """Medians and scales from the train rows, levels from both splits."""
    numeric = FT.REGRESSION_NUMERIC + (["Differential"] if keep_leaky else [])
    train = split.filter(F.col("split") == "train")
    medians = FT.fit_medians(train, numeric)
    levels = FT.fit_levels(split, FT.REGRESSION_CATEGORIES)
    return Preparation(numeric + [f"{c}_{level}" for c, found in levels.items() for level in found], medians, levels,
                       FT.fit_scaler(train, medians))


def prepare_regression(split: DataFrame, fitted: Preparation) -> DataFrame:
    """Regression rows as the model reads them, with the unscaled target and, on test rows, the odds columns."""
    prepared = FT.scale(FT.impute(split, fitted.medians), fitted.scales)
    odds = [F.when(F.col("split") == "test", F.col(c)).alias(c) for c in FT.ODDS_COLUMNS]
    return FT.one_hot(prepared.select("id", "split", *fitted.medians, *fitted.levels, "TotalRuns", *odds), fitted.levels)


def regression_tables(final: DataFrame, keep_leaky: bool = False) -> tuple[DataFrame, list[str]]:
    """Regression rows with ``split``: scaled numeric features (medians and scales fitted on train),
    indicators over both splits, unscaled target ``TotalRuns``, and the odds columns on test rows only.

    ``Differential`` contains the target, so it is left out unless ``keep_leaky``.
    """
    split = regression_split(final)
    fitted = fit_regression(split, keep_leaky)
    return prepare_regression(split, fitted), fitted.features


def regression_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Regression train and test rows in one table, with a ``split`` column."""
    return regression_tables(final_rows(spark, root))[0]


def normalized_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All rows with features, odds and target median-filled and scaled; bookmaker as indicators."""
    final = final_rows(spark, root)
    numeric = FT.REGRESSION_NUMERIC + ["Differential", "TotalRunsLine", "TotalOverOdds", "TotalUnderOdds",
                                       "OverPayout", "UnderPayout", "TotalRuns"]
    rows = cut_lineage(FT.regression_features(final))
    medians = FT.fit_medians(rows, numeric)
    stats = FT.fit_scaler(rows, medians)
    cats = FT.REGRESSION_CATEGORIES + ["Sportbook"]
    levels = FT.fit_levels(rows, cats)
    prepared = FT.scale(FT.impute(rows, medians), stats)
    return FT.one_hot(prepared.select("id", *numeric, *cats), levels)


COHORTS = ("Main", "IndoorExtras")
WALK_FORWARD_SCHEMA = ("cohort string, season int, n_train bigint, n_games bigint, accuracy double, baseline_accuracy double, "
                       "n_bets bigint, returned double, yield double")


def classifier_tables(final: DataFrame, cohort: str, levels=None, medians=None):
    """One cohort's classifier rows: ``id, label`` and features (wind components, drop-first indicators,
    median fill). Levels and medians are fitted here unless given (scoring reuses the saved ones)."""
    rows = FT.classifier_columns(final.filter(F.col("cohort") == cohort))
    if levels is None:
        levels = FT.fit_levels(rows, FT.CLASSIFIER_CATEGORIES, null_level=False)
    base = rows.select("id", *([c for c in ["label"] if c in rows.columns]), *FT.CLASSIFIER_NUMERIC,
                       *FT.CLASSIFIER_CATEGORIES)
    encoded = FT.one_hot(base, levels, drop_first=True)
    encoded = encoded.drop(*[c for c in FT.CLASSIFIER_EXTRA_DROP if c in encoded.columns])
    feats = [c for c in encoded.columns if c not in ("id", "label")]
    if medians is None:
        medians = FT.fit_medians(encoded, feats)
    return FT.impute(encoded, medians), feats, levels, medians


def classifier_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Both cohorts' classifier rows; indicators absent from a cohort are 0."""
    final = cut_lineage(FT.model_mode(E.final_table(Landed(spark, root))))
    parts = []
    for cohort in ("Main", "IndoorExtras"):
        table, _, _, _ = classifier_tables(final, cohort)
        parts.append(table.withColumn("cohort", F.lit(cohort)))
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return out.select(*[F.col(f"`{c}`") if c in ("id", "label", "cohort") else F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias(c)
                        for c in out.columns])


# ---------------------------------------------------------------------------------------- forest

def fit_forests(spark: SparkSession, root: str, landed: Landed | None = None) -> DataFrame:
    """Train, evaluate and save one forest per cohort; returns the metrics table."""
    final = cut_lineage(FT.model_mode(E.final_table(landed or Landed(spark, root))))
    split = cut_lineage(FT.stratified_split(final.select("id", "cohort", "label"), ["cohort"], "label", test_share=0.1)
                        .select("id", "split"))
    results, forests = [], {}
    for cohort in COHORTS:
        table, feats, levels, medians = classifier_tables(final, cohort)
        rows = cut_lineage(models.spread(table.join(split, "id")))
        train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
        n_train, n_test = train.count(), test.count()
        if n_train == 0:
            continue
        model = models.train_forest(train, feats)
        forests[cohort] = (model, Preparation(feats, medians, levels))
        counts = train.groupBy("label").count().collect()
        n1 = sum(r["count"] for r in counts if r["label"] == 1)
        majority = 1 if n1 > n_train - n1 else 0
        scored_train = models.forest_probability(model, train, feats).withColumn("actual", F.col("label"))
        scored_test = models.forest_probability(model, test, feats).withColumn("actual", F.col("label"))
        acc = lambda d: d.agg(F.avg(((F.col("p") > 0.5).cast("int") == F.col("actual")).cast("double"))).first()[0]
        test_stats = scored_test.agg(
            F.avg(F.pow(F.col("p") - F.col("actual"), 2)).alias("brier"),
            F.avg((F.col("actual") == majority).cast("double")).alias("baseline")).first()
        results.append((cohort, n_train, n_test, acc(scored_train), acc(scored_test) if n_test else None,
                        test_stats["baseline"], test_stats["brier"],
                        metrics.roc_auc(scored_test) if n_test else None))
    save_forests(spark, model_path(spark, root, "forest"), forests, split)
    return spark.createDataFrame(results, "cohort string, n_train bigint, n_test bigint, train_accuracy double, "
                                          "test_accuracy double, baseline_accuracy double, brier double, auc double")


def train_over_under_forest(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: split sizes, train and test accuracy, majority baseline, Brier score and ROC area."""
    return fit_forests(spark, root)


def saved_forests(spark: SparkSession, root: str, landed: Landed | None = None):
    """The saved forests and their split, after training them if none was ever saved.

    Training then stores the quotes and weather it parsed, for the caller's next steps on the same ``landed`` tables.
    """
    path = model_path(spark, root, "forest")
    if current_version(spark, path) is None:
        if landed:
            landed.store = True
        fit_forests(spark, root, landed)
    return load_forests(spark, path)


def forest_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Every classifier feature of each cohort's saved forest with its importance and rank."""
    rows = []
    for cohort, (model, fitted) in saved_forests(spark, root)[0].items():
        ranked = sorted(models.importance_table(model, fitted.features), key=lambda t: (-t[1], t[0]))
        rows += [(cohort, f, imp, k + 1) for k, (f, imp) in enumerate(ranked)]
    return spark.createDataFrame(rows, "cohort string, feature string, importance double, rank int")


def pick(p: Column) -> Column:
    """The side to bet on at a probability of Over; null without one."""
    return F.when(p > 0.5, "Over").when(p.isNotNull(), "Under")


def over_probability(rows: DataFrame, forests: dict) -> DataFrame:
    """``id, p``: the probability of Over for rows of the final table, by the forest of their cohort.

    Levels and medians are those saved with the forest. Rows of a cohort without a forest are left out.
    """
    found = rows.sparkSession.createDataFrame([], "id string, p double")
    for cohort, (model, fitted) in forests.items():
        table = classifier_tables(rows, cohort, levels=fitted.levels, medians=fitted.medians)[0]
        aligned = table.select("id", *[x.alias(f) for x, f in zip(fitted.inputs(table), fitted.features)])
        found = found.unionByName(models.forest_probability(model, aligned, fitted.features).select("id", "p"))
    return found


def predict_upcoming_games(spark: SparkSession, root: str) -> DataFrame:
    """Unsettled final rows scored by their cohort's saved forest: Pick and P_Over."""
    landed = Landed(spark, root)
    forests, _ = saved_forests(spark, root, landed)
    final = cut_lineage(E.final_table(landed).filter(F.col("Outcome").isNull()))
    lacking = [r["cohort"] for r in final.select("cohort").distinct().collect() if r["cohort"] not in forests]
    if lacking:
        raise ValueError(f"no forest is saved for the {', '.join(lacking)} games to score")
    return (final.select("id", "cohort").join(over_probability(final, forests), "id")
            .select("id", "cohort", pick(F.col("p")).alias("Pick"), F.col("p").alias("P_Over")))


def score_scheduled_games(spark: SparkSession, root: str) -> DataFrame:
    """Games still to be played with their park, the latest line, the weather and the forest's pick.

    Without a line or weather a game is scored on what is known. Where a cohort has no forest there is no pick.
    """
    landed = Landed(spark, root)
    forests, _ = saved_forests(spark, root, landed)
    games = cut_lineage(E.scheduled_events(landed))
    scored = games.join(over_probability(games, forests), "id", "left")
    return scored.select(
        "id", "commence_time", "home_team", "away_team", "GameID", "StadiumID", "cohort", "TotalRunsLine",
        "TotalOverOdds", "TotalUnderOdds", "Temp_F", "WindCategory", pick(F.col("p")).alias("Pick"), F.col("p").alias("P_Over"))


def betting_returns(spark: SparkSession, root: str) -> DataFrame:
    """What flat stakes on every Over, on every Under or on the forest's picks would have returned per cohort and season.

    The forest bets only on games that it was not trained on, by the split saved with it.
    """
    landed = Landed(spark, root)
    forests, split = saved_forests(spark, root, landed)
    final = cut_lineage(E.final_table(landed).filter(F.col("Outcome").isNotNull()))
    unseen = final.join(split.filter("split = 'test'").select("id"), "id", "left_semi")
    picked = final.join(over_probability(unseen, forests), "id", "left").withColumn("pick", pick(F.col("p")))
    return returns_by_season(picked)


def returns_by_season(picked: DataFrame) -> DataFrame:
    """Bets, returns and yield per strategy for settled final rows with ``pick`` ('Over', 'Under' or null).

    A bet needs a price for its side and stakes 100, as the payouts do. The yield is null without bets.
    """
    bets = {
        "over": F.when(F.col("TotalOverOdds").isNotNull(), F.col("OverPayout")),
        "under": F.when(F.col("TotalUnderOdds").isNotNull(), F.col("UnderPayout")),
    }
    bets["forest"] = F.when(F.col("pick") == "Over", bets["over"]).when(F.col("pick") == "Under", bets["under"])
    sums = picked.groupBy("cohort", F.year("commence_time").alias("season")).agg(*[
        x for name, bet in bets.items() for x in (F.count(bet).alias(f"n_{name}"),
                                                  F.coalesce(F.sum(bet), F.lit(0.0)).alias(f"returned_{name}"))])
    return sums.select("cohort", "season", *[
        x for name in bets for x in (F.col(f"n_{name}"), F.col(f"returned_{name}"),
                                     (F.try_divide(F.col(f"returned_{name}"), STAKE * F.col(f"n_{name}")) - 1).alias(f"yield_{name}"))])


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How a forest trained on past seasons alone would have picked and bet in each following season, per cohort."""
    return walk_forward(cut_lineage(E.final_table(Landed(spark, root)).filter(F.col("Outcome").isNotNull())))


def walk_forward(final: DataFrame, num_trees: int = 100) -> DataFrame:
    """Accuracy and flat-stake returns per cohort and season of settled final rows.

    Every season gets a forest of its own, with levels and medians fitted on the cohort's earlier seasons alone. The
    baseline always picks the side that won more often in them. A season is left out until earlier ones hold both sides.
    """
    final = final.withColumn("season", F.year("commence_time"))
    seasons = {}  # a handful of counts: (season, Overs, Unders) per cohort, in order
    for r in (final.groupBy("cohort", "season").agg(F.count_if(F.col("Outcome") == "Over").alias("overs"),
                                                    F.count_if(F.col("Outcome") == "Under").alias("unders"))
              .orderBy("season").collect()):
        seasons.setdefault(r["cohort"], []).append((r["season"], r["overs"], r["unders"]))
    found = []
    for cohort, counts in sorted(seasons.items()):
        overs = unders = 0
        for season, more_overs, more_unders in counts:
            if overs and unders:
                own = final.filter(F.col("cohort") == cohort)
                past = FT.model_mode(own.filter(F.col("season") < season))
                table, feats, levels, medians = classifier_tables(past, cohort)
                forest = models.train_forest(models.spread(table), feats, num_trees=num_trees)
                games = own.filter(F.col("season") == season)
                scored = over_probability(games, {cohort: (forest, Preparation(feats, medians, levels))})
                found.append(pick_results(games.join(scored, "id"), "Over" if overs > unders else "Under")
                             .select(F.lit(cohort).alias("cohort"), F.lit(season).alias("season"),
                                     F.lit(overs + unders).cast("long").alias("n_train"), "*"))
            overs, unders = overs + more_overs, unders + more_unders
    if not found:
        return final.sparkSession.createDataFrame([], WALK_FORWARD_SCHEMA)
    return reduce(DataFrame.unionByName, found)


def pick_results(scored: DataFrame, majority: str) -> DataFrame:
    """One row on the picks for settled final rows with ``p``, against always picking ``majority``.

    Pushes count for no accuracy, and return their stake.
    """
    decided, side = F.col("Outcome").isin("Over", "Under"), pick(F.col("p"))
    bet = F.when((side == "Over") & F.col("TotalOverOdds").isNotNull(), F.col("OverPayout")).when(
        (side == "Under") & F.col("TotalUnderOdds").isNotNull(), F.col("UnderPayout"))
    sums = scored.agg(
        F.count(F.lit(1)).alias("n_games"), F.avg(F.when(decided, (side == F.col("Outcome")).cast("double"))).alias("accuracy"),
        F.avg(F.when(decided, (F.col("Outcome") == majority).cast("double"))).alias("baseline_accuracy"),
        F.count(bet).alias("n_bets"), F.coalesce(F.sum(bet), F.lit(0.0)).alias("returned"))
    return sums.withColumn("yield", F.try_divide(F.col("returned"), STAKE * F.col("n_bets")) - 1)


# ---------------------------------------------------------------------------------------- network

def _network_inputs(table: DataFrame, fitted: Preparation) -> DataFrame:
    return table.select("id", "split", F.array(*fitted.inputs(table)).alias("x"), F.col("TotalRuns").cast("double").alias("y"),
                        "TotalRunsLine")


def fit_network(spark: SparkSession, root: str) -> list[dict]:
    """Train the network on the regression rows and save it with the preparation of its inputs; returns its history."""
    split = regression_split(final_rows(spark, root))
    fitted = fit_regression(split)
    data = cut_lineage(_network_inputs(prepare_regression(split, fitted), fitted))
    train = data.filter((F.col("split") == "train") & F.col("y").isNotNull())
    held = FT.take_first_by_hash(train, "id", lambda totals: {g: FT.test_rows(0.2, n) for g, n in totals.items()},
                                 seed=7, flag="val")
    val, fit = held.filter(F.col("val")), held.filter(~F.col("val"))
    best, history = models.train_network(fit, val, len(fitted.features))
    save_network(spark, model_path(spark, root, "regressor"), best, fitted)
    return history


def train_runs_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Epoch history of the data-parallel network: losses and the best (restored) epoch."""
    history = fit_network(spark, root)
    return spark.createDataFrame([(h["epoch"], h["train_loss"], h["val_loss"], h["is_best"]) for h in history],
                                 "epoch int, train_loss double, val_loss double, is_best boolean")


def predict_runs(split: DataFrame, weights, fitted: Preparation) -> DataFrame:
    """Regression rows with ``prediction``. Rows may hold parks or other levels that the network never saw."""
    return models.score_network(_network_inputs(prepare_regression(split, fitted), fitted), weights)


def evaluate_runs_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Test-row error, picks against the line, probability quality and ROC area of the saved network."""
    path = model_path(spark, root, "regressor")
    if current_version(spark, path) is None:
        fit_network(spark, root)
    split = regression_split(final_rows(spark, root))
    return evaluate_predictions(predict_runs(split.filter(F.col("split") == "test"), *load_network(spark, path)))


def evaluate_predictions(test: DataFrame) -> DataFrame:
    """Metrics of predicted runs against actual runs and the line; one row."""
    err = test.agg(F.avg(F.pow(F.col("prediction") - F.col("y"), 2)).alias("mse"),
                   F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("mae"),
                   F.count_if(F.col("TotalRunsLine").isNull()).alias("n_no_line"))
    lined = test.filter(F.col("TotalRunsLine").isNotNull()).select(
        (F.col("y") > F.col("TotalRunsLine")).cast("int").alias("actual"),
        (F.col("prediction") > F.col("TotalRunsLine")).cast("int").alias("predicted"),
        (1.0 / (1.0 + F.exp(F.col("TotalRunsLine") - F.col("prediction")))).alias("p"))
    auc = metrics.roc_auc(lined)
    cls = metrics.classification_metrics(lined)
    prob = metrics.probability_metrics(lined)
    n = lined.agg(F.count(F.lit(1)).alias("n"))
    return (n.crossJoin(err).crossJoin(cls).crossJoin(prob)
            .select("n", "n_no_line", "mse", "mae", "accuracy", "precision", "recall", "f1", "brier", "mean_p",
                    F.lit(auc).cast("double").alias("auc")))


# ---------------------------------------------------------------------------------------- duplicate audit

def duplicate_feature_audit(spark: SparkSession, root: str) -> DataFrame:
    """Members of groups of regression rows equal on every feature, across train and test."""
    table, feats = regression_tables(final_rows(spark, root))
    return audit.duplicate_members(table, feats)


def duplicate_pair_details(spark: SparkSession, root: str) -> DataFrame:
    """The shared feature values of each duplicate group, one line per feature column."""
    table, feats = regression_tables(final_rows(spark, root))
    return audit.duplicate_details(audit.duplicate_groups(table, feats), feats)
