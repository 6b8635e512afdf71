"""Evaluation metrics as aggregations over scored rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: accuracy, precision, recall and F1 for the positive class (0 where undefined), plus the
    confusion counts. One aggregation pass."""
    a, p = F.col(actual), F.col(predicted)
    counts = df.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    return counts.select(
        "tp", "fp", "fn", "tn",
        F.coalesce(F.try_divide(tp + tn, tp + tn + fp + fn), F.lit(0.0)).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0)).alias("f1"))


def probability_metrics(df: DataFrame, actual: str = "actual", prob: str = "p") -> DataFrame:
    """One row: Brier score and mean probability."""
    return df.agg(F.avg(F.pow(F.col(prob) - F.col(actual), 2)).alias("brier"), F.avg(prob).alias("mean_p"))


def roc_auc(df: DataFrame, actual: str = "actual", prob: str = "p") -> float | None:
    """Exact area under the ROC curve (no score binning); None unless both classes occur.

    MLlib sorts the scores across partitions and sums per-partition counts, so no single task sees all rows.
    """
    classes = df.agg(F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg")).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    scored = df.select(F.col(actual).cast("double").alias("label"),
                       array_to_vector(F.array(1.0 - F.col(prob), F.col(prob).cast("double"))).alias("raw"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC",
                                              numBins=0)
    return float(evaluator.evaluate(scored))
