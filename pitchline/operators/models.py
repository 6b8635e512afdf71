"""Model training and scoring.

The Over/Under classifier is MLlib's random forest. The total-runs regressor is a small dense network that
MLlib lacks; it is trained data-parallel by parameter averaging: each epoch the current weights are
broadcast, every partition runs mini-batch Adam over its rows in NumPy (``mapInPandas``), and Spark sums each
weight over the partitions by row count. Only these sums (a few thousand numbers) reach the driver; validation loss
is a Spark aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The network's task code is shipped by value, so executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------------------------------------- forest

#: Fewer rows than this are not worth a task of their own.
ROWS_PER_TASK = 5000


def spread(rows: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` over as many partitions as tasks can run at once; a few thousand rows stay as they are.

    Small results of joins often end in one partition, and every pass of a forest's training would be a single task. The
    rows of a partition are sorted, so that the same rows give the same forest.
    """
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    return rows.repartition(tasks, key).sortWithinPartitions(key) if tasks > 1 else rows


def train_forest(train: DataFrame, features: Sequence[str], label: str = "label", num_trees: int = 100,
                 seed: int = 42, max_depth: int = 12) -> PipelineModel:
    """Random forest of ``num_trees`` trees with sqrt feature sampling, as a fitted pipeline."""
    assembler = VectorAssembler(inputCols=[f"f{i}" for i in range(len(features))], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees, seed=seed,
                                    featureSubsetStrategy="sqrt", maxDepth=max_depth, probabilityCol="probability")
    return Pipeline(stages=[assembler, forest]).fit(_numbered(train, features))


def _numbered(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the features as f0, f1, ...: their own names may hold dots (a park, a bookmaker), which stages cannot read."""
    return df.withColumns({f"f{i}": F.col(f"`{name}`") for i, name in enumerate(features)})


def forest_probability(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Input rows plus ``p``, the predicted probability of the positive class."""
    scored = model.transform(_numbered(df, features)).drop(*[f"f{i}" for i in range(len(features))])
    # A forest that only ever saw the negative class has a single probability.
    p = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.withColumn("p", p).drop("features", "rawPrediction",
                                                                          "probability", "prediction")


def importance_table(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    imps = model.stages[-1].featureImportances.toArray()
    return list(zip(features, [float(x) for x in imps]))


# ---------------------------------------------------------------------------------------------- network

LAYERS = (64, 32, 16)


def init_weights(n_in: int, layers: Sequence[int] = LAYERS, seed: int = 42) -> list[np.ndarray]:
    """Glorot-uniform kernels and zero biases for dense ReLU layers and one linear output."""
    rng = np.random.default_rng(seed)
    sizes = [n_in, *layers, 1]
    weights = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        weights += [rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)]
    return weights


def forward(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    n_layers = len(weights) // 2
    for k in range(n_layers):
        h = h @ weights[2 * k] + weights[2 * k + 1]
        if k < n_layers - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def _gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    n_layers = len(weights) // 2
    acts, pre = [x], []
    h = x
    for k in range(n_layers):
        z = h @ weights[2 * k] + weights[2 * k + 1]
        pre.append(z)
        h = np.maximum(z, 0.0) if k < n_layers - 1 else z
        acts.append(h)
    err = acts[-1][:, 0] - y
    loss = float(np.mean(err ** 2))
    grad = (2.0 / len(y)) * err[:, None]
    grads: list[np.ndarray] = [np.zeros(0)] * len(weights)
    for k in reversed(range(n_layers)):
        grads[2 * k] = acts[k].T @ grad
        grads[2 * k + 1] = grad.sum(axis=0)
        if k > 0:
            grad = (grad @ weights[2 * k].T) * (pre[k - 1] > 0)
    return loss, grads


def local_adam_epoch(weights: list[np.ndarray], parts: Iterable[tuple[np.ndarray, np.ndarray]], lr: float = 0.001,
                     batch: int = 32, seed: int = 0) -> tuple[list[np.ndarray], int, float, int]:
    """One pass of mini-batch Adam over local rows, which arrive in ``parts`` of (x, y) and are never held together.

    Returns (weights, rows, summed batch loss, batches).
    """
    w = [a.copy() for a in weights]
    m = [np.zeros_like(a) for a in w]
    v = [np.zeros_like(a) for a in w]
    b1, b2, eps = 0.9, 0.999, 1e-7
    rng = np.random.default_rng(seed)
    rows, total, steps = 0, 0.0, 0
    for x, y in parts:
        order = rng.permutation(len(y))
        rows += len(y)
        for start in range(0, len(y), batch):
            idx = order[start:start + batch]
            loss, grads = _gradients(w, x[idx], y[idx])
            steps += 1
            total += loss
            for k in range(len(w)):
                m[k] = b1 * m[k] + (1 - b1) * grads[k]
                v[k] = b2 * v[k] + (1 - b2) * grads[k] ** 2
                mhat = m[k] / (1 - b1 ** steps)
                vhat = v[k] / (1 - b2 ** steps)
                w[k] = w[k] - lr * mhat / (np.sqrt(vhat) + eps)
    return w, rows, total, steps


def _flatten(weights: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in weights])


def _unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(flat[pos:pos + a.size].reshape(a.shape))
        pos += a.size
    return out


def train_network(train: DataFrame, val: DataFrame, n_features: int, max_epochs: int = 100, patience: int = 5,
                  lr: float = 0.001, batch: int = 32, seed: int = 42) -> tuple[list[np.ndarray], list[dict]]:
    """Data-parallel training with early stopping on validation loss; returns (best weights, history).

    ``train`` and ``val`` have ``x array<double>`` and ``y double``; they should be persisted or
    checkpointed by the caller, since every epoch reads them again.
    """
    spark = train.sparkSession
    weights = init_weights(n_features, seed=seed)
    shapes = [a.shape for a in weights]
    best, best_loss, since, history = weights, np.inf, 0, []
    for epoch in range(1, max_epochs + 1):
        bc = spark.sparkContext.broadcast(_flatten(weights))

        def run(batches, bc=bc, epoch=epoch):
            parts = ((np.stack(pdf["x"].to_numpy()).astype(np.float64), pdf["y"].to_numpy(dtype=np.float64))
                     for pdf in batches if len(pdf))
            start = _unflatten(bc.value, [np.zeros(s) for s in shapes])
            w, n, total, steps = local_adam_epoch(start, parts, lr, batch, [seed, epoch, TaskContext.get().partitionId()])
            if n:
                sums = np.concatenate([_flatten(w) * n, [n, total, steps]])
                yield pd.DataFrame({"i": np.arange(len(sums)), "value": sums})

        # One sum per weight, and three for rows, loss and steps: the driver gets as many numbers however many tasks ran.
        sums = (train.select("x", "y").mapInPandas(run, "i long, value double").groupBy("i")
                .agg(F.sum("value").alias("value")).toPandas().sort_values("i")["value"].to_numpy())
        bc.unpersist()
        if not len(sums):
            raise ValueError("no training rows")
        n, loss, steps = sums[-3:]
        weights = _unflatten(sums[:-3] / n, [np.zeros(s) for s in shapes])
        train_loss = loss / steps
        val_loss = network_mse(val, weights)
        improved = val_loss < best_loss
        history.append({"epoch": epoch, "train_loss": float(train_loss), "val_loss": float(val_loss)})
        if improved:
            best, best_loss, since = weights, val_loss, 0
        else:
            since += 1
            if since >= patience:
                break
    best_epoch = min(history, key=lambda h: (h["val_loss"], h["epoch"]))["epoch"]
    for h in history:
        h["is_best"] = h["epoch"] == best_epoch
    return best, history


def score_network(df: DataFrame, weights: list[np.ndarray], out: str = "prediction") -> DataFrame:
    """Add the network's prediction for ``x array<double>`` with an Arrow-batched pandas UDF."""
    flat = _flatten(weights)
    shapes = [a.shape for a in weights]
    bc = df.sparkSession.sparkContext.broadcast(flat)

    @F.pandas_udf("double")
    def predict(x: pd.Series) -> pd.Series:
        w = _unflatten(bc.value, [np.zeros(s) for s in shapes])
        if len(x) == 0:
            return pd.Series([], dtype="float64")
        return pd.Series(forward(w, np.stack(x.to_numpy()).astype(np.float64)))

    return df.withColumn(out, predict(F.col("x")))


def network_mse(df: DataFrame, weights: list[np.ndarray]) -> float:
    row = score_network(df, weights).agg(F.avg(F.pow(F.col("prediction") - F.col("y"), 2)).alias("mse")).first()
    return float(row["mse"]) if row["mse"] is not None else float("inf")
