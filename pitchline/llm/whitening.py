"""Whitening of embeddings from polarised variances.

Covariances follow from variances alone: var(a + b) - var(a) - var(b) is twice cov(a, b). Entries become whole numbers
first, so each task adds up exact squares of single dimensions and of sums of two, Spark merges these totals, and no
digit is lost however many vectors there are. The driver sees one total per pair of dimensions, never a vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

#: An entry c is counted as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Directions with less than this share of all variance are flat: rounding would decide their whitened values.
FLAT = 1e-11


@dataclass
class Whitening:
    """``n`` vectors of whole numbers with mean ``centre + rest / n``, and their components by falling variance.

    ``centre`` and ``rest`` are whole. ``axes`` has one unit vector per column, ``variances`` one value each, ``trace``
    is the variance of all dimensions together. Without vectors, or if all are equal, there are no components.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def complete(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    # Where the searched value is missing, array_contains is null instead of false if there are null entries.
    infinite, negative, unknown = [F.array_contains(vector, F.lit(v).cast("float")) for v in ("inf", "-inf", "nan")]
    return F.coalesce((F.size(vector) > 0) & ~infinite & ~negative & ~unknown, F.lit(False))


def whole_numbers(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The vectors of a batch (column ``_vector``) as whole numbers, one row per dimension."""
    flat = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.ascontiguousarray((np.floor(SCALE * flat).astype(np.int64) + SHIFT).reshape(-1, dims).T)


def squares(x: np.ndarray) -> Iterator[np.ndarray]:
    """For each dimension i: the sum of squares of i itself, then those of i + j for every later dimension j."""
    # A batch holds well under 2**15 vectors, so squares below 2**48 add up within 64 bits; larger ones need Python's.
    exact = x if np.abs(x).max(initial=0) < 2 ** 23 and x.shape[1] < 2 ** 15 else x.astype(object)
    for i, row in enumerate(exact):
        both = exact[i + 1:] + row
        yield np.concatenate([[(row * row).sum()], (both * both).sum(axis=1)]).astype(object)


def _totals(vectors: DataFrame, dims: int, centre: np.ndarray | None) -> dict[tuple[int, int], int]:
    """Exact totals over all vectors: of each dimension, or with a ``centre`` of the squares of ``squares``.

    The result has a row per pair of dimensions, however many vectors there are.
    """
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = whole_numbers(batch, dims)
                parts = ([row.sum(keepdims=True).astype(object) for row in x] if centre is None
                         else list(squares(x - centre[:, None])))
                total = parts if total is None else [a + b for a, b in zip(total, parts)]
        for i, part in enumerate(total or []):
            yield pa.RecordBatch.from_pydict({
                "i": pa.array([i] * len(part), pa.int32()), "j": pa.array(range(i, i + len(part)), pa.int32()),
                "total": pa.array([Decimal(int(v)) for v in part], pa.decimal128(38, 0))})

    parts = vectors.select("_vector").mapInArrow(add_up, "i int, j int, total decimal(38, 0)")
    return {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def _vectors(rows: DataFrame, vector: str) -> DataFrame:
    column = F.col(f"`{vector}`")
    if not isinstance(rows.schema[vector].dataType, ArrayType) or rows.schema[vector].dataType.elementType != FloatType():
        column = column.cast("array<double>")
    return rows.where(complete(column)).withColumn("_vector", column)


def fit(rows: DataFrame, vector: str = "embedding") -> Whitening:
    """Fit on every complete vector of ``rows``, repeated ones included.

    Vectors of another length than the most frequent one (the longer of equally frequent ones) do not count.
    """
    found = _vectors(rows, vector)
    lengths = found.groupBy(F.size("_vector").alias("dims")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if row is None:
        return Whitening(0, *[np.zeros(0, np.int64)] * 2, np.zeros((0, 0)), np.zeros(0), 0.0)
    dims, n = row
    found = found.where(F.size("_vector") == dims)
    sums = _totals(found, dims, None)
    # Centred at the nearest whole number; the part of the mean behind the point is put right exactly afterwards.
    centre = [round(sums[i, i] / n) for i in range(dims)]
    rest = [sums[i, i] - n * centre[i] for i in range(dims)]
    total = _totals(found, dims, np.array(centre))
    own = [n * total[i, i] - rest[i] ** 2 for i in range(dims)]  # n**2 times the variance
    covariance = np.zeros((dims, dims))
    for i in range(dims):
        covariance[i, i] = own[i] / n ** 2
        for j in range(i + 1, dims):
            both = n * total[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)
    variances, axes = np.linalg.eigh(covariance)
    trace = sum(own) / n ** 2
    order = [k for k in np.argsort(-variances) if variances[k] > FLAT * trace]
    axes = axes[:, order]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), range(len(order))] < 0, -1, 1) if order else axes
    return Whitening(n, np.array(centre), np.array(rest), axes, variances[order], trace)


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", components: int = 8,
           keep: list[str] | None = None) -> DataFrame:
    """``rows``, or only their ``keep`` columns, with ``whitened``, their leading components at unit variance, and ``deviation``.

    ``deviation`` (decimal) is the exact sum over dimensions of (n * x - sum of x) squared, x being the whole numbers.
    Rows with a null vector, a null or non-finite entry or another length than the model are left out; an empty table
    stays empty. Repeated rows get equal values. There are fewer than ``components`` if the vectors vary in fewer
    directions. Input columns with the added names are replaced.
    """
    held = [f for f in rows.schema.fields if f.name not in ("whitened", "deviation", "_vector")
            and (keep is None or f.name in keep)]
    names = [f.name for f in held]
    dims, n = len(model.centre), model.n
    axes = model.axes[:, :components] / np.sqrt(model.variances[:components]) if n else model.axes

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch, dims) - model.centre[:, None]
            values = (x - (model.rest / n)[:, None]).T @ axes
            # (n * x - rest) squared, multiplied out so that only three large numbers per vector exceed 64 bits.
            deviation = ((x * x).sum(axis=0).astype(object) * n ** 2
                         - (x * model.rest[:, None]).sum(axis=0).astype(object) * (2 * n)
                         + sum(int(r) ** 2 for r in model.rest))
            ends = pa.array(np.arange(len(values) + 1) * axes.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in names], pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
                 pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0))],
                names=[*names, "whitened", "deviation"])

    found = _vectors(rows, vector).where(F.size("_vector") == dims)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in held]
                       + ["whitened array<double>", "deviation decimal(38, 0)"])
    return found.select(*[F.col(f"`{name}`") for name in names], "_vector").mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity matrix, by its worst entry; null without rows."""
    if not components:
        return None

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The values are centred already; a column of ones adds their sums and their number to the sums of products.
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, :components]
            values = np.column_stack([values, np.ones(len(values))])
            total += values.T @ values
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(total.size), pa.int32()), "total": total.ravel()})

    sums = whitened.select("whitened").mapInArrow(add_up, "i int, total double").groupBy("i").agg(F.sum("total").alias("total"))
    total = np.array([r.total for r in sums.orderBy("i").collect()]).reshape(-1, components + 1)
    if not len(total) or not total[-1, -1]:
        return None
    second, mean = total[:-1, :-1] / total[-1, -1], total[-1, :-1] / total[-1, -1]
    return float(np.abs(second - np.outer(mean, mean) - np.eye(components)).max())
