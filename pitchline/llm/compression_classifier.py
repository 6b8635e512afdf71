"""Quality classifier from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled text. A text compresses better with the
dictionary of its own kind. The difference of the sizes, normalised by their sum, and the share that compression leaves
(looping text leaves almost nothing with either) become a probability by a logistic fit on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import stored

#: Texts are compressed in pieces of this many bytes: within a long text, its own beginning would outweigh a dictionary.
PIECE = 1024
_LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False, write_dict_id=False, dict_data=data)


def size_features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Normalised size difference (positive: nearer to good text) and the share of bytes left."""
    raw = (text or "").encode("utf-8", "replace")
    pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)] or [b""]
    with_good = sum(len(good.compress(piece)) for piece in pieces)
    with_bad = sum(len(bad.compress(piece)) for piece in pieces)
    return (with_bad - with_good) / (with_bad + with_good), (with_bad + with_good) / 2 / max(64, len(raw))


def _sizes(text: Column, good: bytes, bad: bytes) -> Column:
    @F.pandas_udf("difference double, share double")
    def sizes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = _compressor(good), _compressor(bad)
        for texts in batches:
            yield pd.DataFrame([size_features(t, *pair) for t in texts], columns=["difference", "share"], dtype="float64")

    return sizes(text)


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries and the calibration of their size features."""

    good: bytes
    bad: bytes
    mean: tuple[float, float]
    spread: tuple[float, float]
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good. Null and empty texts score like the shortest ones.

        Every text scores 0.5 if there was nothing to learn from."""
        if not self.weights:
            return F.lit(0.5)
        sizes = _sizes(text, self.good, self.bad)
        x, y = (F.least(F.greatest((sizes[name] - m) / s, F.lit(-4.0)), F.lit(4.0))
                for name, m, s in zip(("difference", "share"), self.mean, self.spread))
        terms = (F.lit(1.0), x, y, x * x, y * y, x * y)
        return 1 / (1 + F.exp(-sum(w * t for w, t in zip(self.weights, terms))))


#: The classifier of a table without labelled texts of both kinds.
UNTAUGHT = CompressionClassifier(b"", b"", (), (), ())


def _calibrate(features: np.ndarray, good: np.ndarray) -> tuple[tuple, tuple, tuple]:
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x, y = np.clip((features - mean) / spread, -4, 4).T
    terms = np.stack([np.ones_like(x), x, y, x * x, y * y, x * y], axis=1)
    weights = np.zeros(terms.shape[1])
    for _ in range(30):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-terms @ weights))
        slope = terms.T @ (good - p) - 0.1 * weights
        weights += np.linalg.solve((terms * (p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(len(weights)), slope)
    return tuple(mean.tolist()), tuple(spread.tolist()), tuple(weights.tolist())


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000,
        dictionary_size: int = 128 * 1024) -> CompressionClassifier:
    """Fit on a sample of labelled documents: docs (doc_id, text), labels (doc_id, good: boolean).

    At most ``rows_per_class`` rows of each class are drawn by a hash of their id. Half of them make the dictionaries of
    about ``dictionary_size`` characters: every text gives an equal share of its class's dictionary, from a random place.
    The other half, compressed whole, calibrate the score. Null ids and labels are left out. Without texts of both
    classes in both halves there is nothing to learn, and every text scores 0.5.
    """
    known = labels.where("doc_id is not null and good is not null").select(
        "doc_id", "good", F.xxhash64("doc_id").alias("draw"))
    drawn = stored(known.where("good").orderBy("draw").limit(rows_per_class).unionByName(
        known.where("not good").orderBy("draw").limit(rows_per_class)), "classifier-sample")
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "classifier-texts")
    for_dictionary = F.col("draw") % 2 == 0
    counted = {row["good"]: row["count"] for row in texts.where(for_dictionary).groupBy("good").count().collect()}
    share = F.when(F.col("good"), dictionary_size // counted.get(True, 1)).otherwise(dictionary_size // counted.get(False, 1))
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - share, F.lit(0)) + 1).cast("int") + 1
    dictionaries = {True: [], False: []}
    for row in texts.where(for_dictionary).orderBy("draw").select("good", F.substring("text", start, share)).collect():
        dictionaries[row[0]].append((row[1] or "").encode("utf-8", "replace"))
    if not all(map(any, dictionaries.values())):
        return UNTAUGHT
    good, bad = (b"\n".join(dictionaries[kind]) for kind in (True, False))
    rows = (texts.where(~for_dictionary).select("good", _sizes(F.col("text"), good, bad).alias("s"))
            .select(F.col("good").cast("double"), "s.difference", "s.share").collect())
    if len({row[0] for row in rows}) < 2:
        return UNTAUGHT
    sample = np.array(rows, dtype=float)
    return CompressionClassifier(good, bad, *_calibrate(sample[:, 1:], sample[:, 0]))
