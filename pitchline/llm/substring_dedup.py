"""Removes every long string that occurs twice, by prefix doubling over a sparse set of positions.

A suffix array of all positions would be many times the size of the corpus. But any 200 bytes hold a position picked by
content alone, so copies pick the same one. These picked positions are ranked by the 100 bytes behind them. Spark then
reranks at growing lengths and drops what is unique:

1. 100 bytes at the picked positions;
2. pairs of that rank and the rank of the whole stretch whose strings picked the position;
3. where these differ within a group, cells of 8 neighbouring strings by the 193 bytes they share;
4. in the cells still open, pairs of that rank and the remaining 7 bytes: the full 200.

Ranks are 64-bit hashes, and a decision rests on a pair of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import stored

LENGTH, _PREFIX, _CELL = 200, 100, 8
_CORE = LENGTH - _CELL + 1
#: Starts handled at once; positions within a chunk fit in 20 bits.
_CHUNK = 1 << 19
_POSITIONS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STRETCHES = "rank array<long>, stretch array<long>, start array<int>, shape array<int>"
_CELLS = "core array<long>, left array<long>, right array<long>, at array<int>"


class RollingHash:
    """Hashes of any substring of a chunk of bytes, equal for equal bytes wherever they stand."""

    def __init__(self):
        size = _CHUNK + 2 * LENGTH + 2
        inverse = pow(_BASE, -1, 1 << 64)
        self.up, self.down = (np.cumprod(np.array([1] + [x] * size, dtype=np.uint64), dtype=np.uint64)
                              for x in (_BASE, inverse))
        self.codes = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        out = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(self.codes[raw] * self.down[:len(raw)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = (sums[end] - sums[start]) * self.up[start]
        hashes ^= hashes >> np.uint64(29)
        return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(raw: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Runs of string starts that pick the same position: its rank, the run's rank, first start, and shape.

    The shape is 256 times the way from the first start to the picked position, plus the number of starts.
    """
    found = []
    for chunk in range(0, max(0, len(raw) - LENGTH + 1), _CHUNK):
        part = raw[chunk:chunk + _CHUNK + LENGTH - 1]
        sums = rolling.sums(part)
        at = np.arange(len(part) - _PREFIX + 1)
        ranks = rolling.between(sums, at, at + _PREFIX)
        low = np.uint64(_POSITIONS - 1)
        # The smallest hash of the prefixes inside a string picks the position; of equal ones the last.
        least = _sliding_minimum((ranks & ~low) | (low - at.astype(np.uint64)), LENGTH - _PREFIX + 1)
        picked = (low - (least & low)).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(picked)) + 1])
        end = np.concatenate([start[1:], [len(picked)]])
        position = picked[start]
        shape = 256 * (position - start) + end - start
        whole = rolling.between(sums, start, end - 1 + LENGTH) ^ shape.astype(np.uint64) * np.uint64(_BASE)
        found.append((ranks[position].view(np.int64), whole.view(np.int64), start + chunk, shape))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def cells(raw: np.ndarray, start: np.ndarray, shape: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """The strings of open stretches in cells of 8 neighbours, counted back from the picked position.

    Gives the rank of the bytes all 8 share, the 7 bytes to the left and to the right with the first and last member
    that exists in the top byte, and where the shared bytes start.
    """
    way, count = shape // 256, shape % 256
    first, last = (way - count + 1) // _CELL, way // _CELL
    sizes = last - first + 1
    row = np.repeat(np.arange(len(start)), sizes)
    cell = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[row]
    low = np.maximum(way[row] - count[row] + 1 - _CELL * cell, 0)
    high = np.minimum(way[row] - _CELL * cell, _CELL - 1)
    at = start[row] + way[row] - _CELL * cell
    core = np.empty(len(at), dtype=np.uint64)
    for chunk in np.unique(at // _CHUNK):
        own = at // _CHUNK == chunk
        sums = rolling.sums(raw[chunk * _CHUNK:(chunk + 1) * _CHUNK + LENGTH])
        core[own] = rolling.between(sums, at[own] - chunk * _CHUNK, at[own] - chunk * _CHUNK + _CORE)
    padded = np.concatenate([np.zeros(_CELL, np.uint8), raw, np.zeros(_CELL, np.uint8)])
    side = np.arange(_CELL - 1)

    def packed(begin: np.ndarray, top: np.ndarray) -> np.ndarray:
        return np.column_stack([padded[begin[:, None] + side], top.astype(np.uint8)]).copy().view("<i8").ravel()

    return core.view(np.int64), packed(at + 1, low), packed(at + _CORE + _CELL, high), at


def removed(raw: bytes, start: np.ndarray, count: np.ndarray) -> tuple[int, int, str]:
    """Bytes and runs covered by the repeated strings, and the SHA-256 of what is left."""
    change = np.zeros(len(raw) + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count - 1 + LENGTH, -1)
    covered = np.cumsum(change[:-1]) > 0
    runs = int(covered[:1].sum() + (np.diff(covered.astype(np.int8)) == 1).sum())
    left = np.frombuffer(raw, np.uint8)[~covered].tobytes()
    return len(raw) - len(left), runs, hashlib.sha256(left).hexdigest()


def _stretches(text: Column) -> Column:
    @F.pandas_udf(_STRETCHES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash()
        for texts in batches:
            rows = [stretches(np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8), rolling) for t in texts]
            yield pd.DataFrame(rows, columns=["rank", "stretch", "start", "shape"], dtype=object)

    return find(text)


def _cells(text: Column, start: Column, shape: Column) -> Column:
    @F.pandas_udf(_CELLS)
    def find(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash()
        for batch in batches:
            rows = [cells(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), np.asarray(a, np.int64),
                          np.asarray(b, np.int64), rolling) for t, a, b in zip(*batch)]
            yield pd.DataFrame(rows, columns=["core", "left", "right", "at"], dtype=object)

    return find(text, start, shape)


def _removed(text: Column, start: Column, count: Column) -> Column:
    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([removed(t.encode("utf-8", "replace"), np.asarray(a, np.int64), np.asarray(b, np.int64))
                             for t, a, b in zip(texts, starts, counts)], columns=["n_removed", "n_spans", "kept_sha256"])

    return cut(text, start, count)


def _rerank(rows: DataFrame, rank: str, longer: list[str], place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose longer rank repeats, and one row for each longer rank in the groups that still differ."""
    pairs = stored(rows.groupBy(rank, *longer).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*place)).alias("place")),
                   "rank-pairs")
    repeated = rows.join(pairs.where("copies > 1").select(rank, *longer), [rank, *longer])
    differing = pairs.groupBy(rank).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(rank)
    return repeated, pairs.join(differing, rank).select(rank, *longer, "place.*")


def _live(rows: DataFrame, rank: str) -> DataFrame:
    """Rows whose rank occurs more than once."""
    repeated = stored(rows.groupBy(rank).count().where("count > 1").select(rank), "repeated-ranks")
    return stored(rows.join(repeated, rank), "live-ranks")


def _repeated_members(open_cells: DataFrame) -> DataFrame:
    """(key, start, count) of the single strings in cells (core, left, right, key, at) that another cell also holds."""
    sides = (1 << 56) - 1
    member = F.explode(F.sequence(F.shiftrightunsigned("left", 56).cast("int"), F.shiftrightunsigned("right", 56).cast("int")))
    tail = F.expr(f"xxhash64(x, shiftrightunsigned(left & {sides}, 8 * (7 - x)), right & (shiftleft(1L, 8 * (7 - x)) - 1))")
    strings = stored(open_cells.withColumn("x", member).select("core", tail.alias("tail"), "key", (F.col("at") - F.col("x")).alias("start")),
                     "open-strings")
    repeated = strings.groupBy("core", "tail").count().where("count > 1").select("core", "tail")
    return strings.join(repeated, ["core", "tail"]).select("key", "start", F.lit(1).alias("count"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of each document (doc_id, text).

    A byte is removed if a 200-byte string over it also starts anywhere else, in the same document too. Texts are
    UTF-8 bytes; matches never cross documents. Null counts as empty. Texts under 200 bytes lose nothing. Of copies and
    repeated rows all lose the text whole, as each occurs elsewhere.
    """
    text = F.coalesce("text", F.lit(""))
    base = stored(docs.select("doc_id", F.xxhash64(text).alias("key"), F.octet_length(text).cast("long").alias("n_bytes"),
                              F.sha2(text, 256).alias("sha256"), _stretches(F.col("text")).alias("s"))
                  .select("doc_id", "key", "n_bytes", "sha256", "s.*"), "stretches")
    each = base.select("key", F.explode(F.arrays_zip("rank", "stretch", "start", "shape")).alias("s")).select("key", "s.*")
    repeated, open_stretches = _rerank(_live(each, "rank"), "rank", ["stretch"], ["key", "start", "shape"])
    repeated = stored(repeated.select("key", "start", "shape").distinct(), "repeated-stretches")
    wanted = (repeated.select("key", "start", "shape", F.lit(False).alias("open"))
              .unionByName(open_stretches.select("key", "start", "shape", F.lit(True).alias("open")))
              .groupBy("key").agg(F.collect_list(F.struct("start", "shape", "open")).alias("all")))
    distinct = docs.where("text is not null").groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"))
    touched = stored(distinct.join(wanted, "key"), "touched-texts")
    still_open = touched.withColumn("open", F.filter("all", lambda s: s["open"])).where(F.size("open") > 0)
    celled = still_open.select("key", _cells(F.col("text"), F.col("open.start"), F.col("open.shape")).alias("c"))
    each = stored(celled.select("key", F.explode(F.arrays_zip("c.core", "c.left", "c.right", "c.at")).alias("c"))
                  .select("key", "c.*"), "cells")
    full, open_cells = _rerank(_live(each, "core"), "core", ["left", "right"], ["key", "at"])
    low, high = (F.shiftrightunsigned(side, 56).cast("int") for side in ("left", "right"))
    runs = (repeated.select("key", "start", (F.col("shape") % 256).alias("count"))
            .unionByName(full.select("key", (F.col("at") - high).alias("start"), (high - low + 1).alias("count")))
            .unionByName(_repeated_members(open_cells)))
    runs = runs.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    cut = stored(touched.select("key", "text").join(runs, "key")
                 .select("key", _removed(F.col("text"), F.col("starts"), F.col("counts")).alias("r")), "cut-texts")
    return base.join(cut, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("r.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("r.n_spans", F.lit(0)).alias("n_spans"), F.coalesce("r.kept_sha256", "sha256").alias("kept_sha256"))
