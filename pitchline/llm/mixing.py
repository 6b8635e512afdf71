"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the words of the whole corpus. A document is taken as many whole times as its source's
ratio of target to size holds; the rest is a fixed-size sample. For it, documents rank by their random odds divided by
their odds of inclusion, and the first ones are taken until the words are used up. Within a source the odds of inclusion
grow with the length of a document, as longer ones hold more context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.common import stored, word_count

_BITS, _LEVELS = 12, 5


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words wanted of each source, as ``target``. ``sizes``: one row per source (source, source_size).

    ``weights`` repeat over the sources in code-point order, null last. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight. The windows run over one row per source, not over documents.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", table[(F.row_number().over(every) - 1) % len(weights)])
    # Sources reach their limit in the order of limit per weight; the level is where the rest can share what is left.
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = weighed.withColumn("limit", most * F.col("source_size")).withColumn("level", level)
    fits = F.first(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")), ignorenulls=True).over(
        full_first.rowsBetween(Window.unboundedPreceding, 0))
    return levels.select(*sizes.columns,
                         F.least(F.coalesce(fits * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"))


def _cut(draws: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, the rank below which documents are taken so that their words come nearest to ``rest``.

    Fixes 12 bits of the rank at a time: sums words by the next digit within the range that holds the cut. No step
    sorts or gathers the documents of a source.
    """
    state = wanted.select("source", "rest", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, _LEVELS + 1):
        shift = _BITS * (_LEVELS - level)
        inside = draws.alias("d").join(state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                       & (F.shiftright("rank", shift + _BITS) == F.col("prefix")))
        digits = (inside.groupBy(F.col("s.source").alias("source"), "prefix", "rest",
                                 F.shiftright("rank", shift).alias("digit")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        cut = (digits.withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
               .groupBy("source").agg(F.min_by(F.struct("digit", (F.col("rest") - F.col("upto") + F.col("words"))
                                                        .alias("rest"), "words"), "digit").alias("c")))
        state = stored(cut.select("source", F.col("c.rest").alias("rest"), F.col("c.digit").alias("prefix"),
                                  F.col("c.words").alias("words")), "mix-cut")
    return state.select("source", (F.col("prefix") + (2 * F.col("rest") >= F.col("words")).cast("long")).alias("cut"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 42,
        keep: list[str] | None = None) -> DataFrame:
    """Add size, source_size, target (words) and copies (how often the mix takes the document) to documents.

    Needs doc_id, text and source. Null texts have size 0. Null is a source of its own, last in order. Reruns agree:
    the random numbers are hashes of id, text and ``seed``. Texts without words are never taken. Repeated rows draw the same number and are taken alike.
    An empty table gives an empty result. Columns of the input with the added names are replaced. ``keep`` lists the input
    columns to return, all by default; it must hold source.
    """
    added = ("size", "source_size", "target", "copies")
    names = [c for c in (keep or docs.columns) if c not in added]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    drawn = docs.select(*[F.col(f"`{c}`") for c in names], word_count(F.col("text")).alias("size"), draw.alias("_draw"))
    sizes = stored(drawn.select("source", "size", "_draw"), "mix-sizes")
    totals = stored(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("filled")), "mix-totals")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (source_targets(totals, weights, most).withColumn("whole", F.floor(ratio + 1e-9))
               .withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
               .withColumn("rest", F.col("part") * F.col("source_size")))
    targets = stored(targets, "mix-targets")
    draw, part = F.col("l._draw"), F.col("r.part")
    inclusion = part / (1 - part) * F.col("l.size") * F.col("r.filled") / F.col("r.source_size")
    odds = draw / (1 - draw) / inclusion
    # Odds from 0 to infinity as a whole number of 60 bits in the same order.
    rank = F.when((part > 0) & (F.col("l.size") > 0), F.least((odds / (1 + odds) * float(1 << 60)).cast("long"), F.lit((1 << 60) - 1)))
    on = F.col("l.source").eqNullSafe(F.col("r.source"))
    draws = (sizes.alias("l").join(targets.alias("r"), on).where(F.col("size") > 0)
             .select("l.source", "size", rank.alias("rank")).where("rank is not null"))
    cuts = stored(targets.alias("l").join(_cut(draws, targets.where("part > 0")).alias("r"), on, "left")
                  .select("l.*", "r.cut"), "mix-cuts")
    taken = F.col("r.whole") + F.coalesce(F.when(rank < F.col("r.cut"), 1), F.lit(0))
    return (drawn.alias("l").join(cuts.alias("r"), on, "left")
            .select(*[F.col(f"l.`{c}`") for c in names], "l.size", "r.source_size",
                    "r.target", F.when(F.col("l.size") > 0, taken).otherwise(F.lit(0)).cast("long").alias("copies")))
