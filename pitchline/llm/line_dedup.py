"""Removal of boilerplate lines that stand on many sites.

A HyperLogLog sketch per line estimates on how many sites it stands; sketches merge map-side, so a line found
everywhere is no hot key. Lines whose estimate is near the threshold get an exact count before the decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import BROADCAST_ROWS, broadcast_if_small, stored, with_text_key

#: log2 of the sketch size; the relative standard error is 1.04 / sqrt(2^12) = 1.6%.
_SKETCH_BITS = 12
_ERROR = 0.05


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\x0b\x0c\r"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (line) that stand on at least ``min_sites`` distinct sites; ``lines``: stored (line, site)."""
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS)).alias("sketch"))
                    .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - _ERROR) - 1), "line-spread")
    sure = F.col("sites") > min_sites * (1 + _ERROR) + 1
    exact = (lines.join(spread.where(~sure).select("line"), "line").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites))
    return stored(spread.where(sure).select("line").unionByName(exact.select("line")), "boilerplate")


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """Remove lines found on ``min_sites`` or more distinct sites from documents (text, ``site``).

    The lines must also stand in as many distinct texts: copies of one text on many sites make no boilerplate and stay,
    for the removal of near duplicates. Every other such line goes, even if nothing else is left of a document. Lines
    are compared without blanks (tabs and carriage returns too) at their ends; lines of blanks only stay. Adds
    ``n_lines`` and ``n_removed`` (long). A null site counts as no site. Null and empty texts stay as they are, with 0
    lines; long texts are read whole. Repeated rows and copies are treated alike. An empty table stays empty. Columns of
    the input with the added names are replaced.
    """
    held = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    split = F.split(F.col("text"), "\n", -1)
    filled = F.filter(split, lambda line: _bare(line) != "")
    # The lines to remove depend on the text alone, so its hash is the key: ids may be null or repeated.
    hashed = stored(docs.where("text is not null").select(
        F.xxhash64("text").alias("key"), F.col(f"`{site}`").alias("site"),
        F.array_distinct(F.transform(filled, _line_hash)).alias("lines")), "line-hashes")
    lines = hashed.where("site is not null").select(F.explode("lines").alias("line"), "site", "key")
    common = broadcast_if_small(boilerplate_lines(lines.select("line", "site"), min_sites))
    common = boilerplate_lines(lines.join(common, "line").select("line", F.col("key").alias("site")), min_sites)
    found = stored(hashed.select("key", F.explode("lines").alias("line")).join(common, "line")
                   .groupBy("key").agg(F.collect_set("line").alias("common")), "line-matches")
    if (found.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_ROWS:
        found = F.broadcast(found)
    text = F.col("row")["text"]
    split = F.split(text, "\n", -1)
    kept = F.filter(split, lambda line: (_bare(line) == "") | ~F.array_contains(F.col("common"), _line_hash(line)))
    matched = F.col("common").isNotNull()
    cleaned = F.when(matched, F.array_join(kept, "\n")).otherwise(text)
    count = F.when(text.isNull() | (text == ""), 0).otherwise(F.size(split))
    removed = F.when(matched, F.size(split) - F.size(kept)).otherwise(0)
    # The lines are settled before the columns of the documents come back, which may be called like these helpers.
    done = with_text_key(docs).join(found, "key", "left").select(
        "row", F.struct(cleaned.alias("text"), count.cast("long").alias("n_lines"), removed.cast("long").alias("n_removed")).alias("new"))
    return done.select(*[F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in held], "new.n_lines", "new.n_removed")
