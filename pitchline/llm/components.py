"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import stored


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node (``larger_only``: just those above it) to its smallest neighbour or itself."""
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = both.join(least, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select("a", F.col("least").alias("b"))))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), root being the smallest node reachable.

    Alternates large-star and small-star steps: each moves links toward smaller nodes without ever listing the pairs of
    a component, and the number of rounds grows with the logarithm of its width. Each round is a stored table. Self
    links and null ends are ignored; nodes that have no link are absent.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    state = None
    while True:
        summary = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state or summary[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = summary
        links = stored(_toward_minimum(_toward_minimum(links, True), False), "components")
