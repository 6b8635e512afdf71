"""Exact quantiles that no single task has to compute alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.session import cut_lineage


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """(``group``, share, quantile): exact quantiles of the non-null values, interpolated between neighbours.

    Equal values are counted first and the counts are range-partitioned in order. The sizes of the partitions tell
    which ones hold the wanted ranks, and only those are ranked. Groups without a value are absent.
    """
    counts = cut_lineage(
        rows.where(F.col(value).isNotNull())
        .select(F.col(group).alias("grp"), F.col(value).cast("double").alias("value")).groupBy("grp", "value")
        .agg(F.count(F.lit(1)).alias("n")).repartitionByRange("grp", "value").withColumn("part", F.spark_partition_id()))
    of_group = Window.partitionBy("grp")
    upto = F.sum("rows").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = F.array_distinct(F.array(F.floor("at") - F.col("before"), F.ceil("at") - F.col("before")))
    # At most one row per partition, group and wanted rank, however many values there are.
    wanted = (counts.groupBy("grp", "part").agg(F.sum("n").alias("rows"))
              .select("grp", "part", "rows", (upto - F.col("rows")).alias("before"), F.sum("rows").over(of_group).alias("total"))
              .withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares])))
              .withColumn("at", (F.col("total") - 1) * F.col("share"))
              .withColumn("rank", F.explode(ranks))
              .where((F.col("rank") >= 0) & (F.col("rank") < F.col("rows"))))
    same_part = F.col("c.grp").eqNullSafe(F.col("w.grp")) & (F.col("c.part") == F.col("w.part"))
    held = counts.alias("c").join(F.broadcast(wanted.select("grp", "part").distinct()).alias("w"), same_part, "left_semi")
    last = F.sum("n").over(Window.partitionBy("grp", "part").orderBy("value"))
    found = (held.withColumn("last", last).alias("c").join(F.broadcast(wanted).alias("w"), same_part)
             .where((F.col("rank") < F.col("last")) & (F.col("rank") >= F.col("last") - F.col("n"))))
    above = F.max("at") - F.floor(F.max("at"))
    between = F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(
        (1 - above) * F.min("value") + above * F.max("value"))
    return found.groupBy(F.col("c.grp").alias(group), "share").agg(between.alias("quantile"))
