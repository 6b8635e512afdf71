"""From crawled documents to a training mix: five stages, each a stored table that the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from pitchline.llm.common import stored, table
from pitchline.llm.queries import vocabulary_path


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like prose of their language."""
    return quality_rules.drop_rejected(docs, vocabulary_path())


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without lines that many sites share."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, at most 3 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken; ``copy`` counts from 1."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", near_duplicates),
          ("benchmark decontamination", benchmark_leaks), ("source mix", source_mix)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
