"""Stream sources, sink tables and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchline.schemas import RAW
from pitchline.session import prepare
from pitchline.sources.tables import parquet_exists


def feed_stream(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed feed read as a file stream with its declared schema; files are taken in landing order."""
    reader = spark.readStream.schema(RAW[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table at ``path`` so that the first batch's anti-join has something to read."""
    if not parquet_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, resuming from ``checkpoint``, then stop."""
    prepare(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
