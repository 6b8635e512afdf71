"""Continuous hourly readings per place, where a later reply's reading of an hour wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.sources.weather import READING_COLUMNS, weather_readings
from pitchline.streaming.common import feed_stream, run_available

KEY = ["latitude", "longitude", "units", "hour"]


def _latest(readings: DataFrame) -> DataFrame:
    return (readings.groupBy(*KEY)
            .agg(F.max_by(F.struct("payload_seq", "i", *READING_COLUMNS), F.struct("payload_seq", "i")).alias("r"))
            .select(*KEY, "r.*"))


def append_batch_readings(batch: DataFrame, table: str) -> None:
    """Add the batch's readings, one per hour. Readers pick the latest, so a batch that runs twice does no harm and
    nothing stored is ever rewritten."""
    _latest(weather_readings(batch)).write.mode("append").partitionBy("units").parquet(table)


def weather_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    run_available(feed_stream(spark, source, "weather_feed", max_files_per_trigger),
                  lambda df, _: append_batch_readings(df, table), checkpoint)


def stored_readings(spark: SparkSession, table: str) -> DataFrame:
    """The latest reading of every place, unit system and hour."""
    return _latest(spark.read.parquet(table)).select(*KEY, *READING_COLUMNS)
