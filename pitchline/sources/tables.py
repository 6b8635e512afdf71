"""Stored tables that a stopped job cannot damage.

A table is a folder with one sub-folder per version and a ``current`` folder of empty marker files. A new version is
written beside the old ones; creating its marker, a single step of the file system, makes it the current one. Readers take
the version with the greatest marker, so they see the old or the new table whole, and a version being read stays in place.
Nothing is deleted: remove old versions by hand once no job reads them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files lie at ``path``. Any other fault than a missing or empty folder is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def _markers(spark: SparkSession, path: str):
    """The file system of a table and the folder of its markers."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/current")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def current_version(spark: SparkSession, path: str) -> str | None:
    """The name of a table's current version; null if nothing was ever stored there."""
    files, folder = _markers(spark, path)
    if not files.exists(folder):
        return None
    return max((status.getPath().getName() for status in files.listStatus(folder)), default=None)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a stored table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    return spark.read.parquet(f"{path}/{version}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new current version of the table at ``path`` and return the stored rows.

    ``df`` may read the version that it replaces.
    """
    spark = df.sparkSession
    number = int((current_version(spark, path) or "0").split("-")[0]) + 1
    version = f"{number:010d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by or []).parquet(f"{path}/{version}")
    make_current(spark, path, version)
    # The written schema keeps the types of partition columns, which would otherwise be inferred.
    return spark.read.schema(df.schema).parquet(f"{path}/{version}").select(*[f"`{c}`" for c in df.columns])


def make_current(spark: SparkSession, path: str, version: str) -> None:
    files, folder = _markers(spark, path)
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, version), False).close()
