"""Session settings every job relies on, and the shared folder used for lineage cuts and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results, not only speed: all feed times are UTC instants.
_RESULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only change the physical plan. Applied when the session leaves them unset.
_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the operators assume (UTC session time zone, adaptive execution)."""
    for key, value in _RESULT_CONF.items():
        spark.conf.set(key, value)
    for key, value in _PLAN_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Stream checkpoints, saved models and lineage cuts live below it, so that they survive the loss of
    any executor. A cluster session without one is a configuration error. A ``local`` session (tests, a
    single machine) without one gets a fresh folder of its own, registered as the context's checkpoint dir.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)
