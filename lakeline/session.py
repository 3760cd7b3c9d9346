"""Session settings and the shared work folder.

Jobs that write intermediate or output data put it under the folder the
cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant location
(HDFS, object store, NFS) that every executor can reach.  A job never invents
a machine-local folder on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects.  Times are UTC; AQE re-plans shuffles at run time
# (coalescing small partitions, splitting skewed join partitions, switching a
# join to broadcast when the measured side is small).  Batches for Python workers
# are small, since a row can be a long text.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # JSON objects may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in RECOMMENDED_CONF to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for one block.  A stream started inside keeps them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    Raises if the cluster has not named one; callers that run locally (tests)
    set it before calling.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_root(spark)}/lakeline/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/lakeline/rdd-checkpoints")
