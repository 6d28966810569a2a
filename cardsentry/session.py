"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job needs: UTC session time and adaptive execution.

    All event times are UTC, and day boundaries, timestamp parsing and ledger
    keys follow the session zone, so it is fixed here.  Adaptive execution
    coalesces small shuffles and splits skewed join partitions (one card can
    carry a large share of all transactions).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so the data
    survives the loss of an executor.  It must be set by the deployment.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cardsentry/{name}-{uuid.uuid4().hex[:12]}"
