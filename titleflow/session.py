"""Session helpers: the shared checkpoint folder and work folders under it."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context, else from the ``spark.checkpoint.dir``
    setting (and registered with the context). Jobs that cut lineage or keep
    stage and stream output need it; there is deliberately no local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder as configured: the same in every session.

    Spark keeps its own checkpoints in a new folder below it each time; what is to be found again after a restart
    belongs here."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return configured.rstrip("/") if configured else checkpoint_root(spark).rpartition("/")[0]


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for a job's tables under the shared root.

    ``parts`` (input locations, parameters) are hashed into the name so a
    rerun over the same inputs finds and resumes its own output.
    """
    digest = hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/titleflow/{job}/{digest}"
