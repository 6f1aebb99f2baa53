"""Stage outputs keyed by a hash of their parameters.

A stage writes to ``<root>/<stage>/<key>`` where ``key`` is the SHA-256 of
the canonical parameter JSON. A stage whose folder holds Spark's ``_SUCCESS``
marker is complete and is read back instead of recomputed; Spark's commit
protocol writes the marker only after every task committed, so a failed or
interrupted write never looks complete. Paths go through the Hadoop
FileSystem API, so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def params_key(params: dict) -> str:
    """SHA-256 of the parameters as JSON with sorted keys, no whitespace."""
    text = json.dumps(params, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (callers only pass such folders)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def publish(spark: SparkSession, aside: str, path: str) -> None:
    """Move a folder that this run wrote to its final place, where there must be none yet."""
    fs, source = _fs(spark, aside)
    if not fs.rename(source, _fs(spark, path)[1]):
        raise FileExistsError(f"cannot move results to {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The sorted names of the folders in ``path``; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()) if fs.exists(jpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


CODE_VERSION = 2
"""Raised when a stage's results change for the same input, so that older results aren't reused."""


def input_state(spark: SparkSession, base: str) -> str:
    """A digest of the names, sizes and times of all files below ``base``; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    seen = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(x) for x in (CODE_VERSION, *files.agg(F.count(F.lit(1)), F.sum(seen)).first()))


def stage_path(root: str, stage: str, params: dict) -> str:
    return f"{root.rstrip('/')}/{stage}/{params_key(params)}"

