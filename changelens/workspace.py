"""Where jobs keep their durable outputs: keyed views, stream checkpoints, state.

On a cluster this is the shared folder named by ``spark.checkpoint.dir`` (or
the context's checkpoint directory). Only a local session that names none
gets a fresh private folder, registered as its checkpoint directory; a
cluster or remote session without one is an error, because executors would otherwise
write to their own local disks.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}

# Version of the on-disk layout of views, state and checkpoints. Folders of
# another layout are left alone and never mixed with this one.
LAYOUT = "layout3"


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if id(sc) not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[id(sc)] = tempfile.mkdtemp(prefix="changelens-")
        sc.setCheckpointDir(_LOCAL_ROOTS[id(sc)])
    return _LOCAL_ROOTS[id(sc)]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input, stable across reruns of that input."""
    token = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/changelens/{LAYOUT}/{job}/{token}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that all executors share."""
    return f"{checkpoint_root(spark)}/changelens/work/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Cuts the lineage: later jobs read the files instead of repeating the work,
    also after executors are lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
