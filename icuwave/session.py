"""Session-level helpers: table paths, the shared work folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It holds checkpoints and the outputs of jobs that write (feature folders, state, databases).
    When the setting is absent and Spark runs in local mode, a fresh folder is created and
    registered; on a cluster the setting is required, as a machine-local folder would not be
    visible to the executors.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        found = tempfile.mkdtemp(prefix="icuwave-")
        spark.conf.set("spark.checkpoint.dir", found)
    spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of ``purpose``."""
    base = shared_dir(spark)
    path = f"{base}/icuwave/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so a lost executor does not replay long plans."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Rows of the parquet files at ``path``, none if nothing was written there yet.

    Other errors surface.
    """
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the cluster has cores.

    A large archive scans into many splits and is left alone (no shuffle of its bytes); a small
    one, often a single row group, is hash-partitioned on ``keys`` so that per-row Python work
    (decoding, beat detection) runs on every core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)
