"""Intermediate tables that every executor can read."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

CHECKPOINTS = "spark.checkpoint.dir"


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="text-stages-")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a new
    computation. Only a single-machine session may run without
    ``spark.checkpoint.dir``; it then gets a temporary folder.
    """
    spark = df.sparkSession
    root = spark.conf.get(CHECKPOINTS, None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINTS} to a folder that all executors share")
        root = _local_root()
    path = f"{root.rstrip('/')}/text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it is counted to have at most ``rows`` rows, else as it is.

    Pass a narrow table that is saved or cheap to compute, since this counts it.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
