"""Readers for the stored tables and the shared scratch location.

Every job takes the folder that holds the tables (one Parquet dataset per
table) and reads only the columns and rows it needs; projections and
filters reach the Parquet scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def device_landing(spark: SparkSession, tables_dir: str, record_types: tuple[str, ...] | None = None) -> DataFrame:
    """Stored device response bodies, optionally only some record types.

    The record-type filter is pushed to the scan (partition pruning when the
    landing table is partitioned by ``record_type``).
    """
    df = read_table(spark, tables_dir, "device_landing")
    if record_types is not None:
        df = df.filter(F.col("record_type").isin(list(record_types)))
    return df


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes: ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    with the setting unset gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearspark-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root for one run of job ``name``."""
    path = os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
