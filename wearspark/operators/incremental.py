"""High-water-mark loads of fact tables.

A fact table is loaded by appending only the rows above each subject's
high-water mark: the latest value of the table's time column among that
subject's rows already in the table. A subject without rows gets a fixed
floor instead. The first run, when the table does not exist yet, writes
every row. Nothing is updated or deleted.

Marks are computed from the target itself (one small row per subject) and
joined to the new rows by subject; adaptive execution broadcasts the marks
when they are small and splits the partitions of a heavy subject otherwise.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "subject_id"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS")))


def marks(target: DataFrame, time_col: str) -> DataFrame:
    """Each subject's high-water mark in ``target``."""
    return target.groupBy(KEY).agg(F.max(time_col).alias("_mark"))


def above_marks(source: DataFrame, target: DataFrame, time_col: str, floor: Column) -> DataFrame:
    """Rows of ``source`` after their subject's mark (or after ``floor``)."""
    joined = source.join(marks(target, time_col), KEY, "left")
    return joined.filter(F.col(time_col) > F.coalesce(F.col("_mark"), floor)).drop("_mark")


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt into ranges of ``columns`` and sorted, so that each file and row group holds a narrow range.

    Readers that filter on the columns then skip most of a table by its
    statistics. Adaptive execution joins small ranges.
    """
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _complete(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Folders ``kind-*`` under ``path`` whose write has ended, oldest first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or ())


def has_runs(spark: SparkSession, path: str) -> bool:
    """Whether any run into the table at ``path`` is complete."""
    return bool(_complete(spark, path, "run"))


def write_run(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table at ``path`` as a run of its own, which ``loaded`` reads once it is complete."""
    rows.write.parquet(f"{path}/run-{time.time_ns():020d}")


def load_incremental(
    spark: SparkSession, source: DataFrame, path: str, time_col: str, floor: Column, columns: list[str]
) -> str:
    """One run of an incremental load into the table at ``path``.

    Returns ``"create"`` for a first build and ``"append"`` otherwise. Every
    run writes a folder of its own, and ``loaded`` reads those that ended. So
    a run that was stopped half-way counts for nothing, and its rerun adds
    each row once. A rerun after a complete run appends nothing, since every
    row it would add is at or below its subject's mark.
    """
    rows, first = source.select(*columns), not has_runs(spark, path)
    if not first:
        rows = above_marks(rows, loaded(spark, path), time_col, floor)
    write_run(in_order(rows, KEY, time_col), path)
    return "create" if first else "append"


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], order: list[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` lacks, in ``order``.

    As in ``load_incremental``, each run has a folder of its own that counts
    once it is complete, so a repeated run stores no row twice.
    """
    if has_runs(spark, path):
        rows = rows.join(loaded(spark, path).select(*keys), keys, "left_anti")
    write_run(in_order(rows, *order), path)


def loaded(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the complete runs of ``load_incremental`` into ``path``."""
    return spark.read.parquet(*_complete(spark, path, "run"))


def replace_table(source: DataFrame, path: str, columns: list[str], order: list[str] | None = None) -> None:
    """Rebuild the table at ``path`` from ``source`` as a new version beside the old ones.

    ``current_version`` reads the old version until the new one is complete,
    and after a rebuild that failed. With ``order`` its rows are stored in it.
    """
    rows = source.select(*columns)
    (in_order(rows, *order) if order else rows).write.parquet(f"{path}/version-{time.time_ns():020d}")


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of a table that ``replace_table`` writes; None before the first."""
    versions = _complete(spark, path, "version")
    return spark.read.parquet(versions[-1]) if versions else None


def partitions(spark: SparkSession, like: DataFrame, path: str, part_col: str) -> DataFrame:
    """The table that ``load_partition`` writes, with the columns of ``like``; it may have no rows yet."""
    return spark.read.schema(like.withColumn(part_col, F.lit(None).cast("date")).schema).parquet(path)


def load_partition(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    time_col: str,
    floor: Column,
    columns: list[str],
    part_col: str,
    part_value: str,
    first: bool,
) -> None:
    """Load one dated run into its own partition of the table at ``path``.

    Marks come from the partitions before ``part_value``, so rerunning a
    date after a stop rewrites exactly that date's partition and adds no
    row twice.
    """
    rows = source.select(*columns)
    if not first:
        rows = above_marks(rows, partitions(spark, rows, path, part_col).filter(F.col(part_col) < F.lit(part_value).cast("date")), time_col, floor)
    (
        rows.withColumn(part_col, F.lit(part_value).cast("date"))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(part_col)
        .parquet(path)
    )
