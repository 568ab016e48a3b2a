"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearspark.sources.tables import new_workspace

_made: dict[int, str] = {}


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in shared storage and read it back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from the table instead of computing it again.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/table"
    df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    _made[id(back)] = path
    return back


def drop_saved(df: DataFrame) -> None:
    """Remove the table behind a frame that ``saved`` returned in this run, once nothing reads it any more."""
    if place := _made.pop(id(df), None):
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(place)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name already, so that no column of a user is lost."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
