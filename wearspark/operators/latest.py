"""Pick the latest good body of each recorded day.

A day is often loaded several times (re-fetches, catch-up runs, partial
days). Several jobs use only the latest good body of each
``(subject_id, record_type, recorded_date)``. Selection runs on rows that
have already been shrunk to per-body (or per-body-hour) partials, so the
window's shuffle moves small rows, never body text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ("subject_id", "record_type", "recorded_date")
# Newest load first; the run id breaks a tie between different bodies.
RECENCY = ("load_timestamp", "run_id")


def keep_latest(df: DataFrame, partition: tuple[str, ...] = DAY_KEY, order: tuple[str, ...] = RECENCY) -> DataFrame:
    """Keep every row of the newest body in each ``partition`` group.

    Rows of one body (for example its hours) all survive, so this is a
    window maximum followed by a filter rather than ``row_number() == 1``.
    """
    w = Window.partitionBy(*partition)
    rank_key = F.struct(*order)
    return df.withColumn("_best", F.max(rank_key).over(w)).filter(rank_key == F.col("_best")).drop("_best")


def latest_row(df: DataFrame, partition: tuple[str, ...], order: list) -> DataFrame:
    """Keep exactly one row per ``partition`` group: the first by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
