"""The staging results as relations that SQL can query by name.

The five activity relations list their rows by time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.plans import activity, sleep

#: Each relation with the job that makes it and the column that dates its rows.
RELATIONS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]] = {
    "stg_steps": (activity.steps_hourly, "recorded_time"),
    "stg_calories": (activity.calories_hourly, "recorded_time"),
    "stg_distance": (activity.distance_hourly, "recorded_time"),
    "stg_sedentary": (activity.sedentary_hourly, "recorded_time"),
    "stg_heartrate": (activity.heartrate_hourly, "recorded_time"),
    "stg_sleep": (sleep.sleep_segments, "start_time"),
    "int_sleep": (sleep.sleep_hourly_seconds, "recorded_time"),
    "stg_sleep_daily_summary": (sleep.sleep_summary_raw, "date_of_sleep"),
}
SORTED = ("stg_steps", "stg_calories", "stg_distance", "stg_sedentary", "stg_heartrate")


def publish(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register all relations as temporary views over the bodies in ``tables_dir``, and return their names.

    A view computes its rows when it is queried. Spark remembers the files that
    it saw when the view was made: after more bodies have landed, ``refresh``
    makes the views see them.
    """
    for name, (job, time) in RELATIONS.items():
        rows = job(spark, tables_dir)
        (rows.orderBy(time) if name in SORTED else rows).createOrReplaceTempView(name)
    return list(RELATIONS)


def refresh(spark: SparkSession) -> None:
    """Make the published relations see bodies that landed since."""
    for name in RELATIONS:
        spark.catalog.refreshTable(name)


def staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging relations and show how many rows, wearers and days each one holds."""
    held = []
    for name in publish(spark, tables_dir):
        day = F.col(RELATIONS[name][1]).try_cast("date")
        held.append(
            spark.table(name).agg(
                F.lit(name).alias("relation"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("subject_id").alias("wearers"),
                F.min(day).alias("first_date"),
                F.max(day).alias("last_date"),
            )
        )
    return reduce(DataFrame.unionByName, held)
