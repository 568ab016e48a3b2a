"""Keep a stored table of hourly activity up to date, and tell which hours changed.

Beside the hours the table keeps the partial sums they were made from, with
the load each came from. New bodies are reduced to the same partials and merged
into them, so a refresh parses new bodies only, and one that is repeated, or
sees a body again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.functions.schemas import ACTIVITY_TYPES
from wearspark.operators.incremental import current_version, replace_table
from wearspark.operators.latest import keep_latest
from wearspark.plans.activity import latest_partials, wide_hours
from wearspark.sources.landing import BODY_KEYS
from wearspark.sources.tables import device_landing, new_workspace

HOUR = ["subject_id", "recorded_time"]


def changed_hours(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Hours that differ between two states of a table: ``added``, ``removed`` or ``updated``, with the new values."""
    measures = [c for c in new.columns if c not in HOUR]
    after = new.select(*HOUR, F.struct(*measures).alias("new"))
    before = (old if old is not None else new.limit(0)).select(*HOUR, F.struct(*measures).alias("old"))
    both = before.join(after, HOUR, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("updated"))
    return both.select(*HOUR, change.alias("change"), "new.*")


def refresh_hours(spark: SparkSession, bodies: DataFrame, path: str) -> DataFrame:
    """Merge new bodies into the hourly table at ``path`` and return the hours that changed.

    The partials are stored first. If a refresh stops before the hours are
    complete, the old ones stay, and the next refresh brings them up to date
    and reports all changes since.
    """
    parts = latest_partials(bodies, ACTIVITY_TYPES, by_hour=True).drop("copies")
    known = current_version(spark, f"{path}/parts")
    if known is not None:
        # The same body seen in two refreshes gives equal rows.
        parts = keep_latest(known.unionByName(parts)).dropDuplicates([*BODY_KEYS, "recorded_date", "recorded_time"])
    replace_table(parts, f"{path}/parts", parts.columns, HOUR)
    hours = wide_hours(current_version(spark, f"{path}/parts"))
    old = current_version(spark, f"{path}/hours")
    replace_table(hours, f"{path}/hours", hours.columns, HOUR)
    return changed_hours(old, current_version(spark, f"{path}/hours"))


def hourly_activity_refresh(spark: SparkSession, tables_dir: str, cutover: str = "2023-03-15", target: str | None = None) -> DataFrame:
    """Store the hours of bodies landed before ``cutover``, then add all later bodies; returns what the second run changed."""
    path = target or f"{new_workspace(spark, 'hourly-activity')}/table"
    landing, cut = device_landing(spark, tables_dir, ACTIVITY_TYPES), F.lit(cutover).cast("date")
    refresh_hours(spark, landing.filter(F.col("load_date") < cut), path)
    return refresh_hours(spark, landing.filter(F.col("load_date") >= cut), path)
