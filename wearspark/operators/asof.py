"""Join rows with what was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, states: DataFrame, keys: list[str], at: str, since: str) -> DataFrame:
    """For each row the state with its keys and the latest ``since`` at or before ``at``; nulls if there is none.

    A state holds until the next one of its keys, so the join looks up one
    interval per row and shuffles both sides by the keys alone. No two states
    may share keys and ``since``.
    """
    until = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    held = states.withColumn("_until", until)
    r, s = rows.alias("r"), held.alias("s")
    same = [F.col(f"r.{k}") == F.col(f"s.{k}") for k in keys]
    valid = (F.col(f"s.{since}") <= F.col(f"r.{at}")) & (F.col("s._until").isNull() | (F.col("s._until") > F.col(f"r.{at}")))
    new = [F.col(f"s.{c}") for c in states.columns if c not in keys]
    joined = r.join(s, [*same, valid], "left")
    return joined.select("r.*", *new)
