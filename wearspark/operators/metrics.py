"""Activity metrics as mergeable partial aggregates plus final expressions.

Each activity type defines partial aggregates over its intraday samples
(sums, counts, extremes) and final expressions over those partials. The
partials are what crosses a shuffle: Spark computes them map-side, and they
can be merged again (hours into days, several rows of one hour) or divided
by a body's copy count, because sums and counts are additive and extremes
are idempotent.

Sample rows carry ``value`` (exact decimal), ``mets`` and ``record_type``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearspark.functions.columns import clock_hour_end, int_div, round_half_up_ratio


@dataclass(frozen=True)
class Partial:
    name: str
    kind: str  # "sum", "count", "max" or "min"
    source: str  # expression over a sample row, see _source

    def agg(self, guard: Column | None) -> Column:
        x = _source(self.source)
        if guard is not None:
            x = F.when(guard, x)
        f = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[self.kind]
        return f(x).alias(self.name)

    def merge(self) -> Column:
        """Combine several partial rows of this partial into one."""
        f = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[self.kind]
        return f(F.col(self.name)).alias(self.name)

    @property
    def additive(self) -> bool:
        return self.kind in ("sum", "count")


def _source(name: str) -> Column:
    v, m = F.col("value"), F.col("mets")
    return {
        "int_value": v.try_cast("bigint"),
        "value": v,
        "value_3dp": F.round(v, 3).cast("decimal(18,3)"),
        "mets": m.try_cast("bigint"),
        "sample": F.col("sample_time"),
    }[name]


PARTIALS: dict[str, tuple[Partial, ...]] = {
    "steps": (
        Partial("steps_sum", "sum", "int_value"),
        Partial("steps_n", "count", "sample"),
    ),
    "calories": (
        Partial("mets_sum", "sum", "mets"),
        Partial("mets_n", "count", "mets"),
        Partial("calories_sum", "sum", "value_3dp"),
        Partial("calories_n", "count", "sample"),
    ),
    "distance": (
        Partial("km_sum", "sum", "value"),
        Partial("distance_n", "count", "sample"),
    ),
    "sedentary": (
        Partial("sedentary_sum", "sum", "value"),
        Partial("sedentary_n", "count", "sample"),
    ),
    "heartrate": (
        Partial("bpm_sum", "sum", "value"),
        Partial("bpm_n", "count", "value"),
        Partial("bpm_max", "max", "value"),
        Partial("bpm_min", "min", "value"),
        Partial("heartrate_n", "count", "sample"),
    ),
}

# Partial counting the samples of each type (a row exists for a type when > 0).
SAMPLE_COUNT = {t: ps[-1].name for t, ps in PARTIALS.items()}


def final_exprs(record_type: str) -> dict[str, Column]:
    """Hourly output columns of one type (name -> expression over its partials)."""
    c = F.col
    if record_type == "steps":
        return {"num_steps": c("steps_sum")}
    if record_type == "calories":
        return {
            "avg_mets": round_half_up_ratio("mets_sum", "mets_n", 2, 10),
            "sum_calories": F.round(c("calories_sum"), 2).cast("decimal(20,2)"),
        }
    if record_type == "distance":
        # round(sum * 1000, 2) == round(sum, 5) * 1000, without a wide product.
        return {"distance_meters": (F.round(c("km_sum"), 5) * F.lit(1000)).cast("decimal(30,2)")}
    if record_type == "sedentary":
        return {"sedentary": c("sedentary_sum").cast("decimal(30,8)")}
    if record_type == "heartrate":
        return {
            "avg_heartrate": round_half_up_ratio("bpm_sum", "bpm_n", 2, 20),
            "max_heartrate": c("bpm_max").cast("decimal(20,8)"),
            "min_heartrate": c("bpm_min").cast("decimal(20,8)"),
        }
    raise ValueError(record_type)


def hourly_finals(record_type: str) -> list[Column]:
    return [e.alias(n) for n, e in final_exprs(record_type).items()]


def partial_aggs(record_types: tuple[str, ...]) -> list[Column]:
    """Partial aggregates of the given types over sample rows.

    With several types in one aggregation each partial only sees samples of
    its own type.
    """
    guarded = len(record_types) > 1
    out: list[Column] = []
    for t in record_types:
        guard = (F.col("record_type") == t) if guarded else None
        out += [p.agg(guard) for p in PARTIALS[t]]
    return out


def merge_aggs(record_types: tuple[str, ...]) -> list[Column]:
    return [p.merge() for t in record_types for p in PARTIALS[t]]


def divide_by_copies(df: DataFrame, record_types: tuple[str, ...], copies: str = "copies") -> DataFrame:
    """Undo the effect of a body stored ``copies`` times on additive partials.

    Copies are identical, so every sum and count is an exact multiple of the
    copy count and integral division restores it exactly.
    """
    types = dict(df.dtypes)
    for t in record_types:
        for p in PARTIALS[t]:
            if not p.additive:
                continue
            x = F.col(p.name)
            if types[p.name].startswith("decimal"):
                fixed = (x / F.col(copies)).cast(types[p.name])
            else:
                fixed = int_div(x, F.col(copies))
            df = df.withColumn(p.name, F.when(F.col(copies) > 1, fixed).otherwise(x))
    return df


def samples(parsed: DataFrame, keep_empty: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per intraday sample of each parsed activity body.

    ``recorded_time`` is the end of the sample's hour. With ``keep_empty`` a
    body without samples still gives one row (all sample columns NULL), so it
    can take part in latest-body selection.
    """
    explode = F.explode_outer if keep_empty else F.explode
    keys = ["run_id", "subject_id", "record_type", "load_timestamp", "load_date", "recorded_date", "day_text", *extra]
    rows = parsed.select(*keys, explode("dataset").alias("s"))
    return rows.select(
        *keys,
        F.col("s.time").alias("sample_time"),
        clock_hour_end("day_text", "s.time").alias("recorded_time"),
        F.col("s.value").alias("value"),
        F.col("s.mets").alias("mets"),
    )
