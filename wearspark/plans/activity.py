"""Hourly and daily activity jobs over stored device bodies.

Per-load hourly tables (``*_hourly``) keep every load separate, as the
staging models of a daily ELT do: a day loaded twice gives two sets of
hours, and identical stored rows add their samples together.

The latest-load jobs use, for each wearer, type and recorded day, only the
latest good body (it parses, and the service reported no error), with exact
copies counted once. They shrink every body to partial aggregates first,
then select the latest body and correct for copies on those small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearspark.functions.columns import round_half_up_ratio
from wearspark.functions.schemas import ACTIVITY_TYPES, RECORD_TYPES
from wearspark.operators.latest import keep_latest, latest_row
from wearspark.operators.metrics import (
    SAMPLE_COUNT,
    divide_by_copies,
    final_exprs,
    hourly_finals,
    merge_aggs,
    partial_aggs,
    samples,
)
from wearspark.sources.landing import BODY_KEYS, copy_counts, parse_bodies, with_copies
from wearspark.sources.tables import device_landing

HOUR_KEY = ("subject_id", "load_timestamp", "recorded_time")


# ---------------------------------------------------------------- per load


def hourly_per_load(landing: DataFrame, record_type: str) -> DataFrame:
    """Hourly metrics of one activity type per wearer, load and hour end.

    Samples of ``[h, h+1)`` are labelled ``h+1``. Aggregation is partial
    map-side, so at most about 25 rows per body cross the shuffle.
    """
    parsed = parse_bodies(landing, (record_type,)).filter("parses")
    agg = samples(parsed).groupBy(*HOUR_KEY).agg(*partial_aggs((record_type,)))
    return agg.select(*HOUR_KEY, *hourly_finals(record_type))


def steps_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly step counts per wearer and load."""
    return hourly_per_load(device_landing(spark, tables_dir, ("steps",)), "steps")


def calories_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean METs and calorie totals per wearer and load."""
    return hourly_per_load(device_landing(spark, tables_dir, ("calories",)), "calories")


def distance_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distance in metres per wearer and load."""
    return hourly_per_load(device_landing(spark, tables_dir, ("distance",)), "distance")


def sedentary_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sedentary minutes per wearer and load."""
    return hourly_per_load(device_landing(spark, tables_dir, ("sedentary",)), "sedentary")


def heartrate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean, maximum and minimum heart rate per wearer and load."""
    return hourly_per_load(device_landing(spark, tables_dir, ("heartrate",)), "heartrate")


# ------------------------------------------------------------- latest load


def latest_partials(landing: DataFrame, record_types: tuple[str, ...], by_hour: bool, of_body: dict[str, Column] | None = None) -> DataFrame:
    """Partials of the latest good body per (wearer, type, recorded day).

    One row per kept body (``by_hour=False``) or per kept body and hour end
    (``by_hour=True``; a body without samples keeps one row with a NULL
    hour). Additive partials are corrected for bodies stored more than once.
    ``of_body`` adds columns by name that are computed of each parsed body as a whole.
    """
    of_body = of_body or {}
    parsed = parse_bodies(landing, record_types).filter(F.col("good") & F.col("recorded_date").isNotNull())
    parsed = parsed.withColumns(of_body)
    keys = [*BODY_KEYS, "subject_id", "load_timestamp", "recorded_date"]
    if by_hour:
        keys.append("recorded_time")
    rows = samples(parsed, keep_empty=True, extra=tuple(of_body))
    per_body = rows.groupBy(*keys).agg(*partial_aggs(record_types), *(F.any_value(c).alias(c) for c in of_body))
    kept = keep_latest(per_body)
    return divide_by_copies(with_copies(kept, copy_counts(landing, record_types)), record_types)


def steps_hourly_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly steps per wearer from the latest good load of each recorded day."""
    rows = latest_partials(device_landing(spark, tables_dir, ("steps",)), ("steps",), by_hour=True)
    return rows.filter(F.col("steps_n") > 0).select(
        "subject_id", "recorded_time", F.col("steps_sum").alias("num_steps"), "load_timestamp"
    )


def hourly_activity_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five activity measures side by side per wearer and hour end."""
    return wide_hours(latest_partials(device_landing(spark, tables_dir, ACTIVITY_TYPES), ACTIVITY_TYPES, by_hour=True))


def wide_hours(rows: DataFrame) -> DataFrame:
    """The measures of each wearer and hour side by side, from hourly partials of all types."""
    merged = rows.filter(F.col("recorded_time").isNotNull()).groupBy("subject_id", "recorded_time").agg(
        *merge_aggs(ACTIVITY_TYPES)
    )
    cols = []
    for t in ACTIVITY_TYPES:
        present = F.col(SAMPLE_COUNT[t]) > 0
        cols += [F.when(present, e).alias(n) for n, e in final_exprs(t).items()]
    return merged.select("subject_id", "recorded_time", *cols)


def _daily_latest(landing: DataFrame, record_types: tuple[str, ...]) -> DataFrame:
    """Latest good body per (wearer, type, day) with its whole-day partials."""
    return latest_partials(landing, record_types, by_hour=False)


def daily_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per wearer and day with the day's activity totals."""
    rows = _daily_latest(device_landing(spark, tables_dir, ACTIVITY_TYPES), ACTIVITY_TYPES)
    has = {t: F.max(F.when(F.col("record_type") == t, F.lit(1))).alias(f"has_{t}") for t in ACTIVITY_TYPES}
    day = rows.groupBy("subject_id", "recorded_date").agg(*merge_aggs(ACTIVITY_TYPES), *has.values())

    def when_has(t: str, c):
        return F.when(F.col(f"has_{t}") == 1, c)

    return day.select(
        "subject_id",
        "recorded_date",
        when_has("steps", F.coalesce(F.col("steps_sum"), F.lit(0))).cast("bigint").alias("total_steps"),
        when_has("calories", F.round("calories_sum", 2)).cast("decimal(20,2)").alias("total_calories"),
        when_has("distance", F.round("km_sum", 5) * F.lit(1000)).cast("decimal(30,2)").alias("distance_meters"),
        when_has("sedentary", F.coalesce(F.col("sedentary_sum"), F.lit(0))).cast("bigint").alias("sedentary_minutes"),
        when_has("heartrate", round_half_up_ratio("bpm_sum", "bpm_n", 2, 20)).alias("avg_heartrate"),
        when_has("heartrate", F.coalesce(F.col("heartrate_n"), F.lit(0))).cast("int").alias("worn_minutes"),
    )


def daily_steps(landing: DataFrame) -> DataFrame:
    """Daily steps per wearer from the latest good steps body of each day.

    A day whose latest body holds no samples has no daily value.
    """
    rows = _daily_latest(landing, ("steps",))
    return rows.filter(F.col("steps_n") > 0).select(
        "subject_id", "recorded_date", F.col("steps_sum").alias("steps_day")
    )


def activity_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day step total per wearer and day, and days with data."""
    days = daily_steps(device_landing(spark, tables_dir, ("steps",)))
    day_no = F.datediff(F.col("recorded_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("subject_id").orderBy(day_no).rangeBetween(-6, 0)
    return days.select(
        "subject_id",
        "recorded_date",
        "steps_day",
        F.coalesce(F.sum("steps_day").over(w), F.lit(0)).cast("bigint").alias("steps_7d"),
        F.count("steps_day").over(w).cast("int").alias("days_in_window"),
    )


def weekly_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday-start) step totals per wearer for dashboards."""
    days = daily_steps(device_landing(spark, tables_dir, ("steps",)))
    week = F.date_trunc("week", F.col("recorded_date")).cast("date")
    return (
        days.groupBy("subject_id", week.alias("week_start"))
        .agg(
            F.sum("steps_day").cast("bigint").alias("total_steps"),
            F.count("steps_day").cast("int").alias("days"),
            F.max("steps_day").cast("bigint").alias("max_daily_steps"),
        )
        .select(
            "subject_id",
            "week_start",
            "days",
            "total_steps",
            (F.col("total_steps") / F.col("days")).cast("double").alias("avg_daily_steps"),
            "max_daily_steps",
        )
    )


def missing_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in each wearer's recorded range lacking a good body of a type."""
    return missing_days_of(device_landing(spark, tables_dir, ACTIVITY_TYPES))


def missing_days_of(landing: DataFrame) -> DataFrame:
    """The missing days of some stored bodies."""
    have = (
        parse_bodies(landing, ACTIVITY_TYPES, light=True)
        .filter(F.col("good") & F.col("recorded_date").isNotNull())
        .select("subject_id", "record_type", "recorded_date")
        .distinct()
    )
    span = have.groupBy("subject_id").agg(
        F.min("recorded_date").alias("first"), F.max("recorded_date").alias("last")
    )
    types = F.array(*[F.lit(t) for t in ACTIVITY_TYPES])
    wanted = span.select("subject_id", F.explode(F.sequence("first", "last")).alias("recorded_date")).select(
        "subject_id", F.explode(types).alias("record_type"), "recorded_date"
    )
    return wanted.join(have, ["subject_id", "record_type", "recorded_date"], "left_anti").select(
        "subject_id", "record_type", F.col("recorded_date").alias("missing_date")
    )


def hourly_heartrate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A wearer's heart rate by hour of day across all days."""
    rows = latest_partials(device_landing(spark, tables_dir, ("heartrate",)), ("heartrate",), by_hour=True)
    rows = rows.filter(F.col("recorded_time").isNotNull() & (F.col("bpm_n") > 0))
    prof = rows.groupBy("subject_id", F.hour("recorded_time").alias("hour_of_day")).agg(
        F.sum("bpm_n").alias("n"), F.sum("bpm_sum").alias("s"), F.max("bpm_max").alias("mx")
    )
    return prof.select(
        "subject_id",
        "hour_of_day",
        F.col("n").cast("bigint").alias("samples"),
        round_half_up_ratio("s", "n", 2, 20).alias("avg_bpm"),
        F.col("mx").cast("int").alias("max_bpm"),
    )


def wear_time_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily wear time per wearer: minutes and clock hours with a heart-rate sample, and the resting rate."""
    parsed = parse_bodies(device_landing(spark, tables_dir, ("heartrate",)), ("heartrate",), light=True, keep_text=True)
    hours = F.array_distinct(F.transform("dataset", lambda s: F.substring(s["time"], 1, 2)))
    resting = F.get_json_object("load_json", "$['activities-heart'][0].value.restingHeartRate")
    days = parsed.filter(F.col("good") & F.col("recorded_date").isNotNull()).select(
        "subject_id",
        "recorded_date",
        "load_timestamp",
        "run_id",
        F.coalesce(F.size("dataset"), F.lit(0)).alias("worn_minutes"),
        F.coalesce(F.size(hours), F.lit(0)).alias("worn_hours"),
        resting.try_cast("int").alias("resting_heart_rate"),
    )
    kept = latest_row(days, ("subject_id", "recorded_date"), [F.desc("load_timestamp"), F.desc("run_id")])
    return kept.select("subject_id", "recorded_date", "worn_minutes", "worn_hours", "resting_heart_rate")


# ---------------------------------------------------------- approximations


def daily_steps_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily steps across wearers."""
    days = daily_steps(device_landing(spark, tables_dir, ("steps",)))
    return days.groupBy("recorded_date").agg(
        F.count("steps_day").alias("wearers"),
        F.percentile_approx("steps_day", 0.5, accuracy).cast("bigint").alias("p50_steps"),
        F.percentile_approx("steps_day", 0.9, accuracy).cast("bigint").alias("p90_steps"),
    )


def active_wearers_daily_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct wearers with a good body loaded, per load date."""
    landing = device_landing(spark, tables_dir, RECORD_TYPES)
    good = parse_bodies(landing, RECORD_TYPES, light=True).filter("good")
    bodies = good.groupBy(*BODY_KEYS).agg(F.any_value("load_date").alias("load_date"), F.any_value("subject_id").alias("subject_id"))
    return bodies.groupBy("load_date").agg(
        F.approx_count_distinct("subject_id", rsd).alias("active_wearers"),
        F.count(F.lit(1)).alias("bodies"),
    )


def heartrate_median_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median heart rate per wearer and day (latest good load), the lower of the middle two.

    A body holds all samples of its day, so each row finds its own median, and
    no samples have to be kept per group.
    """
    values = F.array_compact(F.transform("dataset", lambda s: s["value"].cast("double")))
    # Inside a one-row array, the values are sorted once for both uses.
    middle = F.transform(F.array(F.sort_array(values)), lambda v: F.get(v, (F.ceil(F.size(v) / 2) - 1).cast("int")))
    rows = latest_partials(
        device_landing(spark, tables_dir, ("heartrate",)), ("heartrate",), by_hour=False, of_body={"median_value": middle[0]}
    )
    return rows.filter(F.col("bpm_n") > 0).select(
        "subject_id",
        "recorded_date",
        F.col("bpm_n").cast("bigint").alias("samples"),
        F.col("median_value").cast("int").alias("median_bpm"),
    )
