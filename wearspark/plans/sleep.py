"""Sleep jobs: stage timelines, hourly stage minutes and nightly summaries.

Only ``sleep[0]`` of a body is used unless a job says otherwise (the first
log, even when it is a nap). Bodies stored more than once count once: each
body is first reduced to its own small result (its first log, or its summary
row), then one row per body identity ``(run_id, record_type)`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.functions.columns import int_div, wall_clock
from wearspark.functions.schemas import SLEEP_LEVELS
from wearspark.operators.intervals import (
    as_intervals,
    contained_wakes,
    contains,
    exact_shares,
    overlay,
    two_part_shares,
)
from wearspark.operators.latest import latest_row
from wearspark.sources.landing import BODY_KEYS, parse_bodies
from wearspark.sources.tables import device_landing

LOG_KEY = ("subject_id", "load_timestamp", "log_id")


def _sleep_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bodies(device_landing(spark, tables_dir, ("sleep",)), ("sleep",))


def first_logs(bodies: DataFrame, good_only: bool = False) -> DataFrame:
    """One row per distinct sleep body that parses and has a ``sleep[0]``.

    Columns: body identity, ``subject_id``, ``load_timestamp``, ``log_id``,
    ``stages`` and ``wakes`` (interval arrays), ``log`` (the raw first log)
    and ``day_summary``.
    """
    cond = F.col("parses") if not good_only else F.col("good")
    rows = bodies.filter(cond).select(
        *BODY_KEYS,
        "subject_id",
        "load_timestamp",
        F.get("sleep", 0).alias("log"),
        "day_summary",
    ).filter(F.col("log").isNotNull())
    one = rows.groupBy(*BODY_KEYS).agg(
        *[F.any_value(c).alias(c) for c in ("subject_id", "load_timestamp", "log", "day_summary")]
    )
    return _with_intervals(one)


def all_logs(bodies: DataFrame) -> DataFrame:
    """One row per log of every distinct parseable sleep body (naps too)."""
    rows = bodies.filter("parses").select(*BODY_KEYS, "subject_id", "load_timestamp", "sleep")
    one = rows.groupBy(*BODY_KEYS).agg(
        F.any_value("subject_id").alias("subject_id"),
        F.any_value("load_timestamp").alias("load_timestamp"),
        F.any_value("sleep").alias("sleep"),
    )
    logs = one.select(*BODY_KEYS, "subject_id", "load_timestamp", F.explode("sleep").alias("log"))
    return _with_intervals(logs.withColumn("day_summary", F.lit(None)))


def _with_intervals(df: DataFrame) -> DataFrame:
    log = F.col("log")
    return df.select(
        "*",
        log["logId"].alias("log_id"),
        as_intervals(log["levels"]["data"]).alias("stages"),
        as_intervals(log["levels"]["shortData"]).alias("wakes"),
    )


def segments_of(logs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rebuilt timeline: one row per piece of each log's stages."""
    pieces = logs.select(*BODY_KEYS, *LOG_KEY, *extra, F.explode(overlay("stages", "wakes")).alias("p"))
    return pieces.select(
        *BODY_KEYS,
        *LOG_KEY,
        *extra,
        F.col("p.level").alias("level"),
        F.col("p.start").alias("start_time"),
        F.col("p.end").alias("end_time"),
    )


def sleep_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each night's sleep-stage timeline with short wakes cut into stages."""
    segs = segments_of(first_logs(_sleep_bodies(spark, tables_dir)))
    return segs.select(*LOG_KEY, "level", "start_time", "end_time")


def sleep_segments_all_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline of every log of a day, naps included."""
    logs = all_logs(_sleep_bodies(spark, tables_dir))
    logs = logs.withColumn("is_main_sleep", F.col("log")["isMainSleep"].try_cast("boolean"))
    segs = segments_of(logs, extra=("is_main_sleep",))
    return segs.select(*LOG_KEY, "level", "start_time", "end_time", "is_main_sleep")


def wake_stage_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage paired with the wakes it wholly contains (or none)."""
    logs = first_logs(_sleep_bodies(spark, tables_dir))
    stages = logs.select(*LOG_KEY, "wakes", F.explode("stages").alias("s"))
    pairs = stages.select(*LOG_KEY, "s", F.explode_outer(contained_wakes(F.col("s"), F.coalesce("wakes", F.array()))).alias("w"))
    return pairs.select(
        *LOG_KEY,
        F.col("s.level").alias("stage_level"),
        F.col("s.start").alias("stage_start"),
        F.col("s.end").alias("stage_end"),
        F.col("w.start").alias("wake_start"),
        F.col("w.end").alias("wake_end"),
    )


def orphan_wakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short wakes that no single stage contains."""
    logs = first_logs(_sleep_bodies(spark, tables_dir))
    wakes = logs.select(*LOG_KEY, F.coalesce("stages", F.array()).alias("stages"), F.explode("wakes").alias("w"))
    w = F.col("w")
    overlapped = F.size(
        F.filter("stages", lambda s: F.least(s["end"], w["end"]) > F.greatest(s["start"], w["start"]))
    )
    return wakes.filter(~F.exists("stages", lambda s: contains(s, w))).select(
        *LOG_KEY,
        w["start"].alias("wake_start"),
        w["end"].alias("wake_end"),
        w["seconds"].cast("int").alias("seconds"),
        overlapped.cast("int").alias("stages_overlapped"),
    )


# ------------------------------------------------------------ hourly split


def _pivot_levels(shares: DataFrame, keys: list[str], levels=SLEEP_LEVELS, scale: float = 1.0) -> DataFrame:
    """Seconds per stage level and key; levels absent from a group give 0."""
    def level_sum(level: str) -> Column:
        x = F.sum(F.when(F.col("level") == level, F.col("seconds")).otherwise(F.lit(0.0)))
        return x / F.lit(scale) if scale != 1.0 else x

    return shares.groupBy(*keys).agg(*[level_sum(lv).alias(f"level_{lv}") for lv in levels])


def hour_shares(segs: DataFrame, exact: bool = False) -> DataFrame:
    shares = exact_shares if exact else two_part_shares
    rows = segs.select("*", F.explode(shares(F.col("start_time"), F.col("end_time"))).alias("h"))
    return rows.select("*", F.col("h.recorded_time").alias("recorded_time"), F.col("h.seconds").alias("seconds")).drop("h")


def sleep_hourly_seconds_of(segs: DataFrame, exact: bool = False) -> DataFrame:
    # The body identity leads the key so the aggregation reuses the
    # partitioning of the per-body de-duplication.
    keys = [*BODY_KEYS, *LOG_KEY, "recorded_time"]
    out = _pivot_levels(hour_shares(segs, exact), keys)
    return out.select(*LOG_KEY, "recorded_time", *[f"level_{lv}" for lv in SLEEP_LEVELS])


def sleep_hourly_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per stage level per hour end, log and load (two-part split)."""
    return sleep_hourly_seconds_of(segments_of(first_logs(_sleep_bodies(spark, tables_dir))))


def sleep_hourly_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per stage level per hour end by true overlap with each hour."""
    return sleep_hourly_seconds_of(segments_of(first_logs(_sleep_bodies(spark, tables_dir))), exact=True)


def minutes_of(hourly_seconds: DataFrame) -> DataFrame:
    return hourly_seconds.select(
        "subject_id",
        "recorded_time",
        *[(F.col(f"level_{lv}") / F.lit(60.0)).alias(lv) for lv in SLEEP_LEVELS],
    )


def sleep_hourly_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly sleep fact table: minutes per level per wearer and hour end."""
    return minutes_of(sleep_hourly_seconds(spark, tables_dir))


def sleep_hourly_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly stage minutes from the latest good load of each night only."""
    logs = latest_first_logs(_sleep_bodies(spark, tables_dir))
    secs = _pivot_levels(hour_shares(segments_of(logs)), ["subject_id", "recorded_time", "log_id"])
    return secs.select(
        "subject_id",
        "recorded_time",
        "log_id",
        *[(F.col(f"level_{lv}") / F.lit(60.0)).alias(lv) for lv in SLEEP_LEVELS],
    )


def latest_first_logs(bodies: DataFrame) -> DataFrame:
    """``sleep[0]`` of the latest good non-empty body per wearer and night."""
    rows = bodies.filter(F.col("good") & (F.size("sleep") > 0)).select(
        *BODY_KEYS, "subject_id", "load_timestamp", F.get("sleep", 0).alias("log"), "day_summary",
        F.col("recorded_date"),
    )
    # Copies of the winning body tie on (load_timestamp, run_id); any one will do.
    kept = latest_row(rows, ("subject_id", "recorded_date"), [F.desc("load_timestamp"), F.desc("run_id")])
    return _with_intervals(kept)


# --------------------------------------------------------------- summaries

_RAW_FIELDS = (
    ("duration", "duration"),
    ("efficiency", "efficiency"),
    ("end_time", "endTime"),
    ("is_main_sleep", "isMainSleep"),
    ("log_id", "logId"),
    ("minutes_after_wakeup", "minutesAfterWakeup"),
    ("minutes_asleep", "minutesAsleep"),
    ("minutes_awake", "minutesAwake"),
    ("minutes_to_fall_asleep", "minutesToFallAsleep"),
    ("start_time", "startTime"),
    ("time_in_bed", "timeInBed"),
)
_DAY_FIELDS = (
    ("total_minutes_asleep", "totalMinutesAsleep"),
    ("total_sleep_records", "totalSleepRecords"),
    ("total_time_in_bed", "totalTimeInBed"),
)


def summary_raw_of(bodies: DataFrame) -> DataFrame:
    """One text row per distinct parseable sleep body (first log + day totals)."""
    log = F.get("sleep", 0)
    rows = bodies.filter("parses").select(
        *BODY_KEYS,
        "subject_id",
        "load_timestamp",
        F.col("recorded_date").alias("date_of_sleep"),
        *[log[src].alias(name) for name, src in _RAW_FIELDS],
        *[F.col("day_summary")[src].alias(name) for name, src in _DAY_FIELDS],
    )
    values = [c for c in rows.columns if c not in BODY_KEYS]
    return rows.groupBy(*BODY_KEYS).agg(*[F.any_value(c).alias(c) for c in values])


def sleep_summary_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored sleep body flattened into one row of text fields."""
    raw = summary_raw_of(_sleep_bodies(spark, tables_dir))
    cols = ["subject_id", "run_id", "load_timestamp", "date_of_sleep"]
    cols += [n for n, _ in _RAW_FIELDS] + [n for n, _ in _DAY_FIELDS]
    return raw.select(*cols)


def typed_summary(raw: DataFrame) -> list[Column]:
    """Typed nightly summary columns from the text fields of a raw row."""
    def small(c: str) -> Column:
        return F.col(c).try_cast("smallint")

    return [
        F.col("date_of_sleep").alias("recorded_date"),
        int_div(F.col("duration").try_cast("bigint"), F.lit(60000)).cast("int").alias("duration"),
        small("efficiency").alias("efficiency"),
        wall_clock("end_time").alias("sleep_end_time"),
        F.col("is_main_sleep").try_cast("boolean").alias("is_main_sleep"),
        small("minutes_after_wakeup").alias("minutes_after_wakeup"),
        small("minutes_asleep").alias("minutes_asleep"),
        small("minutes_awake").alias("minutes_awake"),
        small("minutes_to_fall_asleep").alias("minutes_to_fall_asleep"),
        wall_clock("start_time").alias("sleep_start_time"),
        small("time_in_bed").alias("minutes_in_bed"),
        small("total_minutes_asleep").alias("total_minutes_asleep"),
        small("total_sleep_records").alias("total_sleep_records"),
        small("total_time_in_bed").alias("total_time_in_bed"),
    ]


def sleep_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly sleep summary fact table: one typed row per sleep body."""
    raw = summary_raw_of(_sleep_bodies(spark, tables_dir))
    return raw.select("subject_id", *typed_summary(raw))


def sleep_daily_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed summary per wearer and night from its latest good load."""
    bodies = _sleep_bodies(spark, tables_dir).filter(F.col("good") & (F.size("sleep") > 0))
    log = F.get("sleep", 0)
    rows = bodies.select(
        *BODY_KEYS,
        "subject_id",
        "load_timestamp",
        F.col("recorded_date").alias("date_of_sleep"),
        *[log[src].alias(name) for name, src in _RAW_FIELDS],
        *[F.col("day_summary")[src].alias(name) for name, src in _DAY_FIELDS],
    )
    kept = latest_row(rows, ("subject_id", "date_of_sleep"), [F.desc("load_timestamp"), F.desc("run_id")])
    return kept.select(
        "subject_id",
        *typed_summary(kept),
        F.col("log_id"),
        "load_timestamp",
    )


def sleep_stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time per stage level three ways: device summary, raw stages, timeline."""
    logs = first_logs(_sleep_bodies(spark, tables_dir))
    pieces = overlay("stages", "wakes")
    order = ("light", "deep", "rem", "wake")

    def per_level(level: str) -> Column:
        data = F.aggregate(
            F.filter(F.coalesce("stages", F.array()), lambda s: s["level"] == level),
            F.lit(0).cast("bigint"),
            lambda acc, s: acc + F.coalesce(s["seconds"], F.lit(0)),
        )
        seg = F.aggregate(
            F.filter(pieces, lambda p: p["level"] == level),
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + F.coalesce(F.timestamp_diff("SECOND", p["start"], p["end"]), F.lit(0)),
        )
        summary = F.col("log")["levels"]["summary"][level]["minutes"].try_cast("int")
        return F.struct(
            F.lit(level).alias("level"),
            summary.alias("summary_minutes"),
            data.alias("data_seconds"),
            seg.alias("segment_seconds"),
        )

    rows = logs.select(*LOG_KEY, F.explode(F.array(*[per_level(lv) for lv in order])).alias("r"))
    return rows.select(*LOG_KEY, "r.*")
