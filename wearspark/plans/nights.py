"""What nights look like besides their totals: how regular they are, and the heart rate in each sleep stage.

Logs and stages are a few per day, so they are compared inside a row. Rows are
grouped by wearer and day, and no group grows with a wearer's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.functions.columns import round_half_up_ratio, wall_clock
from wearspark.operators.latest import DAY_KEY, keep_latest, latest_row
from wearspark.plans.sleep import latest_first_logs, segments_of
from wearspark.sources.landing import BODY_KEYS, parse_bodies
from wearspark.sources.tables import device_landing

SECOND = 1_000_000
DAY = 86_400 * SECOND


def _in_day(time: Column, day: Column) -> Column:
    """Microseconds of ``time`` since the start of ``day``, kept within the day."""
    since = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), time)
    return F.greatest(F.lit(0), F.least(F.lit(DAY), since)).cast("bigint")


def _days(start: Column, end: Column) -> Column:
    """The days that [start, end) touches, none if it is empty or a time is missing."""
    last = F.timestamp_add("MICROSECOND", F.lit(-1), end)
    return F.when(end > start, F.sequence(start.cast("date"), last.cast("date")))


def _differing(a: Column, b: Column) -> Column:
    """How long only one of two lists of spans covers the time; spans of a list may overlap."""
    ends = F.concat(*(F.transform(x, lambda s: s[end]) for x in (a, b) for end in ("start", "end")))

    def covered(by: Column, at: Column) -> Column:
        return F.exists(by, lambda s: (s["start"] <= at) & (at < s["end"]))

    def differing(cuts: Column) -> Column:
        lengths = F.transform(cuts, lambda at, i: F.when(covered(a, at) != covered(b, at), F.get(cuts, i + 1) - at).otherwise(0))
        return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, x: total + x)

    # The array of one names the cuts, so that they are sorted once.
    return F.transform(F.array(F.array_sort(F.array_distinct(ends))), differing)[0]


def regularity_of(landing: DataFrame) -> DataFrame:
    """How alike each wearer's neighbouring days are: ``subject_id``, ``pairs`` and ``regularity``.

    A day is known if the latest good bodies hold its own date and the next
    one, to which its late evening belongs. Known days that follow each other
    in the calendar form a pair. 100 means the same hours of sleep every day,
    and -100 the opposite hours. Wearers without a pair have no row.
    """
    bodies = parse_bodies(landing, ("sleep",)).filter(F.col("good") & (F.size("sleep") > 0))
    spans = F.transform("sleep", lambda x: F.struct(wall_clock(x["startTime"]).alias("start"), wall_clock(x["endTime"]).alias("end")))
    rows = bodies.select(*BODY_KEYS, "subject_id", "load_timestamp", "recorded_date", spans.alias("spans"))
    nights = latest_row(rows, ("subject_id", "recorded_date"), [F.desc("load_timestamp"), F.desc("run_id")])

    # A pair is named by its first day. It needs the dates of three bodies, and the sleep of two days.
    def entry(pair: Column, second: Column, start: Column, end: Column) -> Column:
        span = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))
        return F.struct(pair.alias("pair"), second.cast("boolean").alias("second"), span.alias("span"))

    nothing = F.lit(None)
    dates = F.array(*(entry(F.date_sub("recorded_date", k), nothing, nothing, nothing) for k in range(3)))

    def of_day(s: Column, day: Column) -> Column:
        return F.array(*(entry(F.date_sub(day, k), F.lit(k), _in_day(s["start"], day), _in_day(s["end"], day)) for k in range(2)))

    valid = F.filter("spans", lambda s: s["end"] > s["start"])
    asleep = F.flatten(F.flatten(F.transform(valid, lambda s: F.transform(_days(s["start"], s["end"]), lambda day: of_day(s, day)))))
    found = nights.select("subject_id", F.inline(F.concat(dates, asleep))).filter("pair is not null")
    pairs = found.groupBy("subject_id", "pair").agg(
        F.count_if(F.col("second").isNull()).alias("dates"),
        F.collect_list(F.when(~F.col("second"), F.col("span"))).alias("a"),
        F.collect_list(F.when(F.col("second"), F.col("span"))).alias("b"),
    )
    compared = pairs.filter("dates = 3").select("subject_id", _differing(F.col("a"), F.col("b")).alias("differing"))
    share = 1 - F.sum("differing") / (F.count("*") * F.lit(float(DAY)))
    return compared.groupBy("subject_id").agg(F.count("*").alias("pairs"), (200 * share - 100).alias("regularity"))


def sleep_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regular each wearer's sleeping hours are from day to day, from -100 to 100."""
    return regularity_of(device_landing(spark, tables_dir, ("sleep",)))


def heartrate_in_stages(landing: DataFrame) -> DataFrame:
    """Heart rate per wearer, night and stage level, from the latest good bodies.

    A sample counts once per level, even where stages overlap. Levels without
    a sample have no row.
    """
    segments = segments_of(latest_first_logs(parse_bodies(landing, ("sleep",))), extra=("recorded_date",))
    days = segments.select("*", F.explode(_days(F.col("start_time"), F.col("end_time"))).alias("day"))
    span = F.struct(_in_day(F.col("start_time"), F.col("day")).alias("start"), _in_day(F.col("end_time"), F.col("day")).alias("end"))
    night = F.col("recorded_date").alias("night")
    stages = days.groupBy("subject_id", night, "level", F.col("day").alias("recorded_date")).agg(
        F.collect_list(span).alias("spans"), F.min(span["start"]).alias("first"), F.max(span["end"]).alias("last")
    )

    def second(clock: Column) -> Column:
        hour, minute, rest = (F.substring(clock, k, 2).try_cast("bigint") for k in (1, 4, 7))
        return ((hour * 60 + minute) * 60 + rest) * SECOND

    beats = F.transform(F.filter("dataset", lambda s: s["value"].isNotNull()), lambda s: F.struct(second(s["time"]).alias("at"), s["value"].alias("value")))
    bodies = parse_bodies(landing, ("heartrate",)).filter(F.col("good") & F.col("recorded_date").isNotNull())
    bodies = bodies.select(*BODY_KEYS, "subject_id", "recorded_date", "load_timestamp", beats.alias("beats"))
    asleep = F.filter("beats", lambda s: s["at"].between(F.col("first"), F.col("last")))
    inside = F.filter(asleep, lambda s: F.exists("spans", lambda x: (x["start"] <= s["at"]) & (s["at"] < x["end"])))
    rows = bodies.join(stages, ["subject_id", "recorded_date"])
    rows = rows.select(*BODY_KEYS, "subject_id", "recorded_date", "load_timestamp", "night", "level", F.transform(inside, lambda s: s["value"]).alias("v"))
    total = F.aggregate("v", F.lit(0).cast("decimal(38,18)"), lambda t, x: (t + x).cast("decimal(38,18)"))
    parts = rows.select("*", F.size("v").alias("n"), total.alias("total"), F.array_min("v").alias("low"), F.array_max("v").alias("high")).drop("v")
    latest = keep_latest(parts, (*DAY_KEY, "night", "level")).dropDuplicates([*DAY_KEY, "night", "level"]).filter("n > 0")
    sums = latest.groupBy("subject_id", F.col("night").alias("recorded_date"), "level").agg(
        F.sum("n").alias("samples"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    return sums.select(
        "subject_id",
        "recorded_date",
        "level",
        "samples",
        round_half_up_ratio("total", "samples", 2, 20).alias("avg_heartrate"),
        F.col("low").cast("decimal(20,8)").alias("min_heartrate"),
        F.col("high").cast("decimal(20,8)").alias("max_heartrate"),
    )


def heartrate_by_sleep_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart rate in each sleep stage of each night."""
    return heartrate_in_stages(device_landing(spark, tables_dir, ("sleep", "heartrate")))
