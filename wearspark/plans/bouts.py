"""Bouts of activity: unbroken runs of active minutes, and what the wearer did in them.

A day's minutes come in one body, so runs within a day are found inside the
row. Only these few runs per day are then compared with one another, to join
those that go on over midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearspark.functions.columns import epoch_ntz, round_half_up_ratio
from wearspark.operators.latest import DAY_KEY, keep_latest
from wearspark.sources.landing import BODY_KEYS, LEVEL_SAMPLE, parse_bodies
from wearspark.sources.tables import device_landing

MEASURED = ("steps", "distance", "calories", "heartrate")
DAY_MINUTES = 1440
#: The least length of a bout, in minutes.
SHORTEST = 10


def _minute(clock: Column) -> Column:
    """Minute of the day of ``HH:MM:SS``."""
    return F.substring(clock, 1, 2).try_cast("int") * 60 + F.substring(clock, 4, 2).try_cast("int")


def _day_number() -> Column:
    return F.unix_date("recorded_date").cast("bigint")


def _dated(landing: DataFrame, types: tuple[str, ...], **options) -> DataFrame:
    return parse_bodies(landing, types, **options).filter(F.col("good") & F.col("recorded_date").isNotNull())


def find_bouts(landing: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of active minutes of each wearer: ``subject_id``, ``start`` and ``end``, in minutes since 1970; both ends belong to the run."""
    active = F.transform(F.filter("dataset", lambda s: s["level"] >= 1), lambda s: _minute(s["time"]))
    days = _dated(landing, ("calories",), sample=LEVEL_SAMPLE).select(
        *BODY_KEYS, "subject_id", "recorded_date", "load_timestamp", F.array_sort(F.array_distinct(F.array_compact(active))).alias("m")
    )
    m = F.col("m")
    starts = F.filter(m, lambda x, i: F.coalesce(F.get(m, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(m, lambda x, i: F.coalesce(F.get(m, i + 1) != x + 1, F.lit(True)))
    runs = keep_latest(days.withColumn("runs", F.arrays_zip(starts.alias("a"), ends.alias("b"))).drop("m")).dropDuplicates(list(BODY_KEYS))
    since = _day_number() * DAY_MINUTES
    pieces = runs.select("subject_id", since.alias("since"), F.inline("runs")).select(
        "subject_id", (F.col("since") + F.col("a")).alias("start"), (F.col("since") + F.col("b")).alias("end")
    )
    wearer = Window.partitionBy("subject_id").orderBy("start")
    apart = F.coalesce(F.lag("end").over(wearer) < F.col("start") - 1, F.lit(True))
    joined = pieces.withColumn("apart", apart.cast("int")).withColumn("bout", F.sum("apart").over(wearer))
    bouts = joined.groupBy("subject_id", "bout").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return bouts.filter(F.col("end") - F.col("start") + 1 >= shortest).select("subject_id", "start", "end")


def measure_bouts(landing: DataFrame, bouts: DataFrame) -> DataFrame:
    """Add what the samples in each bout's minutes sum up to, from the latest body of each type and day."""
    days = F.explode(F.sequence(F.expr(f"start div {DAY_MINUTES}"), F.expr(f"end div {DAY_MINUTES}")))
    pieces = bouts.select("subject_id", "start", "end", days.alias("day")).select(
        "subject_id",
        "start",
        F.date_from_unix_date(F.col("day").cast("int")).alias("recorded_date"),
        (F.col("start") - F.col("day") * DAY_MINUTES).alias("first"),
        (F.col("end") - F.col("day") * DAY_MINUTES).alias("last"),
    )
    bodies = _dated(landing, MEASURED).select(*BODY_KEYS, "subject_id", "recorded_date", "load_timestamp", "dataset")
    inside = F.filter("dataset", lambda s: _minute(s["time"]).between(F.col("first"), F.col("last")) & s["value"].isNotNull())
    value = {"steps": lambda v: v.try_cast("bigint"), "calories": lambda v: F.round(v, 3)}
    kind = F.col("record_type")

    def measured(v: Column) -> Column:
        exact = "decimal(38,18)"
        steps, calories = value["steps"](v).cast(exact), value["calories"](v).cast(exact)
        return F.when(kind == "steps", steps).when(kind == "calories", calories).otherwise(v)

    total = F.aggregate("inside", F.lit(0).cast("decimal(38,18)"), lambda t, s: (t + measured(s["value"])).cast("decimal(38,18)"))
    rows = bodies.join(pieces, ["subject_id", "recorded_date"]).withColumn("inside", inside).drop("dataset")
    parts = rows.select(*BODY_KEYS, "subject_id", "recorded_date", "load_timestamp", "start", total.alias("total"), F.size("inside").alias("n"))
    latest = keep_latest(parts, (*DAY_KEY, "start")).dropDuplicates([*BODY_KEYS, "start"]).filter("n > 0")
    sums = latest.groupBy("subject_id", "start").agg(
        *[F.sum(F.when(kind == t, F.col("total"))).alias(t) for t in MEASURED], F.sum(F.when(kind == "heartrate", F.col("n"))).alias("beats")
    )
    return bouts.join(sums, ["subject_id", "start"], "left")


def activity_bouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of at least ten active minutes, with its steps, distance, calories and mean heart rate."""
    landing = device_landing(spark, tables_dir, MEASURED)
    rows = measure_bouts(landing, find_bouts(landing))
    return rows.select(
        "subject_id",
        F.timestamp_add("MINUTE", F.col("start"), epoch_ntz()).alias("start_time"),
        F.timestamp_add("MINUTE", F.col("end") + 1, epoch_ntz()).alias("end_time"),
        (F.col("end") - F.col("start") + 1).cast("int").alias("minutes"),
        F.col("steps").cast("bigint").alias("total_steps"),
        (F.round("distance", 5) * F.lit(1000)).cast("decimal(30,2)").alias("distance_meters"),
        F.round("calories", 2).cast("decimal(20,2)").alias("total_calories"),
        round_half_up_ratio("heartrate", "beats", 2, 20).alias("avg_heartrate"),
    )
