"""Parsing and classification of stored device response bodies.

One ``from_json`` call per body against a declared schema yields everything
the jobs need: whether the text is JSON at all (the corrupt-record field),
whether the service answered with an error, the recorded day, the intraday
samples and the sleep logs. Later projections only pick fields of that one
parsed struct, so a body is parsed once per scan.

Rows of ``device_landing`` that agree in ``(run_id, record_type)`` are copies
of one stored body, so that pair is the body's identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearspark.functions.columns import to_date_safe
from wearspark.functions.schemas import (
    ACTIVITY_RESOURCES,
    CORRUPT,
    EXACT,
    SLEEP_BODY,
)

BODY_KEYS = ("run_id", "record_type")
LANDING_KEYS = ("run_id", "subject_id", "record_type", "load_timestamp", "load_date")

# One intraday sample, whatever the activity type.
SAMPLE = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("value", EXACT),
        T.StructField("mets", T.DecimalType(18, 0)),
    ]
)


# Only what finding active minutes needs.
LEVEL_SAMPLE = T.StructType([T.StructField("time", T.StringType()), T.StructField("level", T.IntegerType())])

# Only what counting and dating bodies needs: sample times and log days.
LIGHT_SAMPLE = T.StructType([T.StructField("time", T.StringType())])
LIGHT_SLEEP = [
    T.StructField(
        "sleep",
        T.ArrayType(T.StructType([T.StructField("dateOfSleep", T.StringType()), T.StructField("logId", T.StringType())])),
    ),
]


def _activity_fields(record_type: str, daily_total: bool, sample: T.StructType) -> list[T.StructField]:
    r = ACTIVITY_RESOURCES[record_type]
    daily = [T.StructField("dateTime", T.StringType())]
    if daily_total and record_type != "heartrate":
        daily.append(T.StructField("value", T.DecimalType(38, 10)))
    return [
        T.StructField(f"activities-{r}", T.ArrayType(T.StructType(daily))),
        T.StructField(f"activities-{r}-intraday", T.StructType([T.StructField("dataset", T.ArrayType(sample))])),
    ]


def body_schema(
    record_types: tuple[str, ...], daily_total: bool = False, light: bool = False, sample: T.StructType = SAMPLE
) -> T.StructType:
    """One schema covering the bodies of all ``record_types``, with ``sample`` as the fields read of each sample.

    ``light`` keeps only sample times and log days, for jobs that classify,
    date or count bodies without reading their values.
    """
    fields: list[T.StructField] = []
    for t in record_types:
        if t == "sleep":
            fields += LIGHT_SLEEP if light else [f for f in SLEEP_BODY.fields if f.name in ("sleep", "summary")]
        else:
            fields += _activity_fields(t, daily_total, LIGHT_SAMPLE if light else sample)
    fields += [T.StructField("errors", T.StringType()), T.StructField(CORRUPT, T.StringType())]
    return T.StructType(fields)


def _by_type(record_types: tuple[str, ...], pick) -> Column:
    """CASE record_type WHEN t THEN pick(t) ... END over the given types."""
    out = None
    for t in record_types:
        expr = pick(t)
        if expr is None:
            continue
        out = F.when(F.col("record_type") == t, expr) if out is None else out.when(F.col("record_type") == t, expr)
    return out if out is not None else F.lit(None)


def parse_bodies(
    landing: DataFrame,
    record_types: tuple[str, ...],
    daily_total: bool = False,
    light: bool = False,
    keep_text: bool = False,
    sample: T.StructType = SAMPLE,
) -> DataFrame:
    """Parse each landing row of ``record_types`` once.

    Output: the landing keys plus
    ``parses`` (the text is a JSON object), ``good`` (parses and has no
    top-level ``errors`` member), ``day_text`` / ``recorded_date`` (the
    activity day ``activities-R[0].dateTime`` or the sleep day
    ``sleep[0].dateOfSleep``), ``dataset`` (intraday samples; NULL for sleep),
    ``daily_total`` (activity daily value, when asked for), ``sleep`` (the
    array of logs) and ``day_summary`` (sleep day totals).
    """
    schema = body_schema(record_types, daily_total, light, sample)
    rows = landing.filter(F.col("record_type").isin(list(record_types)))
    parse = F.from_json("load_json", schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    # The parse sits inside a one-row generator: filters on its fields can
    # not be pushed beneath a generator, so the optimizer never copies the
    # parse into a pushed-down predicate and each body is parsed exactly once.
    text = ("load_json",) if keep_text else ()
    parsed = rows.select(*LANDING_KEYS, *text, F.inline_outer(F.array(F.struct(parse.alias("b")))))
    b = F.col("b")
    parses = b.isNotNull() & b[CORRUPT].isNull()
    activity = tuple(t for t in record_types if t != "sleep")

    def day(t: str) -> Column:
        if t == "sleep":
            return F.get(b["sleep"], 0)["dateOfSleep"]
        return F.get(b[f"activities-{ACTIVITY_RESOURCES[t]}"], 0)["dateTime"]

    def dataset(t: str) -> Column | None:
        if t == "sleep":
            return None
        return b[f"activities-{ACTIVITY_RESOURCES[t]}-intraday"]["dataset"]

    def total(t: str) -> Column | None:
        if t in ("sleep", "heartrate"):
            return None
        return F.get(b[f"activities-{ACTIVITY_RESOURCES[t]}"], 0)["value"]

    cols = [
        *LANDING_KEYS,
        *text,
        parses.alias("parses"),
        (parses & b["errors"].isNull()).alias("good"),
        _by_type(record_types, day).alias("day_text"),
    ]
    if activity:
        cols.append(_by_type(activity, dataset).alias("dataset"))
        if daily_total:
            cols.append(_by_type(activity, total).cast("decimal(38,10)").alias("daily_total"))
    if "sleep" in record_types:
        summary = F.lit(None) if light else b["summary"]
        cols += [b["sleep"].alias("sleep"), summary.alias("day_summary")]
    out = parsed.select(*cols)
    return out.withColumn("recorded_date", to_date_safe("day_text"))


def copy_counts(landing: DataFrame, record_types: tuple[str, ...]) -> DataFrame:
    """``(run_id, record_type, copies)`` for bodies stored more than once.

    Reads only the two key columns (no body text), so it is cheap; exact
    copies are rare, and the join that uses this result lets adaptive
    execution broadcast it when its measured size is small.
    """
    return (
        landing.filter(F.col("record_type").isin(list(record_types)))
        .groupBy(*BODY_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def with_copies(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach ``copies`` (1 unless the body was stored several times)."""
    return df.join(counts, list(BODY_KEYS), "left").withColumn("copies", F.coalesce(F.col("copies"), F.lit(1)))


def without_copies(landing: DataFrame, record_types: tuple[str, ...]) -> DataFrame:
    """Each stored body of ``record_types`` once.

    Bodies are compared by their keys. Only the keys of those stored more than
    once are sent to all tasks, and only these bodies move; all others, and so
    nearly all text, stay where they are read.
    """
    landing = landing.filter(F.col("record_type").isin(list(record_types)))
    copied = F.broadcast(copy_counts(landing, record_types).select(*BODY_KEYS))
    once = landing.join(copied, list(BODY_KEYS), "left_anti")
    return once.unionByName(landing.join(copied, list(BODY_KEYS), "left_semi").dropDuplicates(list(BODY_KEYS)))


def apart_by_type(landing: DataFrame, path: str) -> DataFrame:
    """The bodies stored anew under ``path``, each record type in a folder of its own, so that jobs on one type read no other text."""
    landing.write.partitionBy("record_type").option("compression", "zstd").parquet(path)
    return landing.sparkSession.read.schema(landing.schema).parquet(path)
