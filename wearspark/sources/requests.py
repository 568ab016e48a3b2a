"""Device request planning: load dates, request paths and token checks.

A fetch run asks the device service for a list of record types for one
day. The plan is a table operation over the runs and the wearers: it
resolves the day, builds each request path and accepts or rejects each
request, so that thousands of wearers are planned in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearspark.functions.columns import local_date, to_date_safe
from wearspark.functions.schemas import RECORD_TYPES

# Request path of each record type, with {D} the day as YYYY-MM-DD.
REQUEST_PATHS = {
    "sleep": "/1.2/user/-/sleep/date/{D}.json",
    "steps": "/1/user/-/activities/steps/date/{D}/1d.json",
    "calories": "/1/user/-/activities/calories/date/{D}/1d.json",
    "distance": "/1/user/-/activities/distance/date/{D}/1d.json",
    "sedentary": "/1/user/-/activities/minutesSedentary/date/{D}/1d.json",
    "heartrate": "/1/user/-/activities/heart/date/{D}/1d.json",
}

OK = "ok"
EXPIRED = "access_token_expired"
INVALID = "invalid_record_type"
SKIPPED = "skipped"


def request_path(record_type: Column, day: Column) -> Column:
    """The service path for ``record_type`` on ``day`` (NULL for unknown types)."""
    text = F.date_format(day, "yyyy-MM-dd")
    out = None
    for t, template in REQUEST_PATHS.items():
        head, tail = template.split("{D}")
        path = F.concat(F.lit(head), text, F.lit(tail))
        out = F.when(record_type == t, path) if out is None else out.when(record_type == t, path)
    return out


def token_expired(as_of: Column, expires_on_text: Column) -> Column:
    """Access is refused once the local date of ``as_of`` is past the expiry date.

    A missing expiry (no wearer row) counts as expired.
    """
    expires = to_date_safe(expires_on_text)
    return F.coalesce(local_date(as_of) > expires, F.lit(True))


def load_date(manual_date: Column, triggered_at: Column) -> Column:
    """The day a run asks for: its manual date, else yesterday in local time."""
    return F.coalesce(to_date_safe(manual_date), F.date_sub(local_date(triggered_at), 1))


def plan_requests(runs: DataFrame, wearers: DataFrame) -> DataFrame:
    """Resolve, build and check every requested record type of every run."""
    w = wearers.select("subject_id", "token_expires_on")
    known = F.array(*[F.lit(t) for t in RECORD_TYPES])
    # 1-based position of the run's first unknown type, 0 if there is none.
    first_unknown = F.array_position(
        F.transform("record_types", lambda t: ~F.coalesce(F.array_contains(known, t), F.lit(False))), True
    )
    rows = runs.join(w, "subject_id", "left").select(
        "run_id",
        "subject_id",
        load_date(F.col("manual_date"), F.col("triggered_at")).alias("load_date"),
        token_expired(F.col("triggered_at"), F.col("token_expires_on")).alias("expired"),
        first_unknown.alias("first_unknown"),
        F.posexplode("record_types").alias("position", "record_type"),
    )
    after_unknown = (F.col("first_unknown") > 0) & (F.col("position") + 1 > F.col("first_unknown"))
    status = (
        F.when(F.col("expired"), F.lit(EXPIRED))
        .when(after_unknown, F.lit(SKIPPED))
        .when(~F.coalesce(F.array_contains(known, F.col("record_type")), F.lit(False)), F.lit(INVALID))
        .otherwise(F.lit(OK))
    )
    return rows.select(
        "run_id",
        F.col("position").cast("int").alias("position"),
        "subject_id",
        "record_type",
        "load_date",
        status.alias("status"),
    ).withColumn("path", F.when(F.col("status") == OK, request_path(F.col("record_type"), F.col("load_date"))))


def backfill_requests(wearers: DataFrame, from_date: str, to_date: str, as_of: str) -> DataFrame:
    """Every wearer, every day of [from_date, to_date], all six record types.

    ``as_of`` is a UTC instant; the token check uses its local date. A
    reversed range plans nothing.
    """
    start, end = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    types = F.array(*[F.lit(t) for t in RECORD_TYPES])
    expired = token_expired(F.lit(as_of).cast("timestamp"), F.col("token_expires_on"))
    rows = wearers.select("subject_id", expired.alias("expired"), F.explode(days).alias("load_date")).select(
        "subject_id", "expired", "load_date", F.posexplode(types).alias("position", "record_type")
    )
    status = F.when(F.col("expired"), F.lit(EXPIRED)).otherwise(F.lit(OK))
    return rows.select(
        "subject_id",
        "load_date",
        F.col("position").cast("int").alias("position"),
        "record_type",
        status.alias("status"),
        F.when(status == OK, request_path(F.col("record_type"), F.col("load_date"))).alias("path"),
    )
