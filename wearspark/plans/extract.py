"""Extracts from the services that keep the wearers' data, through their recorded answers.

``device_answers`` holds what the device service answers to a request from some
instant on, and ``form_pages`` the pages in which the forms service lists
responses. The extracts ask them as they would ask the services: in requests at
a given time, and from page to page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.functions.columns import local_date
from wearspark.functions.schemas import RECORD_TYPES
from wearspark.operators.asof import as_of_join
from wearspark.operators.incremental import append_new, loaded, replace_table
from wearspark.plans.activity import missing_days_report
from wearspark.plans.ingest import classify
from wearspark.sources.landing import parse_bodies
from wearspark.sources.requests import OK, plan_requests, request_path, token_expired
from wearspark.sources.tables import new_workspace, read_table

# ---------------------------------------------------------- device service

# A busy or broken service is asked again after so many minutes, counted from the first request.
RETRY_MINUTES = (0, 15, 60, 240)
BUSY = (429, 503)
LANDING = ("run_id", "subject_id", "record_type", "load_timestamp", "load_date", "load_json")
LANDING_ORDER = ["record_type", "load_date", "subject_id"]


def ask_service(requests: DataFrame, answers: DataFrame, at: str, retries: tuple[int, ...] = RETRY_MINUTES) -> DataFrame:
    """Send requests (subject_id, path and others) at their time ``at``; busy answers are asked for again later.

    Adds ``attempts``, ``answered_at`` (time of the last attempt),
    ``status_code`` and ``answered_from``, which names the answer; the last two
    are null if the service has none. Bodies stay where they are.
    """
    given = answers.select("subject_id", F.col("request_path").alias("path"), "answered_from", "status_code")
    times = F.array(*[F.timestamp_add("MINUTE", F.lit(m), F.col(at)) for m in retries])
    tried = requests.select(F.struct("*").alias("request"), "subject_id", "path", F.posexplode(times).alias("attempt", "asked_at"))
    heard = as_of_join(tried, given, ["subject_id", "path"], "asked_at", "answered_from")
    # The first attempt that isn't turned away counts, else the last one.
    busy = F.coalesce(F.col("status_code").isin(*BUSY), F.lit(False))
    preference = F.when(busy, 2 * len(retries) - F.col("attempt")).otherwise(F.col("attempt"))
    best = heard.groupBy("request").agg(F.min_by(F.struct("attempt", "asked_at", "status_code", "answered_from"), preference).alias("a"))
    return best.select("request.*", (F.col("a.attempt") + 1).alias("attempts"), F.col("a.asked_at").alias("answered_at"), "a.status_code", "a.answered_from")


def with_body(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """Add the ``body`` of each request's answer."""
    bodies = answers.select("subject_id", F.col("request_path").alias("path"), "answered_from", "body")
    return asked.join(bodies, ["subject_id", "path", "answered_from"])


def outcome(status: Column) -> Column:
    """What became of a request: ``ok``, ``failed`` or ``no_answer`` if it was sent, else why it wasn't."""
    answered = F.when(F.col("status_code").isNull(), F.lit("no_answer")).when(F.col("status_code") == 200, F.lit(OK)).otherwise(F.lit("failed"))
    return F.when(status == OK, answered).otherwise(status)


def extract_device_data(spark: SparkSession, runs: DataFrame, wearers: DataFrame, answers: DataFrame, target: str) -> DataFrame:
    """Send the requests of all fetch runs, store the answered bodies under ``target``/landing, and report every request.

    Requests of a run follow one another by a second. A body is stored with the
    time of the attempt that got it. Repeating the extract, also after a stop,
    stores no body twice. Per planned request the report has its outcome, the
    number of attempts and the last status code.
    """
    sent_at = F.timestamp_add("SECOND", F.col("position"), F.col("triggered_at"))
    plan = plan_requests(runs, wearers).join(runs.select("run_id", "triggered_at"), "run_id").withColumn("sent_at", sent_at)
    ready = plan.filter(F.col("status") == OK).select("run_id", "position", "subject_id", "record_type", "path", "sent_at")
    asked = ask_service(ready, answers, "sent_at")
    got = with_body(asked.filter(F.col("status_code") == 200), answers)
    # A run that lists a type twice asks twice and keeps the first body.
    first = got.groupBy("run_id", "record_type").agg(F.min_by(F.struct("subject_id", "answered_at", "body"), "position").alias("b"))
    rows = first.select(
        "run_id", "b.subject_id", "record_type", F.col("b.answered_at").alias("load_timestamp"), local_date(F.col("b.answered_at")).alias("load_date"), F.col("b.body").alias("load_json")
    )
    append_new(spark, rows, f"{target}/landing", ["run_id", "record_type"], LANDING_ORDER)
    answered = asked.select("run_id", "position", "attempts", "status_code", "answered_at")
    return plan.join(answered, ["run_id", "position"], "left").select(
        "run_id", "position", "subject_id", "record_type", F.col("load_date").alias("requested_date"), "path", outcome(F.col("status")).alias("outcome"), "attempts", "status_code", "answered_at"
    )


def device_extract_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Fetch and land the bodies that every fetch run asks for; one row per request, with the size of its landed body."""
    target = target or new_workspace(spark, "device-extract")
    tables = (read_table(spark, tables_dir, name) for name in ("fetch_runs", "wearers", "device_answers"))
    report = extract_device_data(spark, *tables, target)
    landed = loaded(spark, f"{target}/landing").select("run_id", "record_type", F.octet_length("load_json").alias("landed_bytes"))
    return report.join(landed, ["run_id", "record_type"], "left").select(*report.columns, "landed_bytes")


BACKFILL_AT = "2023-06-01T20:30:00Z"


def backfill_missing_days(spark: SparkSession, missing: DataFrame, wearers: DataFrame, answers: DataFrame, target: str, at: str = BACKFILL_AT) -> DataFrame:
    """Request missing days (subject_id, record_type, missing_date) again at ``at`` and store what can be used.

    A body is usable if it has samples of the day asked for. Stored bodies get
    a negative run id, made from what was asked, so a rerun knows them.
    """
    now = F.lit(at).cast("timestamp")
    path = request_path(F.col("record_type"), F.col("missing_date"))
    plan = missing.join(wearers.select("subject_id", "token_expires_on"), "subject_id", "left").select(
        "subject_id", "record_type", "missing_date", path.alias("path"), token_expired(now, F.col("token_expires_on")).alias("expired"), now.alias("asked_at")
    )
    asked = ask_service(plan.filter(~F.col("expired")), answers, "asked_at", retries=(0,))
    run = -F.pmod(F.xxhash64("path", "subject_id"), F.lit(2**62)) - 1
    bodies = with_body(asked.filter(F.col("status_code") == 200), answers).select(
        run.alias("run_id"), "subject_id", "record_type", F.col("asked_at").alias("load_timestamp"), local_date(F.col("asked_at")).alias("load_date"), F.col("body").alias("load_json"), "missing_date"
    )
    checked = classify(parse_bodies(bodies, RECORD_TYPES, light=True)).select("run_id", "status", "recorded_date", "items")
    judged = bodies.drop("load_json").join(checked, "run_id").filter((F.col("status") == OK) & (F.col("recorded_date") == F.col("missing_date")))
    usable = judged.select("run_id", "subject_id", "record_type", "missing_date", "items")
    append_new(spark, bodies.join(usable.select("run_id"), "run_id", "left_semi").select(*LANDING), target, ["run_id", "record_type"], LANDING_ORDER)
    keys = ["subject_id", "record_type", "missing_date"]
    known = plan.join(asked.select(*keys, "status_code"), keys, "left").join(usable.select(*keys, "items"), keys, "left")
    result = (
        F.when(F.col("expired"), F.lit("access_token_expired"))
        .when(F.col("status_code").isNull(), F.lit("no_answer"))
        .when(F.col("status_code") != 200, F.lit("failed"))
        .when(F.col("items").isNull(), F.lit("unusable"))
        .otherwise(F.lit("recovered"))
    )
    return known.select(*keys, F.when(~F.col("expired"), F.col("path")).alias("request_path"), result.alias("outcome"), F.col("items").alias("samples"))


def missing_days_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Request every missing day again, store what the service can now deliver, and tell which gaps remain and why."""
    target = target or f"{new_workspace(spark, 'backfill')}/landing"
    wearers, answers = read_table(spark, tables_dir, "wearers"), read_table(spark, tables_dir, "device_answers")
    return backfill_missing_days(spark, missing_days_report(spark, tables_dir), wearers, answers, target)


# ------------------------------------------------------------ forms service

LISTING = ["subject_id", "form_id", "listed_at"]


def follow_pages(pages: DataFrame) -> DataFrame:
    """The pages of each listing in order, from the first one on: ``LISTING``, page_token, next_token, position.

    ``pages`` has LISTING, page_token and next_token (null on the last page).
    All listings are followed at once: each round joins the pages reached so
    far with jumps that double in length, so n pages take log2(n) rounds. Pages
    that none names are never reached.
    """
    longest = pages.groupBy(*LISTING).count().agg(F.max("count")).first()[0] or 0
    reached = pages.filter(F.col("page_token") == "").select(*LISTING, "page_token", F.lit(0).alias("position"))
    jumps = pages.filter("next_token is not null").select(*LISTING, "page_token", F.col("next_token").alias("to"))
    span = 1
    while span < longest:
        ahead = reached.join(jumps, [*LISTING, "page_token"]).select(*LISTING, F.col("to").alias("page_token"), (F.col("position") + span).alias("position"))
        reached = reached.union(ahead)
        on = jumps.select(*LISTING, F.col("page_token").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(on, [*LISTING, "to"]).select(*LISTING, "page_token", F.col("further").alias("to"))
        span *= 2
    # A listing that runs in a circle reaches its pages again; the first time counts.
    first = reached.groupBy(*LISTING, "page_token").agg(F.min("position").alias("position"))
    return pages.join(first, [*LISTING, "page_token"])


def extract_responses(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Store the responses of all complete listings under ``target``/responses, and report every listing.

    A listing is complete if its pages lead from the first to one that names no
    next page. The report tells the pages that were followed, those left over,
    and the token of the page that is missing. A rerun stores nothing twice.
    """
    token = F.from_json("body", "nextPageToken string")["nextPageToken"]
    links = pages.select(*LISTING, "page_token", F.when(token != "", token).alias("next_token"))
    chain = follow_pages(links)
    found = chain.groupBy(*LISTING).agg(F.count("*").alias("followed"), F.max_by("next_token", "position").alias("missing_token"))
    report = links.groupBy(*LISTING).agg(F.count("*").alias("pages")).join(found, LISTING, "left").select(
        *LISTING,
        F.coalesce("followed", F.lit(0)).alias("followed"),
        (F.col("pages") - F.coalesce("followed", F.lit(0))).alias("left_over"),
        F.when(F.col("followed").isNull(), F.lit("")).otherwise(F.col("missing_token")).alias("missing_token"),
    ).withColumn("complete", F.col("missing_token").isNull())
    whole = chain.join(report.filter("complete").select(*LISTING), LISTING).select(*LISTING, "page_token", "position")
    listed = F.posexplode(F.from_json("body", "responses array<string>")["responses"]).alias("place", "response_json")
    rows = pages.join(whole, [*LISTING, "page_token"]).select("subject_id", "form_id", F.col("listed_at").alias("fetched_at"), "position", listed)
    keys = ["subject_id", "form_id", "fetched_at", "position", "place"]
    append_new(spark, rows, f"{target}/responses", keys, keys)
    return report


def survey_extract(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """List all responses of every questionnaire, page by page, and store them as the daily survey job reads them."""
    target = target or new_workspace(spark, "survey-extract")
    report = extract_responses(spark, read_table(spark, tables_dir, "form_pages"), target)
    replace_table(report, f"{target}/listings", report.columns)
    return loaded(spark, f"{target}/responses").select("subject_id", "form_id", "fetched_at", "response_json")
