"""Sleep regularity, heart rate in stages and table checks, on worked cases made up for the tests and against plain Python."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_golden import _activity, _landing
from wearspark.plans import nights, sleep
from wearspark.sources.tables import device_landing


def night(day: str, logs: list[tuple[str | None, str | None]], stages=()) -> str:
    data = [{"dateTime": at, "level": level, "seconds": seconds} for at, level, seconds in stages]
    return json.dumps({"sleep": [{"logId": 1, "dateOfSleep": day, "startTime": a, "endTime": b, "levels": {"data": data}} for a, b in logs]})


def test_regularity_of_worked_days(spark):
    same = [(k, 7, "sleep", night(f"2023-03-0{k}", [(f"2023-03-0{k - 1}T23:00:00.000", f"2023-03-0{k}T07:00:00.000")])) for k in range(2, 7)]
    # One day asleep all day and the next awake; a nap inside the sleep, a log that ends before it starts and one without an end count for nothing.
    opposite = [
        (11, 8, "sleep", night("2023-03-02", [("2023-03-02T00:00:00.000", "2023-03-03T00:00:00.000"), ("2023-03-02T10:00:00.000", "2023-03-02T11:00:00.000")])),
        (12, 8, "sleep", night("2023-03-03", [("2023-03-03T09:00:00.000", "2023-03-03T08:00:00.000"), ("2023-03-03T09:00:00.000", None)])),
        (13, 8, "sleep", night("2023-03-04", [("2023-03-04T01:00:00.000", "2023-03-04T02:00:00.000")])),
    ]
    gap = [(20 + k, 9, "sleep", night(f"2023-03-0{k}", [(f"2023-03-0{k}T01:00:00.000", f"2023-03-0{k}T07:00:00.000")])) for k in (1, 2, 4, 5)]
    got = {r["subject_id"]: (r["pairs"], r["regularity"]) for r in nights.sleep_regularity(spark, _landing(spark, same + opposite + gap + gap)).collect()}
    # The first known day is March 2, whose evening of March 1 lies outside, so all its hours equal the next day's.
    assert got == {7: (3, pytest.approx(100)), 8: (1, pytest.approx(-100))}


def test_regularity_minute_by_minute(spark, odd):
    bodies = {}
    for r in device_landing(spark, odd, ("sleep",)).collect():
        try:
            body = json.loads(r["load_json"])
        except ValueError:
            continue
        if isinstance(body, dict) and "errors" not in body and body.get("sleep"):
            key = (r["subject_id"], body["sleep"][0].get("dateOfSleep"))
            bodies[key] = max(bodies.get(key, (r["load_timestamp"], -1, None)), (r["load_timestamp"], r["run_id"], json.dumps(body["sleep"])))
    asleep, dates = {}, {}
    for (subject, day), (_, _, logs) in bodies.items():
        if day:
            dates.setdefault(subject, set()).add(dt.date.fromisoformat(day))
        for log in json.loads(logs):
            if log.get("startTime") and log.get("endTime"):
                start, end = (int((dt.datetime.fromisoformat(log[c]) - dt.datetime(1970, 1, 1)).total_seconds()) // 30 for c in ("startTime", "endTime"))
                asleep.setdefault(subject, set()).update(range(start, end))
    want = {}
    for subject, have in dates.items():
        pairs = [d for d in have if {d + dt.timedelta(1), d + dt.timedelta(2)} <= have]
        s, unlike = asleep.get(subject, set()), 0
        for d in pairs:
            first = (d - dt.date(1970, 1, 1)).days * 2880
            unlike += sum((x in s) != (x + 2880 in s) for x in range(first, first + 2880))
        if pairs:
            want[subject] = (len(pairs), pytest.approx(100 - 200 * unlike / (2880 * len(pairs)), abs=0.01))
    got = {r["subject_id"]: (r["pairs"], r["regularity"]) for r in nights.sleep_regularity(spark, odd).collect()}
    assert got == want and len(got) > 1


def test_heartrate_in_stages_over_midnight(spark):
    stages = [("2023-03-01T23:58:00.000", "deep", 180), ("2023-03-02T00:00:30.000", "deep", 60), ("2023-03-02T00:01:30.000", "rem", 60), ("2023-03-02T00:05:00.000", "wake", 0)]
    slept = night("2023-03-02", [("2023-03-01T23:58:00.000", "2023-03-02T00:05:00.000")], stages)
    late = [{"time": t, "value": v} for t, v in (("23:57:59", 200), ("23:58:00", 50), ("23:59:59", 51))]
    early = [{"time": t, "value": v} for t, v in (("00:00:40", 53), ("00:01:30", 60), ("00:02:29", None), ("00:02:30", 99), ("00:05:00", 99))]
    tables = _landing(
        spark,
        [
            (1, 7, "sleep", slept), (1, 7, "sleep", slept),
            (2, 7, "heartrate", _activity("heart", "2023-03-01", [{"time": "23:59:00", "value": 150}])),
            (3, 7, "heartrate", _activity("heart", "2023-03-01", late)), (3, 7, "heartrate", _activity("heart", "2023-03-01", late)),
            (4, 7, "heartrate", _activity("heart", "2023-03-02", early)),
            (5, 8, "heartrate", _activity("heart", "2023-03-02", early)),
        ],
    )
    got = {tuple(r)[2:] for r in nights.heartrate_by_sleep_stage(spark, tables).collect()}
    assert got == {("deep", 3, Decimal("51.33"), 50, 53), ("rem", 1, Decimal("60.00"), 60, 60)}


def test_heartrate_in_stages_equals_a_plain_join(spark, odd):
    landing = device_landing(spark, odd)
    got = nights.heartrate_in_stages(landing)
    timeline, latest = sleep.sleep_segments(spark, odd), sleep.sleep_daily_latest(spark, odd).select("subject_id", "load_timestamp", "log_id", "recorded_date")
    parsed = nights.parse_bodies(landing, ("heartrate",)).filter("good and recorded_date is not null")
    parsed = nights.latest_row(parsed, ("subject_id", "recorded_date"), [F.desc("load_timestamp"), F.desc("run_id")])
    at = F.concat_ws(" ", F.col("recorded_date").cast("string"), "time").cast("timestamp_ntz")
    beats = parsed.select("subject_id", "recorded_date", F.posexplode("dataset").alias("no", "s")).select("subject_id", "recorded_date", "no", "s.time", "s.value")
    beats = beats.select("subject_id", F.struct("recorded_date", "no").alias("beat"), at.alias("at"), "value").filter("value is not null")
    inside = (F.col("at") >= F.col("start_time")) & (F.col("at") < F.col("end_time"))
    rows = timeline.join(latest, ["subject_id", "load_timestamp", "log_id"]).join(beats, "subject_id").filter(inside)
    want = rows.select("subject_id", "recorded_date", "level", "beat", "value").distinct().groupBy("subject_id", "recorded_date", "level")
    want = want.agg(F.count("*"), F.min("value").cast("decimal(20,8)"), F.max("value").cast("decimal(20,8)"))
    columns = ["subject_id", "recorded_date", "level", "samples", "min_heartrate", "max_heartrate"]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, want.collect())) and got.count() > 0
