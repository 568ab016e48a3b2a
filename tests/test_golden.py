"""Worked cases on small bodies built by the tests (all values made up)."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from wearspark.plans import activity, sleep

LANDING = "run_id bigint, subject_id bigint, record_type string, load_timestamp timestamp, load_date date, load_json string"
T0 = dt.datetime(2023, 3, 2, 20, 30, tzinfo=dt.timezone.utc)


def _write(spark, rows, schema, name):
    folder = tempfile.mkdtemp(prefix="golden-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _landing(spark, bodies):
    # Rows repeating a (run, type) pair are exact copies, as in stored data.
    rows = [
        (run, subj, rtype, T0 + dt.timedelta(minutes=run), (T0 + dt.timedelta(minutes=run)).date(), body)
        for run, subj, rtype, body in bodies
    ]
    return _write(spark, rows, LANDING, "device_landing")


def _activity(resource, day, samples, daily="0"):
    return json.dumps(
        {f"activities-{resource}": [{"dateTime": day, "value": daily}],
         f"activities-{resource}-intraday": {"dataset": samples}}
    )


# One light stage with four short wakes (the real-world example), plus an
# invalid body and an error body that must be ignored.
SLEEP_G1 = json.dumps({
    "sleep": [{
        "logId": 38696570769, "dateOfSleep": "2022-10-11", "duration": 3540000,
        "startTime": "2022-10-11T03:48:30.000", "endTime": "2022-10-11T04:47:30.000",
        "efficiency": 94, "isMainSleep": True, "minutesAfterWakeup": 0, "minutesAsleep": 55,
        "minutesAwake": 4, "minutesToFallAsleep": 0, "timeInBed": 59,
        "levels": {
            "data": [{"dateTime": "2022-10-11T03:48:30.000", "level": "light", "seconds": 3540}],
            "shortData": [
                {"dateTime": "2022-10-11T03:52:30.000", "level": "wake", "seconds": 90},
                {"dateTime": "2022-10-11T03:57:30.000", "level": "wake", "seconds": 30},
                {"dateTime": "2022-10-11T04:03:00.000", "level": "wake", "seconds": 60},
                {"dateTime": "2022-10-11T04:43:30.000", "level": "wake", "seconds": 30}]}}],
    "summary": {"totalMinutesAsleep": 55, "totalSleepRecords": 1, "totalTimeInBed": 59}})


def _stages(stages, wakes, day="2023-03-01"):
    def entry(level, start, end):
        s = dt.datetime.fromisoformat(f"{day}T{start}")
        e = dt.datetime.fromisoformat(f"{day}T{end}")
        return {"dateTime": s.strftime("%Y-%m-%dT%H:%M:%S.000"), "level": level, "seconds": int((e - s).total_seconds())}

    return json.dumps({"sleep": [{"logId": 1, "dateOfSleep": day, "levels": {
        "data": [entry(*x) for x in stages], "shortData": [entry(*x) for x in wakes]}}], "summary": {}})


def test_sleep_overlay_real_example(spark):
    tables = _landing(spark, [(1, 7, "sleep", SLEEP_G1), (1, 7, "sleep", SLEEP_G1), (2, 7, "sleep", '{"sleep": [')])
    segs = sleep.sleep_segments(spark, tables).orderBy("start_time").collect()
    got = [(r.level, r.start_time.strftime("%H:%M:%S"), r.end_time.strftime("%H:%M:%S")) for r in segs]
    assert got == [
        ("light", "03:48:30", "03:52:30"), ("wake", "03:52:30", "03:54:00"), ("light", "03:54:00", "03:57:30"),
        ("wake", "03:57:30", "03:58:00"), ("light", "03:58:00", "04:03:00"), ("wake", "04:03:00", "04:04:00"),
        ("light", "04:04:00", "04:43:30"), ("wake", "04:43:30", "04:44:00"), ("light", "04:44:00", "04:47:30"),
    ]
    minutes = {r.recorded_time.hour: r for r in sleep.sleep_hourly_minutes(spark, tables).collect()}
    assert (minutes[4].light, minutes[4].wake, minutes[5].light, minutes[5].wake) == (9.5, 2.0, 46.0, 1.5)
    assert minutes[4].rem == minutes[4].deep == 0.0


def test_wake_crossing_a_stage_edge_is_lost(spark):
    body = _stages([("light", "01:00:00", "01:10:00"), ("deep", "01:10:00", "01:20:00")], [("wake", "01:09:30", "01:10:30")])
    tables = _landing(spark, [(1, 7, "sleep", body)])
    got = sorted((r.level, str(r.start_time.time()), str(r.end_time.time())) for r in sleep.sleep_segments(spark, tables).collect())
    assert got == [("deep", "01:10:00", "01:20:00"), ("light", "01:00:00", "01:10:00")]
    orphans = sleep.orphan_wakes(spark, tables).collect()
    assert len(orphans) == 1 and orphans[0].stages_overlapped == 2


def test_wakes_flush_with_stage_edges(spark):
    body = _stages([("light", "01:00:00", "01:10:00")], [("wake", "01:00:00", "01:01:00"), ("wake", "01:09:00", "01:10:00")])
    tables = _landing(spark, [(1, 7, "sleep", body)])
    got = sorted((str(r.start_time.time()), r.level) for r in sleep.sleep_segments(spark, tables).collect())
    assert got == [("01:00:00", "wake"), ("01:01:00", "light"), ("01:09:00", "wake")]


def test_two_part_and_exact_hour_split(spark):
    tables = _landing(spark, [(1, 7, "sleep", _stages([("light", "01:30:00", "03:15:00")], [])),
                              (2, 8, "sleep", _stages([("light", "01:30:00", "02:00:00")], []))])
    two = {(r.subject_id, r.recorded_time.hour): r.level_light / 60 for r in sleep.sleep_hourly_seconds(spark, tables).collect()}
    assert two == {(7, 2): 30.0, (7, 4): 75.0, (8, 2): 30.0, (8, 3): 0.0}
    exact = {(r.subject_id, r.recorded_time.hour): r.level_light / 60 for r in sleep.sleep_hourly_exact(spark, tables).collect()}
    assert exact == {(7, 2): 30.0, (7, 3): 60.0, (7, 4): 15.0, (8, 2): 30.0}


def test_hourly_steps_label_by_hour_end_and_rounding(spark):
    steps = _activity("steps", "2023-03-01", [
        {"time": "00:00:00", "value": 4}, {"time": "00:59:00", "value": 6},
        {"time": "01:00:00", "value": "1"}, {"time": "23:59:00", "value": 20}])
    cal = _activity("calories", "2023-03-01", [{"time": "00:10:00", "value": 1.0045, "mets": 10, "level": 0}])
    dist = _activity("distance", "2023-03-01", [{"time": "00:10:00", "value": 0.001234}, {"time": "00:11:00", "value": 0.002001}])
    heart = _activity("heart", "2023-03-01", [{"time": "00:10:00", "value": 60}, {"time": "00:11:00", "value": 61},
                                               {"time": "00:12:00", "value": 61}])
    tables = _landing(spark, [(1, 7, "steps", steps), (1, 7, "calories", cal), (1, 7, "distance", dist),
                              (1, 7, "heartrate", heart), (2, 7, "steps", '{"errors": [{"x": 1}], "success": false}')])
    got = {r.recorded_time: r.num_steps for r in activity.steps_hourly(spark, tables).collect()}
    assert got == {dt.datetime(2023, 3, 1, 1): 10, dt.datetime(2023, 3, 1, 2): 1, dt.datetime(2023, 3, 2, 0): 20}
    assert activity.calories_hourly(spark, tables).first().sum_calories == Decimal("1.01")
    assert activity.distance_hourly(spark, tables).first().distance_meters == Decimal("3.24")
    hr = activity.heartrate_hourly(spark, tables).first()
    assert (hr.avg_heartrate, hr.max_heartrate, hr.min_heartrate) == (Decimal("60.67"), Decimal(61), Decimal(60))


def test_latest_load_counts_copies_once(spark):
    early = _activity("steps", "2023-03-01", [{"time": "10:00:00", "value": 5}])
    late = _activity("steps", "2023-03-01", [{"time": "10:00:00", "value": 7}, {"time": "11:00:00", "value": 1}])
    tables = _landing(spark, [(1, 7, "steps", early), (2, 7, "steps", late), (2, 7, "steps", late)])
    got = sorted((r.recorded_time.hour, r.num_steps) for r in activity.steps_hourly_latest_load(spark, tables).collect())
    assert got == [(11, 7), (12, 1)]
    day = activity.daily_activity_summary(spark, tables).first()
    assert day.total_steps == 8 and day.total_calories is None


def test_sleep_summary_types_and_empty_night(spark):
    tables = _landing(spark, [(1, 7, "sleep", SLEEP_G1.replace("3540000", "27659999")), (2, 7, "sleep", '{"sleep": [], "summary": {}}')])
    rows = sleep.sleep_daily_summary(spark, tables).collect()
    dated = [r for r in rows if r.recorded_date is not None]
    assert len(rows) == 2 and len(dated) == 1
    assert dated[0].duration == 460 and dated[0].is_main_sleep is True and dated[0].minutes_in_bed == 59


QUESTIONS = [("f", "q1", 1, "How happy?", "happiness_level"), ("f", "q2", 3, "Meals?", "meals_yday"),
             ("f", "q3", 9, "Notes", None)]


def test_median_heartrate_is_found_inside_each_body(spark):
    def beats(*values):
        return [{"time": f"10:{m:02d}:00", "value": v} for m, v in enumerate(values)]

    even, odd = _activity("heart", "2023-03-01", beats(90, 60, None, 70, 80)), _activity("heart", "2023-03-02", beats(99, 50, 61))
    bodies = [(1, 7, "heartrate", _activity("heart", "2023-03-01", beats(200))), (2, 7, "heartrate", even), (2, 7, "heartrate", even)]
    folder = _landing(spark, [*bodies, (3, 7, "heartrate", odd), (4, 7, "heartrate", _activity("heart", "2023-03-03", []))])
    found = activity.heartrate_median_daily_approx(spark, folder)
    assert {(str(r.recorded_date), r.samples, r.median_bpm) for r in found.collect()} == {("2023-03-01", 4, 70), ("2023-03-02", 3, 61)}
    # Aggregates that keep samples as objects need memory for each group.
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_plans_parse_once_without_python(spark, sf001):
    for job in (activity.steps_hourly, activity.hourly_activity_wide, sleep.sleep_segments):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json") == 1
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan
