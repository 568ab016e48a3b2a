"""Refreshes, bouts, run audits and mornings on worked cases made up for the tests, and their laws on the stored tables."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_golden import _activity, _landing
from wearspark.operators.incremental import current_version, in_order
from wearspark.plans import activity, bouts, refresh
from wearspark.sources.tables import device_landing

T = dt.datetime


def as_rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_reports_what_changed(spark, odd, tmp_path):
    path, landing = str(tmp_path / "hours"), device_landing(spark, odd, refresh.ACTIVITY_TYPES)
    changes = refresh.hourly_activity_refresh(spark, odd, target=path).cache()
    hour = refresh.HOUR
    new = activity.hourly_activity_wide(spark, odd)
    assert as_rows(current_version(spark, f"{path}/hours")) == as_rows(new)
    old = activity.wide_hours(activity.latest_partials(landing.filter("load_date < '2023-03-15'"), refresh.ACTIVITY_TYPES, by_hour=True))
    applied = old.join(changes, hour, "left_anti").unionByName(changes.filter("change <> 'removed'").drop("change"))
    assert as_rows(applied) == as_rows(new)
    assert changes.count() > 0
    assert changes.join(old.join(new, old.columns, "left_semi"), hour, "left_semi").count() == 0
    # Old and new bodies again, in any order, change nothing.
    assert refresh.refresh_hours(spark, landing, path).count() == 0


def test_stopped_refresh_is_made_up_for(spark, tmp_path, monkeypatch):
    first = _landing(spark, [(1, 7, "steps", _activity("steps", "2023-03-01", [{"time": "10:00:00", "value": 5}, {"time": "11:00:00", "value": 5}]))])
    later = _landing(spark, [(2, 7, "steps", _activity("steps", "2023-03-01", [{"time": "10:00:00", "value": 6}, {"time": "12:00:00", "value": 1}]))])
    path = str(tmp_path / "hours")
    refresh.refresh_hours(spark, device_landing(spark, first), path)
    with monkeypatch.context() as m:
        m.setattr(refresh, "wide_hours", lambda parts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_hours(spark, device_landing(spark, later), path)
    got = {(r["recorded_time"].hour, r["change"], r["num_steps"]) for r in refresh.refresh_hours(spark, device_landing(spark, later), path).collect()}
    assert got == {(11, "updated", 6), (12, "removed", None), (13, "added", 1)}


def test_readers_skip_files_of_other_wearers(spark, tmp_path):
    rows = spark.range(80_000).select((F.col("id") % 40).alias("subject_id"), F.timestamp_seconds(F.hash("id")).alias("recorded_time"))
    path = str(tmp_path / "table")
    with_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    in_order(rows.repartition(8), "subject_id", "recorded_time").write.parquet(path)
    spark.conf.set("spark.sql.adaptive.enabled", with_aqe)
    held = []
    for file in Path(path).glob("*.parquet"):
        table = pq.ParquetFile(file)
        held += [table.metadata.row_group(k).column(0).statistics for k in range(table.metadata.num_row_groups)]
        assert table.read().sort_by([("subject_id", "ascending"), ("recorded_time", "ascending")]) == table.read()
    assert len(held) >= 4 and sum(s.min <= 7 <= s.max for s in held) <= 2


def calories(day: str, minutes: dict[int, int]) -> str:
    return _activity("calories", day, [{"time": f"{m // 60:02d}:{m % 60:02d}:00", "value": 1.0005, "level": level, "mets": 10} for m, level in minutes.items()])


def test_bouts_over_midnight_and_with_a_gap(spark):
    late, early = {m: 1 for m in range(1432, 1440)}, {m: 3 for m in range(0, 4)}
    gap = {m: 1 for m in range(600, 620)} | {609: 0}
    tables = _landing(
        spark,
        [
            (1, 7, "calories", calories("2023-03-01", {m: 1 for m in range(300, 400)})),
            (2, 7, "calories", calories("2023-03-01", late | gap)), (2, 7, "calories", calories("2023-03-01", late | gap)),
            (3, 7, "calories", calories("2023-03-02", early)),
            (4, 7, "steps", _activity("steps", "2023-03-01", [{"time": "23:50:00", "value": 99}, {"time": "23:52:00", "value": 7}])),
            (5, 7, "steps", _activity("steps", "2023-03-02", [{"time": "00:03:00", "value": 5}, {"time": "00:04:00", "value": 99}])),
            (6, 7, "heartrate", _activity("heart", "2023-03-01", [{"time": "23:59:00", "value": v} for v in (100, 101)])),
            (7, 8, "calories", calories("2023-03-02", early)),
        ],
    )
    got = {tuple(r) for r in bouts.activity_bouts(spark, tables).collect()}
    assert got == {
        (7, T(2023, 3, 1, 10, 10), T(2023, 3, 1, 10, 20), 10, None, None, Decimal("10.01"), None),
        (7, T(2023, 3, 1, 23, 52), T(2023, 3, 2, 0, 4), 12, 12, None, Decimal("12.01"), Decimal("100.50")),
    }
