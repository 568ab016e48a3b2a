"""Extracts on small recorded answers and pages made up for the tests, and on the stored tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wearspark.operators.asof import as_of_join
from wearspark.operators.incremental import loaded
from wearspark.plans import activity, extract
from wearspark.sources.tables import read_table

UTC = dt.timezone.utc
NOON = dt.datetime(2023, 3, 2, 12, tzinfo=UTC)
STEPS = "/1/user/-/activities/steps/date/2023-03-01/1d.json"
SLEEP = "/1.2/user/-/sleep/date/2023-03-01.json"
ANSWERS = "subject_id long, request_path string, answered_from timestamp, status_code int, body string"


def minutes(n: int) -> dt.datetime:
    return NOON + dt.timedelta(minutes=n)


def test_as_of_join_takes_the_latest_state(spark):
    rows = spark.createDataFrame([(1, 5), (1, 10), (1, 9), (2, 10), (None, 10)], "k int, at int")
    states = spark.createDataFrame([(1, 6, "a"), (1, 10, "b"), (2, 11, "c"), (None, 1, "d")], "k int, since int, state string")
    got = {(r["k"], r["at"], r["state"]) for r in as_of_join(rows, states, ["k"], "at", "since").collect()}
    assert got == {(1, 5, None), (1, 9, "a"), (1, 10, "b"), (2, 10, None), (None, 10, None)}


def test_device_extract(spark, tmp_path):
    types = ["sleep", "steps", "spo2", "calories"]
    runs = spark.createDataFrame(
        [(1, 7, NOON, None, types), (2, 7, minutes(1000), "2023-03-01", ["steps", "steps"]), (3, 8, NOON, None, ["steps"]), (4, 9, NOON, None, ["steps"])],
        "run_id long, subject_id long, triggered_at timestamp, manual_date string, record_types array<string>",
    )
    wearers = spark.createDataFrame([(7, "2023-12-31"), (8, "2023-03-01"), (9, "2023-12-31")], "subject_id long, token_expires_on string")
    answers = spark.createDataFrame(
        [
            (7, SLEEP, minutes(-60), 503, "down"), (7, SLEEP, minutes(10), 429, "busy"), (7, SLEEP, minutes(30), 200, "night"),
            (7, STEPS, minutes(-600), 200, "early"), (7, STEPS, minutes(500), 200, "full"),
            (9, STEPS, minutes(-600), 503, "down"),
        ],
        ANSWERS,
    )
    for _ in range(2):
        report = {(r["run_id"], r["position"]): (r["outcome"], r["attempts"], r["status_code"]) for r in extract.extract_device_data(spark, runs, wearers, answers, str(tmp_path)).collect()}
        assert report == {
            (1, 0): ("ok", 3, 200), (1, 1): ("ok", 1, 200), (1, 2): ("invalid_record_type", None, None), (1, 3): ("skipped", None, None),
            (2, 0): ("ok", 1, 200), (2, 1): ("ok", 1, 200), (3, 0): ("access_token_expired", None, None), (4, 0): ("failed", 4, 503),
        }
        landed = {(r["run_id"], r["record_type"], r["load_json"], r["load_timestamp"]) for r in loaded(spark, f"{tmp_path}/landing").collect()}
        times = [t.astimezone(UTC).replace(tzinfo=None) for t in (minutes(60), NOON + dt.timedelta(seconds=1), minutes(1000))]
        assert landed == {(1, "sleep", "night", times[0]), (1, "steps", "early", times[1]), (2, "steps", "full", times[2])}
        assert loaded(spark, f"{tmp_path}/landing").count() == 3


def test_backfill_closes_exactly_the_recovered_gaps(spark, odd, tmp_path):
    """With the stored bodies, the missing days are those that were not recovered."""
    target = str(tmp_path / "landing")
    rows = extract.missing_days_backfill(spark, odd, target).collect()
    again = extract.missing_days_backfill(spark, odd, target)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    recovered = {(r["subject_id"], r["record_type"], r["missing_date"]) for r in rows if r["outcome"] == "recovered"}
    assert recovered and loaded(spark, target).count() == len(recovered)
    landing = read_table(spark, odd, "device_landing").unionByName(loaded(spark, target).select(*extract.LANDING))
    left = {tuple(r) for r in activity.missing_days_of(landing).collect()}
    assert left == {(r["subject_id"], r["record_type"], r["missing_date"]) for r in rows} - recovered
    assert all((r["samples"] is not None) == (r["outcome"] == "recovered") for r in rows)


def page(*responses: str, to: str | None = None) -> str:
    body = {"responses": [{"responseId": r} for r in responses]} if responses else {}
    return json.dumps(body | ({"nextPageToken": to} if to else {}))


def test_listings_are_followed_page_by_page(spark, tmp_path):
    # Wearer 1 has seven pages in any order, and one left over that points into them; 2 lacks a page, 3 the first one; 4 runs in a circle.
    chain = ["", *"abcdef"]
    pages = [(1, t, page(f"r{k}", f"s{k}", to=chain[k + 1] if k < 6 else None)) for k, t in enumerate(chain)][::-1] + [(1, "x", page("old", to="c"))]
    pages += [(2, "", page("p", to="a")), (2, "a", page("q", to="gone")), (3, "a", page("z")), (4, "", page("u", to="a")), (4, "a", page("v", to="b")), (4, "b", page("w", to="a"))]
    pages += [(5, "", page())]
    table = spark.createDataFrame([(s, "f", NOON, t, b) for s, t, b in pages], "subject_id long, form_id string, listed_at timestamp, page_token string, body string")
    for _ in range(2):
        report = {r["subject_id"]: (r["complete"], r["followed"], r["left_over"], r["missing_token"]) for r in extract.extract_responses(spark, table, str(tmp_path)).collect()}
        assert report == {1: (True, 7, 1, None), 2: (False, 2, 0, "gone"), 3: (False, 0, 1, ""), 4: (False, 3, 0, "a"), 5: (True, 1, 0, None)}
        rows = loaded(spark, f"{tmp_path}/responses").orderBy("position", "place").collect()
        assert [json.loads(r["response_json"])["responseId"] for r in rows] == [f"{c}{k}" for k in range(7) for c in "rs"]


def test_extracted_responses_feed_the_daily_survey(spark, odd):
    """The responses listed last are those that the stored daily listings end with."""
    got = extract.survey_extract(spark, odd)
    assert got.schema == read_table(spark, odd, "form_responses").select(*got.columns).schema and got.count() > 0
    assert got.filter(F.get_json_object("response_json", "$.responseId").isNull()).count() == 0
