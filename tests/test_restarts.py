"""Jobs that are stopped and started again, on stored tables dealt into several files."""

import pytest
from wearspark.plans import  staging
from wearspark.sources.tables import read_table


@pytest.fixture(scope="module")
def dealt(spark, odd, tmp_path_factory):
    """The odd tables, with those that streams read in three files; the first has rows without samples only."""
    folder = tmp_path_factory.mktemp("dealt")
    landing = read_table(spark, odd, "device_landing")
    errors = landing.filter("load_json like '%errors%'")
    rest = landing.exceptAll(errors)
    for part in (errors.coalesce(1), rest.filter("run_id % 2 = 0").coalesce(1), rest.filter("run_id % 2 = 1").coalesce(1)):
        part.write.mode("append").parquet(f"{folder}/device_landing.parquet")
    read_table(spark, odd, "form_responses").repartition(3).write.parquet(f"{folder}/form_responses.parquet")
    read_table(spark, odd, "form_questions").write.parquet(f"{folder}/form_questions.parquet")
    return str(folder)


def test_views_can_be_queried_by_name(spark, odd, tmp_path):
    landing = read_table(spark, odd, "device_landing")
    landing.filter("run_id % 2 = 0").write.parquet(f"{tmp_path}/device_landing.parquet")
    shown = {r["relation"]: r for r in staging.staging_views(spark, str(tmp_path)).collect()}
    assert set(shown) == set(staging.RELATIONS) and all(r["rows"] for r in shown.values())
    steps = spark.sql("SELECT recorded_time FROM stg_steps").collect()
    assert steps == sorted(steps) and len(steps) == shown["stg_steps"]["rows"]
    landing.filter("run_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/device_landing.parquet")
    staging.refresh(spark)
    for name, (job, _) in staging.RELATIONS.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == job(spark, odd).count(), name
