import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from wearspark.operators.incremental import current_version, load_incremental, loaded, replace_table


def test_old_table_stays_until_the_new_one_is_complete(spark, tmp_path):
    path = str(tmp_path / "fact")
    replace_table(spark.range(3), path, ["id"])
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path, ["id"])
    assert current_version(spark, path).count() == 3
    replace_table(spark.range(7), path, ["id"])
    assert current_version(spark, path).count() == 7


def test_stopped_runs_count_for_nothing(spark, tmp_path):
    path = str(tmp_path / "fact")

    def run(hours, fail=False):
        rows = spark.range(1, hours + 1).select(F.lit("s").alias("subject_id"), F.col("id").alias("hour"))
        if fail:
            last = F.raise_error(F.lit("stopped")).cast("long")
            rows = rows.withColumn("hour", F.when(F.col("hour") == hours, last).otherwise(F.col("hour")))
        return load_incremental(spark, rows, path, "hour", F.lit(0), ["subject_id", "hour"])

    for hours, kind in ((3, "create"), (6, "append"), (6, "append")):
        with pytest.raises(Exception, match="stopped"):
            run(hours, fail=True)
        assert run(hours) == kind
        assert sorted(r["hour"] for r in loaded(spark, path).collect()) == list(range(1, hours + 1))
