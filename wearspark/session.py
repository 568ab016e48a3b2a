"""Session settings the jobs are written for.

On a cluster these come from the deployment; ``local_session`` builds an
equivalent single-machine session for tests and timing runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    # Adaptive execution re-plans from measured sizes: it coalesces small
    # shuffle partitions, splits skewed join partitions and turns a join into
    # a broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "wearspark", checkpoint_dir: str | None = None
) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
