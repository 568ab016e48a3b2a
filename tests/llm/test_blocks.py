"""Blocks bring together all members of a bucket that are in different components, and few others."""

from itertools import combinations

from pyspark.sql import functions as F

from wearspark.llm.blocks import BLOCK, still_apart


def test_members_of_different_components_meet(spark):
    joined, strays = 3 * BLOCK, BLOCK + 40
    ids = spark.range(joined + strays).select(F.col("id").alias("a"), F.lit(1).cast("long").alias("bucket"), F.lit(9).cast("long").alias("n"))
    whole = spark.range(9000, 9010).select(F.col("id").alias("a"), F.lit(2).cast("long").alias("bucket"), F.lit(9).cast("long").alias("n"))
    roots = spark.range(joined).select("id", F.lit(0).cast("long").alias("root")).union(spark.range(9000, 9010).select("id", F.lit(9000).cast("long")))
    blocks = {}
    for r in still_apart(ids.union(whole), roots, ids.union(whole).select("a", "n")).collect():
        blocks.setdefault((r["bucket"], r["i"], r["j"]), []).append((r["a"], r["root"]))
    assert {bucket for bucket, _, _ in blocks} == {1}
    met = {pair for members in blocks.values() for pair in combinations(sorted(a for a, _ in members), 2)}
    assert all((a, b) in met for b in range(joined, joined + strays) for a in range(b))
    assert all(len(set(members)) == len(members) for members in blocks.values())


def test_a_large_component_is_not_compared_with_itself(spark):
    rows = spark.range(20 * BLOCK + 1).select(F.col("id").alias("a"), F.lit(1).cast("long").alias("bucket"), F.lit(9).cast("long").alias("n"))
    roots = spark.range(20 * BLOCK).select("id", F.lit(0).cast("long").alias("root"))
    assert still_apart(rows, roots, rows.select("a")).count() <= 20 * BLOCK + 21
