"""Comparing the members of large buckets in blocks, each small enough for one task.

A block tells which components belong together, not which pairs are similar,
so it returns fewer rows than it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY_PERCENT = 75
#: Members of a bucket that a task compares with each other at once, about.
BLOCK = 512
#: Shingles of a bucket that a task compares at once, about.
BLOCK_SHINGLES = 1 << 18
#: Different shingles that one matrix product counts.
COLUMNS = 2048

BLOCK_KEYS = ["bucket", "i", "j"]


def _parts(rows: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(rows / BLOCK, shingles / BLOCK_SHINGLES))


def still_apart(buckets: DataFrame, roots: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of the buckets that hold members of different components, dealt into blocks: ``a``, ``root`` and the columns of ``members``.

    A block holds two parts of a bucket. The bucket's largest component is
    joined already, so its parts meet those of the others but not each other.
    Every two rows of different components meet in some block.
    """
    placed = buckets.select("a", "bucket", "n").join(roots.withColumnRenamed("id", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    sizes = placed.groupBy("bucket", "root").agg(F.count("*").alias("times"), F.sum("n").alias("n"))
    split = sizes.groupBy("bucket").agg(F.max(F.struct("times", "root", "n")).alias("main"), F.sum("times").alias("times"), F.sum("n").alias("n"))
    split = split.filter("main.times < times").select(
        "bucket",
        F.col("main.root").alias("main"),
        _parts(F.col("main.times"), F.col("main.n")).alias("main_parts"),
        _parts(F.col("times") - F.col("main.times"), F.col("n") - F.col("main.n")).alias("parts"),
    )
    joined, key = F.col("root") == F.col("main"), F.xxhash64("a")
    # Parts of the largest component are numbered after those of the others.
    mine = F.when(joined, F.col("parts") + F.pmod(key, "main_parts")).otherwise(F.pmod(key, "parts"))
    met = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1 + F.when(F.col("joined"), 0).otherwise(F.col("main_parts")))
    # What is known of a member joins it once for each bucket, before blocks need it several times.
    apart = placed.join(split, "bucket").withColumn("mine", mine).select("bucket", "a", "root", "mine", "parts", "main_parts", joined.alias("joined")).join(members, "a")
    dealt = apart.withColumn("other", F.explode(F.filter(met, lambda k: k != F.col("mine"))))
    return dealt.select("bucket", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "root", *members.columns)


def linked(rows: pa.Table) -> pa.Table:
    """Compare the full sets of all rows of one block; each row that is linked gets the first row that links reach."""
    ids, sets = rows["a"].to_numpy(), [np.asarray(x.values) for x in rows["shingles"]]
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several rows count; a product of 0-1 matrices counts them for all pairs.
    several = times > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column)
    owner, column, shared = owner[order], column[order], np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    similar = 100 * shared >= SIMILARITY_PERCENT * (size[:, None] + size - shared)
    label, before = np.arange(len(sets)), None
    while not np.array_equal(label, before):
        before, label = label, np.where(similar, label, len(sets)).min(axis=1)
    far = np.flatnonzero(label < np.arange(len(sets)))
    return pa.table({"a": ids[far], "b": ids[label[far]]})
