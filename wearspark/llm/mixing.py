"""Mix sources to target weights by thresholds on a hash of the document.

Which documents a source gives follows from one number per source: documents
whose hash lies below the threshold are taken once more than the others. The
threshold is read off histograms of words by hash bucket. Only the bucket in
which the budget runs out is refined, so no step sorts or ranks documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearspark.llm.scratch import new_name, saved

#: A histogram level splits a bucket by so many bits of the hash; three levels tell 68 billion buckets apart.
LEVEL_BITS, LEVELS = 12, 3
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.0, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its number in order, its size, and the words the mix should take from it.

    Sources in code-point order, null last, have the weights in turn. They
    divide ``share`` of all words by weight; no target exceeds ``most`` times
    the source's size, and what is cut off goes to the others by weight. The
    result is ``min(most * size, level * weight)`` with one level for all.
    """
    every = Window.orderBy("full_at", "no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("full_at", "no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod("no", F.lit(len(weights))) + 1).cast("int"))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = by_source.withColumn("no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", weight)
    full = numbered.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    # The level at which the remaining words run out, if this source and all that fill up earlier are full.
    level = F.try_divide(
        share * F.sum("source_size").over(whole) - most * (F.sum("source_size").over(every) - F.col("source_size")),
        F.sum("weight").over(whole) - F.sum("weight").over(every) + F.col("weight"),
    )
    levels = full.withColumn("level", level)
    # Taking too few or too many sources for full gives a lower level than the right number does.
    chosen = F.max("level").over(whole)
    target = F.least(most * F.col("source_size").cast("double"), chosen * F.col("weight"))
    return levels.select("source", F.col("no").cast("int").alias("no"), "source_size", target.alias("target"))


def choose_copies(
    docs: DataFrame, weights: list[float], size: Column, id: str = "doc_id", source: str = "source", share: float = 1.0, most: int = MOST_COPIES, seed: int = 7
) -> DataFrame:
    """One row per document: its id, size, source_size, target and how many ``copies`` the mix takes.

    A source of which the mix needs 2.3 times its words gives every document
    twice and 30% of its words once more, chosen by a hash of id and ``seed``,
    so that reruns agree. What is taken differs from the target by half a
    document at most, or by half of the documents that share 36 bits of hash.
    Sources without words give one copy of each document if their target is 0.
    """
    hashed = F.xxhash64(F.col(id), F.lit(seed))
    sizes = saved(docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"), size.alias("size"), hashed.alias("hash")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")

    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    rows = rows.withColumn("times", F.floor(ratio + 1e-12))
    budgets = targets.withColumn("ratio", ratio).select(
        "no", F.lit(0).cast("long").alias("bucket"), ((F.col("ratio") - F.floor(F.col("ratio") + 1e-12)) * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("held")
    )
    first = Window.partitionBy("no").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        at = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)
        within = rows.select("no", "size", at.alias("bucket"), F.shiftright(at, LEVEL_BITS).alias("outer"))
        within = within.join(budgets.select("no", F.col("bucket").alias("outer"), "budget"), ["no", "outer"]) if level > 1 else within.join(budgets.select("no", "budget"), "no")
        words = within.groupBy("no", "bucket").agg(F.sum("size").alias("held"), F.first("budget").alias("budget"))
        running = words.withColumn("upto", F.sum("held").over(first)).filter("upto > budget")
        edge = running.groupBy("no").agg(F.min_by(F.struct("bucket", "held", "upto", "budget"), "bucket").alias("e"))
        budgets = saved(edge.select("no", "e.bucket", (F.col("e.budget") - F.col("e.upto") + F.col("e.held")).alias("budget"), "e.held"), "budgets")
    bucket = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS)
    more = (bucket < F.col("bucket")) | ((bucket == F.col("bucket")) & (2 * F.col("budget") > F.col("held")))
    out = rows.join(budgets, "no", "left")
    copies = F.col("times") + F.when(F.coalesce(more, F.lit(False)), 1).otherwise(0)
    return out.select(F.col("id").alias(id), "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: list[float], id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Documents as the mix takes them: left out, once, or repeated, with their own columns."""
    chosen = choose_copies(docs, weights, word_count(F.col(text)), id, source).filter("copies > 0")
    times = new_name(docs, "copies")
    chosen = chosen.select(id, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(times))
    return docs.join(chosen, id).select(*docs.columns)
