"""Drop lines that say nearly the same as an earlier line anywhere in the corpus.

Lines are compared by their character shingles. MinHash signatures bring
similar lines together, the full sets confirm them, and one line of each group
stays. Shingles are cut and hashed in array operations per batch, the rest are
column expressions.

Equal lines are one from the start, under a 64-bit hash of their text. In each
bucket, every line is compared with the bucket's first. Lines that this leaves
in different groups are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from wearspark.llm.blocks import BLOCK_KEYS, SIMILARITY_PERCENT, linked, still_apart
from wearspark.llm.components import connected_components
from wearspark.llm.scratch import drop_saved, new_name, saved
from wearspark.llm.words import chunks, code_points, distinct, mix, windows

SHINGLE = 8
#: A signature has 3 minima in each of 12 bands: lines that share 75% of their shingles meet in one with probability 0.998.
BANDS, MINIMA = 12, 3
#: Text that is taken apart at once, in bytes. Arrays of a piece take about 40 times as much.
PIECE_BYTES = 1 << 20
#: ASCII white space other than the line feed, which ends a line.
SPACE = " \t\x0b\x0c\r"

# Odd numbers; the products of a hash with each give the orders of which the minima are taken.
_FACTORS = (mix(np.arange(1, BANDS * MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE characters, and where those of each line begin and end; a shorter line is one run. No line may be empty."""
    points, first = code_points(lines)
    points, size = mix(points.astype(np.uint64)), np.diff(first)
    hashes = np.zeros(len(points), dtype=np.uint64)
    hashes[: max(0, len(points) - SHINGLE + 1)] = windows(points, SHINGLE)
    for short in range(1, SHINGLE):
        at = first[:-1][size == short]
        if len(at):
            hashes[at] = windows(points[at[:, None] + np.arange(short)].ravel(), short)[::short]
    return hashes, first[:-1], first[:-1] + np.maximum(size - SHINGLE + 1, 1)


@arrow_udf(T.ArrayType(T.LongType()))
def _bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A hash for each band of a line's signature: equal ones mean that all minima of the band are equal."""
    for lines in batches:
        out = [np.zeros((0, BANDS), dtype=np.uint64)]
        for _, part in chunks(lines, PIECE_BYTES):
            hashes, start, end = _line_shingles(part)
            hashes = np.append((hashes >> np.uint64(32)).astype(np.uint32), np.uint32(0))
            borders = np.stack([start, end], axis=1).ravel()
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
            for k, factor in enumerate(_FACTORS):
                # Every second run of the borders lies between two lines' shingles.
                least = np.minimum.reduceat(hashes * factor, borders)[::2]
                bands[:, k % BANDS] = mix(bands[:, k % BANDS] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(1))
            out.append(bands)
        values = np.concatenate(out)
        yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * BANDS, values.view(np.int64).ravel())


def _sets(lines: pa.Array) -> Iterator[np.ndarray]:
    for _, part in chunks(lines, PIECE_BYTES):
        hashes, start, end = _line_shingles(part)
        yield from (distinct(hashes[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True))


@arrow_udf(T.BooleanType())
def _similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        out = []
        for x, y in zip(_sets(a), _sets(b), strict=True):
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
        yield pa.array(out, type=pa.bool_())


def _linked_lines(rows: pa.Table) -> pa.Table:
    sets = pa.array([s.view(np.int64) for s in _sets(rows["line"].combine_chunks())], pa.list_(pa.int64()))
    return linked(pa.table({"a": rows["a"], "shingles": sets}))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_lines`` and ``repeated``, the numbers (from 0) of the lines to drop.

    Lines end with a line feed. Upper and lower case count as equal, and ASCII
    white space at the ends doesn't count. Lines are alike if they share 75%
    of their 8-character shingles; groups of lines that are linked so keep
    their first line, by id and number. Blank lines stay. A null text has no
    lines. Ids must be whole numbers, each once.
    """
    given = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    split = given.select("id", F.posexplode(_lines(F.col("text"))).alias("no", "line"))
    lines = split.withColumn("line", F.lower(F.trim("line", F.lit(SPACE)))).filter("line <> ''")
    lines = lines.select(F.struct("id", "no").alias("place"), F.xxhash64("line").alias("a"), "line")

    signed = lines.select("place", "a", _bands("line").alias("bands")).groupBy("a")
    signed = saved(signed.agg(F.min("place").alias("first"), F.count("*").alias("times"), F.any_value("bands").alias("bands")), "signatures")
    every = saved(signed.select("a", "first", "times"), "lines")
    # Most buckets hold one line; counting them first keeps these rows out of all else.
    dealt = signed.select("a", F.explode("bands").alias("bucket"))
    crowded = dealt.groupBy("bucket").agg(F.count("*").alias("times")).filter("times > 1").select("bucket")
    members = saved(dealt.join(crowded, "bucket", "left_semi"), "line-members")
    drop_saved(signed)
    buckets = members.join(members.groupBy("bucket").agg(F.min("a").alias("b")), "bucket")

    near = every.join(members.select("a").distinct(), "a", "left_semi").select(F.col("first").alias("place"))
    texts = lines.join(near, "place", "left_semi").select("a", F.char_length("line").alias("n"), "line")
    texts = saved(texts, "line-texts")
    others = saved(buckets.filter("a <> b"), "line-buckets")
    pairs = others.select("a", "b").distinct().join(texts.select("a", "line"), "a")
    pairs = pairs.join(texts.select(F.col("a").alias("b"), F.col("line").alias("other")), "b")
    links = saved(pairs.filter(_similar("line", "other")).select("a", "b"), "line-links")
    roots = connected_components(links)
    # Blocks get the lines themselves, which are an eighth of the size of their shingles.
    apart = still_apart(others.join(texts.select("a", "n"), "a"), roots, texts.select("a", "line"))
    more = saved(apart.groupBy(*BLOCK_KEYS).applyInArrow(_linked_lines, "a long, b long").distinct(), "line-links")
    if not more.isEmpty():
        roots = connected_components(roots.union(more), "id", "root")
    for table in (members, texts, others):
        drop_saved(table)

    groups = every.join(roots.withColumnRenamed("id", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    kept = groups.groupBy("root").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).filter("times > 1").drop("times")
    repeats = saved(groups.select("a", "root").join(kept, "root").select("a", "kept"), "line-groups")
    gone = lines.select("a", "place").join(repeats, "a").filter("place <> kept")
    per_text = gone.groupBy("place.id").agg(F.array_sort(F.collect_list("place.no")).alias("repeated"))
    counted = given.select("id", F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text")))).cast("long").alias("n_lines"))
    out = counted.join(per_text, "id", "left")
    return out.select(F.col("id").alias(id), "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their own columns, and texts without the lines that ``repeated_lines`` names."""
    repeated = new_name(docs, "repeated")
    gone = repeated_lines(docs, id, text).select(id, F.col("repeated").alias(repeated))
    kept = F.filter(_lines(F.col(text)), lambda _, i: ~F.array_contains(repeated, i))
    return docs.join(gone, id).withColumn(text, F.array_join(kept, "\n")).select(*docs.columns)
