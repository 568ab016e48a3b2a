"""Deal documents into shards along a Hilbert curve through their metadata.

Neighbours on the curve are close in every dimension, so each shard covers a
small box of sources, languages and sizes, and readers that filter on any of
them skip most files.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearspark.llm.scratch import saved

#: Each dimension is cut into 16 parts, which makes 4,096 cells for three dimensions.
BITS = 4


def hilbert_index(cell: list[int], bits: int = BITS) -> int:
    """Place on the Hilbert curve of a cell of a grid with ``2 ** bits`` cells along each dimension."""
    x, n = list(cell), len(cell)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & (bit - 1)
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = 0
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        if x[-1] & bit:
            turn ^= bit - 1
    x = [v ^ turn for v in x]
    return sum(((v >> b) & 1) << (b * n + n - 1 - i) for b in range(bits) for i, v in enumerate(x))


def _curve(dimensions: list[Column]) -> Column:
    n = len(dimensions)
    cells = [[(c >> (BITS * i)) & ((1 << BITS) - 1) for i in range(n)] for c in range(1 << (BITS * n))]
    places = F.from_json(F.lit(json.dumps([hilbert_index(c) for c in cells])), "array<int>")
    cell = sum((d.cast("int") * (1 << (BITS * i)) for i, d in enumerate(dimensions)), F.lit(0))
    return F.element_at(places, cell + 1)


def _even_parts(rows: DataFrame, column: str) -> DataFrame:
    """Add ``part_<column>``: 0 to 15, in the column's order, of about equal row counts; nulls come first.

    Equal values stay in one part. Values are counted first, so the window
    sees each distinct value once.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy(F.col(column).asc_nulls_first())) - F.col("rows")
    part = F.floor(before * (1 << BITS) / F.sum("rows").over(Window.partitionBy()))
    parts = counts.select(F.col(column).alias("value"), part.cast("int").alias(f"part_{column}"))
    return rows.join(parts, rows[column].eqNullSafe(parts["value"])).drop("value")


def place_in_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", labels: tuple[str, str] = ("source", "lang")) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and its gapless slot in the shard.

    Shards are runs of the order by place on the curve, then text checksum
    (equal texts are neighbours), then id. Their row counts differ by one at
    most. The size is the text's UTF-8 bytes plus 16; a null text has no
    bytes, and its checksum is 0, like that of an empty one. With fewer
    documents than shards some shards stay empty.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16
    crc = F.crc32(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"))
    a, b = (F.col(c).cast("string") for c in labels)
    # Sizes are compared by their magnitude: the order needs no more, and it has few distinct values.
    meta = saved(docs.select(F.col(id).alias("id"), size.alias("size"), crc.alias("crc"), a.alias("a"), b.alias("b"), F.floor(8 * F.log2(size)).alias("c")), "metadata")
    celled = meta
    for column in ("a", "b", "c"):
        celled = _even_parts(celled, column)
    placed = celled.select("id", "size", "crc", _curve([F.col("part_a"), F.col("part_b"), F.col("part_c")]).alias("place"))
    # Rows are numbered within their partition of the sorted table; the partitions' sizes then give the ranks.
    ordered = placed.repartitionByRange("place", "crc", "id").sortWithinPartitions("place", "crc", "id")
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered").withColumn("run", F.shiftright("row", 33))
    counts = ordered.groupBy("run").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    runs = counts.select("run", (F.sum("rows").over(Window.orderBy("run")) - F.col("rows")).alias("before"), total.alias("total"))
    rank = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = ordered.join(runs, "run").withColumn("rank", rank)
    ranked = ranked.withColumn("shard", F.expr(f"({shards} * (rank + 1) - 1) div total"))
    slot = F.expr(f"rank - (shard * total) div {shards}")
    return ranked.select(F.col("id").alias(id), "size", F.col("crc").alias("text_crc32"), F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, id: str = "doc_id", text: str = "text", labels: tuple[str, str] = ("source", "lang")) -> None:
    """Write the documents as one folder ``shard=<n>`` per shard, their rows in slot order.

    A large shard becomes several files, each a run of its slots.
    """
    places = place_in_shards(docs, shards, id, text, labels).select(id, F.col("shard").alias("shard"), F.col("slot").alias("_slot"))
    rows = docs.drop("shard").join(places, id)
    rows.repartitionByRange("shard", "_slot").sortWithinPartitions("shard", "_slot").drop("_slot").write.partitionBy("shard").parquet(path)
