"""Manifest of a corpus: a tree of digests that proves for each row that it belongs, unchanged.

Rows are leaves. In each group (such as a source) runs of three nodes are
hashed together, level by level, until one digest is left; the groups' digests
are hashed the same way into the root. Every inner node is stored as a record
of its digest and those of its children, so whoever knows the root can walk
down to any row and trust each step.

Six levels form a block of at most 729 nodes. Blocks are hashed and walked in
one task each, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearspark.llm.scratch import saved

FAN, BLOCK_LEVELS = 3, 6
BLOCK = FAN**BLOCK_LEVELS
#: The columns of a document that its digest covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_RECORDS = "tree string, block long, nodes long, steps int, digest string, children array<string>, top boolean"
_RECORDS_ARROW = pa.schema(
    [
        ("tree", pa.string()), ("block", pa.int64()), ("nodes", pa.int64()), ("steps", pa.int32()), ("digest", pa.string()),
        ("children", pa.list_(pa.string())), ("top", pa.bool_()),
    ]
)


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Hex SHA-256 of a row: per column ``-`` if it is null, else its UTF-8 length, ``:`` and its text."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each tree from 0 by ascending id, and count them; a tree may span many partitions."""
    order = ["tree", "id", "digest"]
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ordered = saved(ordered, "nodes").withColumn("part", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    runs = runs.select("tree", "part", before.alias("before"), F.sum("rows").over(tree).alias("nodes"))
    return ordered.join(runs, ["tree", "part"]).select("id", "tree", (F.col("row") + F.col("before")).alias("position"), "nodes", "digest")


def _hash_block(nodes: pa.Table) -> pa.Table:
    """Hash one block up to its top; a block that is a whole tree may need fewer levels, or none."""
    nodes = nodes.sort_by("position")
    first, digests = nodes.slice(0, 1).to_pylist()[0], nodes["digest"].to_pylist()
    records = [] if first["steps"] else [(digests[0], None)]
    for _ in range(first["steps"]):
        runs = [digests[k : k + FAN] for k in range(0, len(digests), FAN)]
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip(digests, runs, strict=True)
    same = {c: first[c] for c in ("tree", "block", "nodes", "steps")}
    rows = [same | {"digest": d, "children": run, "top": False} for d, run in records]
    rows[-1]["top"] = True
    return pa.Table.from_pylist(rows, _RECORDS_ARROW)


def _records(spark: SparkSession, path: str, level: int) -> DataFrame:
    return spark.read.schema(_RECORDS).parquet(f"{path}/blocks/level={level}")


def _write_trees(nodes: DataFrame, path: str) -> DataFrame:
    """Store the trees over ``nodes`` (tree, id, digest) and return each tree's digest."""
    spark = nodes.sparkSession
    _numbered(nodes).write.parquet(f"{path}/leaves")
    level = spark.read.parquet(f"{path}/leaves")
    most, number = level.agg(F.max("nodes")).first()[0] or 0, 0
    # Levels above n nodes until one is left: the powers of three below n.
    powers = F.array(*[F.lit(FAN**k).cast("long") for k in range(40)])
    height = F.size(F.filter(powers, lambda p: p < F.col("nodes")))
    while True:
        blocks = level.withColumn("steps", F.least(height, F.lit(BLOCK_LEVELS))).select(
            "tree",
            F.expr(f"position div {BLOCK}").alias("block"),
            F.expr(f"(nodes + {BLOCK - 1}) div {BLOCK}").alias("nodes"),
            "steps",
            "position",
            "digest",
        )
        blocks.groupBy("tree", "block").applyInArrow(_hash_block, _RECORDS).write.parquet(f"{path}/blocks/level={number}")
        level = _records(spark, path, number).filter("top").select("tree", F.col("block").alias("position"), "nodes", "digest")
        most, number = -(-most // BLOCK), number + 1
        if most <= 1:
            return level.select("tree", "digest")


def write_manifest(docs: DataFrame, path: str, id: str = "doc_id", group: str = "source", columns: tuple[str, ...] = COLUMNS) -> None:
    """Store the digests of all rows of ``docs`` under the new folder ``path``.

    Leaves are ordered by ``id`` in their group, groups by name with null first.
    Any column may hold nulls. Rows with equal ids are leaves of their own. An
    empty table gives a manifest without root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("tree"), F.col(id).alias("id"), row_digest(columns).alias("digest"))
    groups = _write_trees(leaves, f"{path}/rows")
    _write_trees(groups.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), f"{path}/groups")


def _levels(spark: SparkSession, path: str) -> int:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/blocks/level=*/_SUCCESS")
    return len(folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder))


def root(spark: SparkSession, path: str) -> str | None:
    """The digest that stands for the whole corpus; None if it has no rows."""
    top = _records(spark, f"{path}/groups", _levels(spark, f"{path}/groups") - 1).filter("top").first()
    return top["digest"] if top else None


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the requests of each block: from its top, follow the digits of a place and note the other children.

    A block's top and records come before its requests.
    """
    block, top, steps, children = None, None, 0, {}
    for batch in batches:
        at, digests, runs, groups = [], [], [], []
        for i, row in enumerate(batch.select(["tree", "block", "place", "steps", "digest", "children", "runs", "group_digest"]).to_pylist()):
            if block != (row["tree"], row["block"]):
                block, top, steps, children = (row["tree"], row["block"]), None, 0, {}
            if row["children"] is not None:
                children[row["digest"]], steps = row["children"], row["steps"]
            elif row["place"] is None:
                top = row
            else:
                digest, path = top["digest"], []
                for power in range(steps - 1, -1, -1):
                    digit, run = row["place"] // FAN**power % FAN, children[digest]
                    path.append("".join([*run[:digit], "*", *run[digit + 1 :]]))
                    digest = run[digit]
                at.append(i)
                digests.append(digest)
                runs.append(path[::-1] + top["runs"])
                groups.append(top["group_digest"])
        asked = batch.column(batch.schema.get_field_index("asked")).take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [asked, pa.array(digests, pa.string()), pa.array(runs, pa.list_(pa.string())), pa.array(groups, pa.string())], ["asked", "digest", "runs", "group_digest"]
        )


def _descend(requests: DataFrame, path: str, tops: DataFrame) -> DataFrame:
    """Walk from the ``tops`` of trees to the leaves at ``requests`` (tree, position, asked), a level of blocks at a time.

    Each level visits the blocks on the way to some request once, whatever the number of requests below them.
    """
    spark = requests.sparkSession
    for level in reversed(range(_levels(spark, path))):
        wanted = requests
        if level:
            wanted = requests.select("tree", F.expr(f"position div {BLOCK**level}").alias("position")).distinct()
            wanted = wanted.withColumn("asked", F.struct("tree", "position"))
        places = wanted.select("tree", F.expr(f"position div {BLOCK}").alias("block"), F.expr(f"position % {BLOCK}").alias("place"), "asked")
        records = _records(spark, path, level).filter("children is not null").select("tree", "block", "steps", "digest", "children")
        rows = tops.unionByName(records, allowMissingColumns=True).unionByName(places, allowMissingColumns=True)
        rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        shape = T.StructType([wanted.schema["asked"], *T._parse_datatype_string("digest string, runs array<string>, group_digest string").fields])
        found = rows.mapInArrow(_walk, shape)
        if level:
            tops = found.select("asked.tree", F.col("asked.position").alias("block"), "digest", "runs", "group_digest")
    return found


def with_proofs(rows: DataFrame, column: str, path: str, id: str = "doc_id") -> DataFrame:
    """Add the proof of each row's document as struct ``column``: leaf, subroot (its group's digest), root and runs.

    ``runs`` lead from the leaf to the root. Each holds the digests that are
    hashed together at one level, with ``*`` in place of the one that is proved.
    The rows' columns travel along, so pass only those needed. Rows whose id the
    manifest lacks give none; of several leaves with one id the first is proved.
    """
    spark = rows.sparkSession
    whole = root(spark, path)
    names = spark.read.parquet(f"{path}/groups/leaves").select("tree", "position", F.struct(F.col("id").alias("tree")).alias("asked"))
    tops = spark.createDataFrame([("", 0, whole, [])] if whole else [], "tree string, block long, digest string, runs array<string>")
    groups = _descend(names, f"{path}/groups", tops.withColumn("group_digest", F.lit(None).cast("string")))
    tops = groups.select("asked.tree", F.lit(0).cast("long").alias("block"), "digest", "runs", F.col("digest").alias("group_digest"))
    leaves = spark.read.parquet(f"{path}/rows/leaves").groupBy(F.col("id").alias("_id")).agg(F.min(F.struct("tree", "position")).alias("_leaf"))
    asked = rows.select(F.struct("*").alias("asked")).join(leaves, F.col(f"asked.`{id}`") == F.col("_id"))
    found = _descend(asked.select("_leaf.tree", "_leaf.position", "asked"), f"{path}/rows", tops)
    proof = F.struct(F.col("digest").alias("leaf"), F.col("group_digest").alias("subroot"), F.lit(whole).cast("string").alias("root"), "runs")
    return found.select("asked.*", proof.alias(column))


def fold(leaf: Column, runs: Column) -> Column:
    """The root that a leaf's digest leads to; it equals the manifest's root only for the row that was proved."""
    return F.aggregate(runs, leaf, lambda digest, run: F.sha2(F.replace(run, F.lit("*"), digest).cast("binary"), 256))


def siblings(runs: Column) -> Column:
    """The other digests of a proof, joined from leaf to root."""
    return F.replace(F.array_join(runs, ""), F.lit("*"), F.lit(""))
