"""Near-duplicate vectors by comparing each with the clusters that can hold its partners.

Every vector is at home in the cluster of its nearest centre, and is compared
with all vectors that are at home there and in the clusters whose border is
near enough. So each partner is met in one place, and counts from all places
add up. Links are counted where they are found, not listed, so a large group
of near-copies costs no more output than its members; clusters that hold such
a group are compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearspark.llm.components import connected_components
from wearspark.llm.scratch import saved

COSINE = 0.98
#: About so many vectors share a centre, and at most so many centres are drawn.
CLUSTER, MOST_CENTRES = 2000, 1 << 15
#: Of centres that are closer than this cosine only one is used, so a group of near-copies is not cut up.
APART = 0.9
#: Vectors of a cluster that a task compares with each other at once, about.
BLOCK = 8192
#: A partner may lie this many standard deviations of a random direction beyond a border. In up to 9 dimensions that is any partner.
DEVIATIONS = 3

_PLACED = "label int, dim int, id long, copies long, home int, clusters array<int>, v array<{}>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _spread(x: np.ndarray) -> np.ndarray:
    """Those of some unit vectors, in order, that are not close to an earlier one."""
    out, n = np.empty_like(x), 0
    for v in x:
        if not n or (out[:n] @ v).max() < APART:
            out[n], n = v, n + 1
    return out[:n]


def clusters_to_visit(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The nearest centre of each unit vector, and all centres in whose cluster it can have partners."""
    reach = np.sqrt(1 - COSINE**2) / COSINE * min(1, DEVIATIONS / np.sqrt(x.shape[1]))
    homes, visits = [np.zeros(0, dtype=np.int64)], []
    for a in range(0, len(x), 1024):
        near = x[a : a + 1024] @ centres.T
        home, top = near.argmax(axis=1), near.max(axis=1)
        # Centres are at most 2 apart.
        row, c = np.nonzero(near >= top[:, None] - 2 * reach)
        gap = np.sqrt(((centres[home[row]] - centres[c]) ** 2).sum(axis=1))
        open_ = top[row] - near[row, c] <= reach * gap
        row, c = row[open_], c[open_]
        homes.append(home)
        visits += np.split(c, np.searchsorted(row, np.arange(1, len(near))))
    return np.concatenate(homes), visits


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches, given what it reached before and new links."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _count(table: pa.Table) -> pa.Table:
    """Links from the vectors of a block that ask to those that are held there."""
    ids, copies, x = table["id"].to_numpy(), table["copies"].to_numpy().astype(float), _unit(_matrix(table["v"]))
    asking, held = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "held"))
    links, root, partners = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), x[held].T
    for a in range(0, len(asking), 256):
        rows = asking[a : a + 256]
        near = (x[rows] @ partners >= COSINE) & (rows[:, None] != held)
        links[rows] = near @ copies[held]
        q, p = np.nonzero(near & (root[rows][:, None] != root[held]))
        if len(q):
            root = _joined(root, rows[q], held[p])
    keep = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[keep], "links": links[keep], "root": ids[root[keep]]})


def vector_groups(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label are linked if their cosine, in double precision, is
    0.98 or more. Vectors that are null, empty, zero or hold a null or
    non-finite number, and those without a label, have no links. Vectors of
    different length are never linked. ``component_id`` is the smallest id that
    links reach; that vector is kept. In more than 9 dimensions a few links
    across the borders of clusters can be missed, whatever the size of a
    group: ``recall`` measures how many are found. Reported links are exact.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(usable & F.col("label").isNotNull(), F.lit(False))
    marked = given.withColumn("usable", usable).withColumn("k1", F.xxhash64("v")).withColumn("k2", F.xxhash64(F.lit(1), "v"))
    same = saved(marked.filter("usable").groupBy("label", "k1", "k2").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    classes = marked.select("id", "label", "v", F.size("v").alias("dim")).join(same.select(F.col("class").alias("id"), "copies"), "id")

    every = max(CLUSTER, -(-same.count() // MOST_CENTRES))
    chosen = classes.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("label", "dim", "v").toArrow()
    centres: dict[tuple[int, int], list] = {}
    for row in chosen.to_pylist():
        centres.setdefault((row["label"], row["dim"]), []).append(row["v"])
    shared = spark.sparkContext.broadcast({k: _spread(_unit(np.array(v))) for k, v in centres.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kinds = np.stack([table["label"].to_numpy(), table["dim"].to_numpy()], axis=1)
            for kind in set(map(tuple, kinds.tolist())):
                rows = table.filter(pa.array((kinds == kind).all(axis=1)))
                x = _unit(_matrix(rows["v"]))
                # A label without a centre is one cluster.
                home, visits = clusters_to_visit(x, shared.value.get(kind, x[:1] * 0))
                rows = rows.append_column("home", pa.array(home, pa.int32())).append_column("clusters", pa.array(visits, pa.list_(pa.int32())))
                yield from rows.select(["label", "dim", "id", "copies", "home", "clusters", "v"]).combine_chunks().to_batches()

    # Single precision stays so on its way; all sums are in double precision.
    kind = "float" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "double"
    short = classes.select("label", "dim", "id", "copies", F.col("v").cast(f"array<{kind}>").alias("v"))
    placed = saved(short.mapInArrow(place, _PLACED.format(kind)), "clusters")
    cluster = ["label", "dim", "cluster"]
    sizes = placed.select("label", "dim", F.explode("clusters").alias("cluster")).groupBy(cluster).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    met = placed.withColumn("cluster", F.explode("clusters")).join(saved(sizes, "cluster-sizes"), cluster)
    met = met.withColumn("mine", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("here", F.col("home") == F.col("cluster"))
    # Block (i, j) compares part j, which asks, with part i of those at home.
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    asks = F.transform(every_part, lambda i: F.struct(i.alias("i"), F.col("mine").alias("j"), F.lit(True).alias("asks"), (F.col("here") & (i == F.col("mine"))).alias("held")))
    held = F.transform(F.filter(every_part, lambda j: F.col("here") & (j != F.col("mine"))), lambda j: F.struct(F.col("mine").alias("i"), j.alias("j"), F.lit(False).alias("asks"), F.lit(True).alias("held")))
    blocks = met.select(*cluster, "id", "copies", "v", F.explode(F.concat(asks, held)).alias("block")).select(*cluster, "id", "copies", "v", "block.*")
    found = saved(blocks.groupBy(*cluster, "i", "j").applyInArrow(_count, "id long, links long, root long"), "vector-links")
    roots = connected_components(found.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = same.join(links.withColumnRenamed("id", "class"), "class", "left").join(roots.withColumnRenamed("id", "class"), "class", "left")
    placed = saved(placed.select("label", "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "class").alias("root")), "vector-groups")

    keyed = marked.withColumn("label", F.when(F.col("usable"), F.col("label"))).select("id", "label", "k1", "k2")
    out = keyed.join(placed, ["label", "k1", "k2"], "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias(id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def recall(vectors: DataFrame, groups: DataFrame, queries: int = 500, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> float:
    """Share of the true links of some vectors that ``vector_groups`` counted in ``groups``; 1 if there are none.

    The queries, about so many, are chosen by a hash of their id and compared
    with every vector of their label.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.filter("label is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    every = -(-rows.count() // queries) or 1
    asked = spark.sparkContext.broadcast([(r["id"], r["label"], r["v"]) for r in rows.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).toArrow().to_pylist()])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_kind: dict[tuple[int, int], list] = {}
            for r in batch.to_pylist():
                by_kind.setdefault((r["label"], len(r["v"])), []).append((r["id"], r["v"]))
            held = {k: (np.array([i for i, _ in v]), _unit(np.array([x for _, x in v]))) for k, v in by_kind.items()}
            out = []
            for i, kind, v in asked.value:
                ids, x = held.get((kind, len(v)), (np.zeros(0), np.zeros((0, len(v)))))
                out.append((i, int(((x @ _unit(np.array([v]))[0] >= COSINE) & (ids != i)).sum())))
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], pa.int64()), pa.array([n for _, n in out], pa.int64())], ["id", "n"])

    true = rows.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    both = true.join(groups.select(F.col(id).alias("id"), "n_links"), "id").agg(F.sum("n_links").alias("found"), F.sum("n").alias("all")).first()
    return both["found"] / both["all"] if both["all"] else 1.0
