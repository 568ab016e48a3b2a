"""Near-duplicate documents by the overlap of their word shingles.

Documents become SetSketch registers: exponentially spaced, truncated minima
of random values, one small record per document. Bands of equal registers
bring likely pairs together, a likelihood estimate from both sketches drops
the unlikely ones, and the rest is confirmed on the full shingle sets.

Copies never meet each other pair by pair. Documents with the same shingles
are one class from the start; inside a band's bucket every class is compared
with the bucket's first. What this leaves in different components is compared in
blocks, first by sketches and, where some look alike, by full sets. A block
tells which components belong together, not which pairs are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from wearspark.llm.blocks import BLOCK_KEYS, SIMILARITY_PERCENT, linked, still_apart
from wearspark.llm.components import connected_components
from wearspark.llm.scratch import saved
from wearspark.llm.words import chunks, find_words, mix, shingle_sets

SHINGLE_WORDS = 5

#: Registers of a sketch, the base of their spacing, and the rate of the random values.
REGISTERS, BASE, RATE = 128, 1.001, 20.0
#: Registers of each band; a register is in three. At 75% similarity two documents miss all bands about once in 100,000 times.
BANDS = np.concatenate([np.arange(REGISTERS) * step % REGISTERS for step in (1, 3, 5)]).reshape(-1, 6)
#: Pairs are dropped unread if their estimate lies so far below the threshold, over five standard errors.
MARGIN = 0.2


def set_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set of 64-bit hashes, a row per set; sets may not be empty.

    Every element sends values at random times to random registers, and a
    register keeps the earliest. Late values can't matter once each register
    has one, so all elements together send only about as many as there are
    registers, times a logarithm.
    """
    size = np.array([len(s) for s in sets])
    best = np.full(len(sets) * REGISTERS, np.inf)
    open_, limit = np.arange(len(sets)), (np.log(REGISTERS) + 6) / (RATE * np.maximum(size, 1))
    while len(open_):
        value = np.concatenate([sets[k] for k in open_])
        owner = np.repeat(open_, size[open_])
        time = np.zeros(len(value))
        best.reshape(-1, REGISTERS)[open_] = np.inf
        while len(value):
            value = mix(value + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((value >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (RATE * REGISTERS)
            early = time <= limit[owner]
            value, owner, time = value[early], owner[early], time[early]
            np.minimum.at(best, owner * REGISTERS + (value % np.uint64(REGISTERS)).astype(np.int64), time)
        open_ = open_[~np.isfinite(best.reshape(-1, REGISTERS)[open_]).all(axis=1)]
        limit[open_] *= 2
    registers = np.floor(1 - np.log(best) / np.log(BASE))
    return np.clip(registers, 0, 65535).astype("<u2").reshape(-1, REGISTERS)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, from both sketches and the sets' known sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    p, q = (-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - (1 - u) * grid, (1 - u) - u * grid))
    logs = [np.log(np.maximum(x, 1e-12)) for x in (p, q, 1 - p - q)]
    fit = above * logs[0] + below * logs[1] + (a.shape[1] - above - below) * logs[2]
    return grid[np.arange(len(grid)), fit.argmax(axis=1)]


_SKETCH = pa.struct([("n", pa.int64()), ("k1", pa.int64()), ("k2", pa.int64()), ("registers", pa.binary())])


@arrow_udf(T.StructType().add("n", "long").add("k1", "long").add("k2", "long").add("registers", "binary"))
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out = []
        for _, part in chunks(texts):
            sets = shingle_sets(find_words(part), SHINGLE_WORDS)
            full = [s for s in sets if len(s)]
            rows = iter(set_sketches(full) if full else ())
            for s in sets:
                keys = (mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()) if len(s) else (0, 0)
                k1, k2 = np.array(keys, dtype=np.uint64).view(np.int64).tolist()
                out.append({"n": len(s), "k1": k1, "k2": k2, "registers": next(rows).tobytes() if len(s) else None})
        yield pa.array(out, type=_SKETCH)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, REGISTERS)


@arrow_udf(T.ArrayType(T.LongType()))
def _buckets(sketches: pa.Array) -> pa.Array:
    x, out = _registers(sketches).astype(np.uint64), np.zeros((len(sketches), len(BANDS)), dtype=np.uint64)
    for k, band in enumerate(BANDS):
        out[:, k] = k
        for register in band:
            out[:, k] = mix(out[:, k] * np.uint64(0x9E3779B97F4A7C15) + x[:, register] + np.uint64(1))
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(BANDS), out.view(np.int64).ravel())


@arrow_udf(T.DoubleType())
def _estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    x, y = _registers(a), _registers(b)
    sizes = [c.to_numpy(zero_copy_only=False).astype(float) for c in (size_a, size_b)]
    parts = [likely_similarity(*(c[k : k + 4096] for c in (x, y, *sizes))) for k in range(0, len(x), 4096)]
    return pa.array(np.concatenate([np.zeros(0), *parts]))


def _sets_by_row(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingles of each text, found once for equal texts."""
    coded = texts.dictionary_encode()
    sets = [s for _, part in chunks(coded.dictionary) for s in shingle_sets(find_words(part), SHINGLE_WORDS)]
    return (sets[k] for k in coded.indices.to_pylist())


@arrow_udf(T.LongType())
def _shared_shingles(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        out: list[int] = []
        for at, part in chunks(a):
            for x, y in zip(_sets_by_row(part), _sets_by_row(b.slice(at, len(part))), strict=True):
                both = np.sort(np.concatenate([x, y]))
                out.append(int((both[1:] == both[:-1]).sum()))
        yield pa.array(out, type=pa.int64())


def _similar(shared: Column, size_a: Column, size_b: Column) -> Column:
    return 100 * shared >= SIMILARITY_PERCENT * (size_a + size_b - shared)


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of classes that are similar enough: sizes first, then sketches, then full sets."""

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select(*(F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in of.columns))

    sized = pairs.join(side(classes, "a"), "a").join(side(classes, "b"), "b")
    fits = 100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b")
    likely = sized.filter(fits).filter(_estimate("registers_a", "registers_b", "n_a", "n_b") >= SIMILARITY_PERCENT / 100 - MARGIN)
    # Stored, so that no task needs workers for sketches and for texts at once.
    likely = saved(likely.select("a", "b", "n_a", "n_b"), "likely-pairs")
    read = likely.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    return read.filter(_similar(_shared_shingles("text_a", "text_b"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def _alike(rows: pa.Table) -> pa.RecordBatch:
    """The rows of some blocks whose sketch agrees often enough with that of another component's row in the block."""
    roots, n = (rows[c].to_numpy() for c in ("root", "n"))
    keys = np.stack([rows[c].to_numpy() for c in BLOCK_KEYS])
    x = _registers(rows["registers"])
    found, at, step = np.zeros(len(x), dtype=bool), np.arange(len(x)), 1
    while len(at := at[at + step < len(x)]):
        at = at[(keys[:, at] == keys[:, at + step]).all(axis=0)]
        fits = 100 * np.minimum(n[at], n[at + step]) >= SIMILARITY_PERCENT * np.maximum(n[at], n[at + step])
        a = at[fits & (roots[at] != roots[at + step])]
        a = a[(x[a] == x[a + step]).mean(axis=1) >= SIMILARITY_PERCENT / 100 - MARGIN]
        found[a] = found[a + step] = True
        step += 1
    return rows.select([*BLOCK_KEYS, "a"]).filter(pa.array(found)).combine_chunks()


def _by_block(work: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to runs of whole blocks, in rows sorted by block; a batch's last block waits for the next batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            keys = np.stack([table[c].to_numpy() for c in BLOCK_KEYS])
            last = int((keys == keys[:, -1:]).all(axis=0).argmax()) if len(table) else 0
            yield from work(table.slice(0, last)).to_batches()
            held = table.slice(last)
        if held is not None:
            yield from work(held).to_batches()

    return apply


@arrow_udf(T.ArrayType(T.LongType()))
def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([s.view(np.int64) for _, part in chunks(texts) for s in shingle_sets(find_words(part), SHINGLE_WORDS)], pa.list_(pa.int64()))


def _linked_in_blocks(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join components within blocks: fewer than the blocks have rows, however many pairs are similar."""
    sketched = apart.repartition(*BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS)
    likely = saved(sketched.mapInArrow(_by_block(_alike), "bucket long, i long, j long, a long"), "likely")
    sets = texts.join(likely.select(F.col("a").alias("id")).distinct(), "id", "left_semi").select(F.col("id").alias("a"), _shingles("text").alias("shingles"))
    return likely.join(sets, "a").groupBy(*BLOCK_KEYS).applyInArrow(linked, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id``, ``kept``.

    Words are separated by ASCII white space, after A-Z became a-z. A document
    is the set of its distinct 5-word shingles; one with fewer words is a
    single shingle; null and blank texts have none and are linked with
    nothing. Documents are linked if their sets overlap by 75% or more.
    ``component_id`` is the smallest id that links reach, and the document
    with that id is kept. Ids must be whole numbers, each once.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = saved(docs.select("id", _sketch("text").alias("s")).select("id", "s.*"), "sketches")
    same = saved(sets.filter("n > 0").groupBy("n", "k1", "k2").agg(F.min("id").alias("class")), "classes")
    classes = sets.select("id", "n", "registers").join(same.select(F.col("class").alias("id")), "id", "left_semi")

    dealt = classes.select(F.col("id").alias("a"), "n", F.explode(_buckets("registers")).alias("bucket"))
    crowded = dealt.groupBy("bucket").agg(F.min("a").alias("b"), F.max("a").alias("last")).filter("b < last").drop("last")
    buckets = saved(dealt.join(crowded, "bucket"), "buckets")

    near = buckets.select(F.col("a").alias("id")).distinct()
    texts = saved(docs.join(near, "id", "left_semi"), "texts")
    classes = saved(classes.join(near, "id", "left_semi"), "candidates")
    links = saved(_confirmed(buckets.select("a", "b").filter("a <> b").distinct(), classes, texts), "links")

    roots = connected_components(links)

    more = saved(_linked_in_blocks(still_apart(buckets, roots, classes.withColumnRenamed("id", "a")), texts), "links")
    if not more.isEmpty():
        roots = connected_components(roots.union(more), "id", "root")

    labels = same.join(roots.withColumnRenamed("id", "class"), "class", "left").select("n", "k1", "k2", F.coalesce("root", "class").alias("root"))
    out = sets.select("id", "n", "k1", "k2").join(saved(labels, "labels"), ["n", "k1", "k2"], "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def remove_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without all but the first (by id) of each group of near-duplicates, with their own columns."""
    kept = near_duplicate_groups(docs, id, text).filter("kept").select(id)
    return docs.join(kept, id, "left_semi")
