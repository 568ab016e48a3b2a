"""Find documents that hold benchmark text, with suffix arrays over the training words.

Each task turns its documents, a few megabytes at a time, into a suffix array
of words and looks up every benchmark suffix in it by binary search, word by
word. All occurrences of a suffix are neighbours in the array, so one search
finds every place that repeats a benchmark passage. Documents never move
between tasks: the work is one pass over the corpus, whatever is common in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wearspark.llm.scratch import new_name, saved
from wearspark.llm.words import ALPHANUMERIC, Words, chunks, find_words, windows

WINDOW_WORDS = 13
#: Benchmark text that one pass over the documents looks for; more text takes more passes.
BLOCK_BYTES = 16 << 20
#: Training suffixes are sorted only if so many of their first words begin a benchmark suffix.
ANCHOR_WORDS = 4


class Suffixes(NamedTuple):
    """Benchmark windows: a row of word hashes each (0 after its end), its length, and the items that have it."""

    words: np.ndarray
    length: np.ndarray
    items: list[np.ndarray]
    anchor: int
    anchors: np.ndarray


def benchmark_suffixes(item_ids: pa.Array, texts: pa.Array, window: int = WINDOW_WORDS) -> Suffixes:
    """The distinct windows of the items; an item of fewer words is one window, one without words has none."""
    rows: dict[bytes, set] = {}
    ids = item_ids.to_pylist()
    for at, part in chunks(texts):
        found = find_words(part, ALPHANUMERIC)
        for k, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True)):
            for start in range(a, max(a + (b > a), b - window + 1)):
                row = np.zeros(window, dtype=np.uint64)
                row[: min(window, b - start)] = found.hashes[start : min(b, start + window)]
                rows.setdefault(row.tobytes(), set()).add(ids[at + k])
    words = np.frombuffer(b"".join(rows), dtype=np.uint64).reshape(-1, window)
    length = (words != 0).sum(axis=1)
    anchor = int(min([ANCHOR_WORDS, *length]))
    anchors = np.array([windows(row[:anchor], anchor)[0] for row in words], dtype=np.uint64)
    items = [np.array(sorted(i for i in x if i is not None), dtype=np.int64) for x in rows.values()]
    return Suffixes(words, length, items, anchor, np.unique(anchors))


def suffix_array(words: Words, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the training suffixes in the order of their words, and those words (0 after a text's end)."""
    starts = windows(words.hashes, wanted.anchor)
    seen = np.zeros(1 << 20, dtype=bool)
    seen[wanted.anchors & np.uint64(0xFFFFF)] = True
    at = np.flatnonzero(seen[starts & np.uint64(0xFFFFF)])
    at = at[np.isin(starts[at], wanted.anchors)]
    end = words.first[np.searchsorted(words.first, at, "right")]
    place = at[:, None] + np.arange(wanted.words.shape[1])
    rows = np.where(place < end[:, None], words.hashes[np.minimum(place, len(words.hashes) - 1)], np.uint64(0))
    order = np.lexsort(rows.T[::-1])
    return at[order], rows[order]


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each value in its own range of a column, all at once."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        x = column[np.minimum(mid, len(column) - 1)]
        right = open_ & ((x <= value) if after else (x < value))
        low = np.where(right, mid + 1, low)
        high = np.where(open_ & ~right, mid, high)
    return low


def search(rows: np.ndarray, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that occur whole, by number, and the range of the suffix array that starts with each."""
    alive = np.arange(len(wanted.words))
    low, high = np.zeros(len(alive), dtype=np.int64), np.full(len(alive), len(rows), dtype=np.int64)
    found = []
    for depth in range(wanted.words.shape[1] + 1):
        whole = wanted.length[alive] == depth
        found.append((alive[whole], low[whole], high[whole]))
        alive, low, high = alive[~whole], low[~whole], high[~whole]
        if not len(alive) or not len(rows):
            break
        column, value = np.ascontiguousarray(rows[:, depth]), wanted.words[alive, depth]
        low, high = _bound(column, low, high, value, after=False), _bound(column, low, high, value, after=True)
        alive, low, high = alive[low < high], low[low < high], high[low < high]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def match_texts(texts: pa.Array, wanted: Suffixes) -> list[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text: its number of words, its runs of hit words as (start, end), and the ids of the items found."""
    words = find_words(texts, ALPHANUMERIC)
    sizes = np.diff(words.first)
    runs: list[list[tuple[int, int]]] = [[] for _ in sizes]
    items: list[set[int]] = [set() for _ in sizes]
    if len(wanted.words) and len(words.hashes) >= wanted.anchor:
        positions, rows = suffix_array(words, wanted)
        edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        for window, low, high in zip(*(x.tolist() for x in search(rows, wanted)), strict=True):
            at = positions[low:high]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + wanted.length[window], -1)
            for text in np.unique(np.searchsorted(words.first, at, "right") - 1).tolist():
                items[text].update(wanted.items[window].tolist())
        hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
        opens = hit[1:-1] & ~hit[:-2]
        opens[words.first[:-1][sizes > 0]] |= hit[1:-1][words.first[:-1][sizes > 0]]
        closes = hit[1:-1] & ~hit[2:]
        closes[words.first[1:][sizes > 0] - 1] |= hit[1:-1][words.first[1:][sizes > 0] - 1]
        for a, b in zip(np.flatnonzero(opens), np.flatnonzero(closes) + 1, strict=True):
            text = int(np.searchsorted(words.first, a, "right")) - 1
            runs[text].append((int(a - words.first[text]), int(b - words.first[text])))
    return list(zip(sizes.tolist(), runs, items, strict=True))


_FOUND = "n_words long, runs array<struct<a:long,b:long>>, item_ids array<long>"
_FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
        ("item_ids", pa.list_(pa.int64())),
    ]
)


def _finder(spark, block: pa.Table, window: int):
    shared = spark.sparkContext.broadcast(tuple(benchmark_suffixes(block["item"].combine_chunks(), block["text"].combine_chunks(), window)))

    @arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = Suffixes(*shared.value)
        for texts in batches:
            out = []
            for _, part in chunks(texts):
                for n, runs, items in match_texts(part, wanted):
                    out.append({"n_words": n, "runs": [{"a": a, "b": b} for a, b in runs], "item_ids": sorted(items)})
            yield pa.array(out, type=_FOUND_ARROW)

    return find


def _summary(found: Column) -> Column:
    """What all blocks found in a text. Column functions alone, so that a task needs no second Python worker for it."""
    empty = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("a", "b", "hit", "longest")))

    def add(run: Column, to: Column) -> Column:
        start = F.when(to["a"] < run["b"], run["a"]).otherwise(to["a"])
        end = F.greatest(run["b"], to["b"])
        hit = run["hit"] + F.greatest(F.lit(0).cast("long"), to["b"] - F.greatest(to["a"], run["b"]))
        return F.struct(start.alias("a"), end.alias("b"), hit.alias("hit"), F.greatest(run["longest"], end - start).alias("longest"))

    joined = F.aggregate(F.array_sort(F.flatten(found["runs"])), empty, add)
    items = F.array_sort(F.array_distinct(F.flatten(found["item_ids"])))
    return F.struct(found[0]["n_words"].alias("n_words"), joined["hit"].alias("n_hit"), joined["longest"].alias("longest_hit"), items.alias("item_ids"))


def with_matches(
    docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Add a struct column ``into``: the words of a text, those inside a benchmark window, and the items found.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, after A-Z became a-z. A window is ``window`` words of an
    item in a row; an item of fewer words is one window. Fields: ``n_words``,
    ``n_hit`` (words inside any occurrence), ``longest_hit`` (longest run of
    them), ``item_ids`` (sorted, each once). Null and empty texts have no
    words; items without words match nothing; items with a null id count as
    hits but are not listed. An existing column ``into`` is replaced.

    The benchmark is looked up in blocks of bounded size, each with its own
    pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).cast("string").alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    names = []
    for k in range(blocks):
        block = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        names.append(f"{into}__{k}")
        docs = docs.withColumn(names[-1], _finder(spark, block.toArrow(), window)(F.col(text)))
        docs = saved(docs, "decontamination") if blocks > 1 else docs
    return docs.withColumn(into, _summary(F.array(*names))).drop(*names)


def contaminated(matches: Column) -> Column:
    """A document is contaminated if benchmark passages make up 5% of its words or more."""
    return (matches["n_hit"] > 0) & (20 * matches["n_hit"] >= matches["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """Documents that are not contaminated, with their own columns."""
    name = new_name(docs, "matches")
    kept = with_matches(docs, benchmark, name, **columns)
    return kept.filter(~contaminated(kept[name])).drop(name)
