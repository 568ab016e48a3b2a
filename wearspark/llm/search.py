"""Ranked full-text search over an inverted index in shards.

An index shard is one row of a Parquet table: for each term the documents that
hold it, in blocks of 128, with the most occurrences and the shortest document
of each block. These bound what a block can add to a score, so a search reads
in full only the lists that can lift a document among the best, and of the
others only the blocks that still matter. Shards are searched apart, and their
best documents are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearspark.llm.scratch import saved
from wearspark.llm.words import ALPHANUMERIC, chunks, distinct, find_words

#: A shard takes documents until it has so many words.
SHARD_WORDS = 1 << 21
BLOCK = 128
#: Queries are sent to the shards in groups of about so many terms.
QUERY_TERMS = 1 << 20

#: Arrays of a shard: per document, per term and per block of a term's list, and the packed lists.
_ARRAYS = {
    "ids": "<i8", "lengths": "<i8", "terms": "<u8", "holders": "<i4", "first_block": "<i4",
    "last": "<i4", "most": "<i4", "shortest": "<i8", "ends": "<i8", "lists": "u1",
}
INDEX = "docs long, words long, " + ", ".join(f"{name} binary" for name in _ARRAYS)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write numbers with seven bits a byte, the last byte of each below 128; also returns where each number ends."""
    sizes = 1 + sum((values >> (7 * k) > 0).astype(np.int64) for k in range(1, 9))
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(int(sizes.max(initial=0))):
        longer = np.flatnonzero(sizes > k)
        part = (values[longer] >> (7 * k)) & 127
        out[ends[longer] - sizes[longer] + k] = part | ((sizes[longer] > k + 1) << 7)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def _shard(ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> dict:
    """Invert some documents. They are numbered by length, so that those of a block are about equally long."""
    order = np.argsort(lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    ids, lengths = ids[order], lengths[order]
    docs = np.repeat(np.arange(len(ids)), lengths)
    hashes = hashes[np.arange(len(hashes)) + np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)]
    by_term = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[by_term], docs[by_term]
    # One posting per term and document.
    new_term = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = np.flatnonzero(new_term | np.concatenate([[True], docs[1:] != docs[:-1]]))
    times = np.diff(np.append(first, len(docs)))
    docs, starts_list = docs[first], new_term[first]
    term_at = np.flatnonzero(starts_list)
    within = np.arange(len(docs)) - np.repeat(term_at, np.diff(np.append(term_at, len(docs))))
    block_at = np.flatnonzero(within % BLOCK == 0)
    gaps = docs - np.where(starts_list, -1, np.concatenate([[-1], docs[:-1]])) - 1
    lists, ends = pack(np.column_stack([gaps, times - 1]).ravel())
    block_end = np.append(block_at[1:], len(docs)) - 1
    arrays = {
        "ids": ids, "lengths": lengths, "terms": hashes[first][term_at], "holders": np.diff(np.append(term_at, len(docs))), "first_block": np.searchsorted(block_at, term_at),
        "last": docs[block_end], "most": np.maximum.reduceat(times, block_at), "shortest": lengths[docs[block_at]], "ends": ends[1::2][block_end], "lists": lists,
    }
    return {"docs": len(ids), "words": int(lengths.sum())} | {name: arrays[name].astype(kind).tobytes() for name, kind in _ARRAYS.items()}


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shape = pa.schema([("docs", pa.int64()), ("words", pa.int64()), *((name, pa.binary()) for name in _ARRAYS)])
    held: list[tuple] = []
    size = 0
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for at, texts in chunks(batch.column("text")):
            words = find_words(texts, ALPHANUMERIC)
            lengths = np.diff(words.first)
            some = np.flatnonzero(lengths)
            held.append((ids[at + some], lengths[some], words.hashes))
            size += len(words.hashes)
            if size >= SHARD_WORDS:
                yield pa.RecordBatch.from_pylist([_shard(*map(np.concatenate, zip(*held, strict=True)))], shape)
                held, size = [], 0
    if size:
        yield pa.RecordBatch.from_pylist([_shard(*map(np.concatenate, zip(*held, strict=True)))], shape)


def write_index(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> None:
    """Index the letters and digits of whole texts under the new folder ``path``.

    Only A-Z is folded to lower case. Texts without terms, and null ones, are
    not part of the index, nor are rows without an id. Ids are whole numbers.
    A text is held in memory whole.
    """
    given = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null and text is not null")
    given.mapInArrow(_invert, INDEX).write.parquet(path)


class Corpus(NamedTuple):
    """What scores need to know of all shards."""

    docs: int
    words: int

    def weight(self, holders: int) -> int:
        """Weight of a term by the number of documents that hold it."""
        return math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holders + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much documents of some lengths dampen their terms: 100 for one of average length."""
        # Python's whole numbers, as the product can exceed 64 bits.
        return np.array([10 + 90 * n * self.docs // self.words for n in lengths.tolist()], dtype=np.int64)


def _gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


class _List:
    """The documents of one term in one shard."""

    def __init__(self, shard: dict[str, np.ndarray], term: int, weight: int) -> None:
        a = int(shard["first_block"][term])
        b = int(shard["first_block"][term + 1]) if term + 1 < len(shard["terms"]) else len(shard["last"])
        self.shard, self.weight, self.first, self.last = shard, weight, a, shard["last"][a:b]
        self.highest = weight * _gain(shard["most"][a:b].astype(np.int64), shard["block_damping"][a:b])
        self.bound = int(self.highest.max())
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, ascending, and what the term adds to their scores."""
        ends, at = self.shard["ends"], blocks + self.first
        starts = np.where(at > 0, ends[at - 1], 0)
        sizes = ends[at] - starts
        data = self.shard["lists"][np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]
        gaps, times = unpack(data).reshape(-1, 2).T
        docs = np.cumsum(gaps + 1)
        # A block's documents follow the last one of the block before it.
        close = np.searchsorted(docs, np.cumsum(np.diff(np.concatenate([[-1], self.last]))[blocks]))
        counts = np.diff(np.concatenate([[-1], close]))
        docs += np.repeat(self.last[blocks] - docs[close], counts)
        return docs, self.weight * _gain(times + 1, self.shard["damping"][docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.read(np.arange(len(self.last)))
        return self.whole

    def limits(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block where each document would be, and the most that the term can add to it."""
        block = np.searchsorted(self.last, docs)
        return block, np.append(self.highest, 0)[block]

    def gains(self, docs: np.ndarray, block: np.ndarray) -> np.ndarray:
        """What the term adds to some documents, reading only their blocks."""
        inside = np.unique(block[block < len(self.last)])
        if not len(inside):
            return np.zeros(len(docs), dtype=np.int64)
        there, gain = self.whole or self.read(inside)
        at = np.minimum(np.searchsorted(there, docs), len(there) - 1)
        return np.where(there[at] == docs, gain[at], 0)


def _best(lists: list[_List], size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one shard that can be among the ``top`` of a query, with their scores.

    The strongest list is scored in full. Its best documents set a threshold,
    which parts the other lists: documents in none of the essential ones
    can't reach it.
    """
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0)
    seen = np.zeros(size, dtype=bool)
    docs, scores, least, start = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, 0
    while rest[start] >= least:
        stop = int(np.argmax(rest < least)) if start else 1
        total = np.zeros(size, dtype=np.int64)
        for x in lists[start:stop]:
            there, gain = x.all()
            total[there] += gain
        total[seen] = 0
        found = np.flatnonzero(total)
        seen[found] = True
        reached = total[found]
        for x, after in zip(lists[stop:], rest[stop + 1 :], strict=True):
            block, limit = x.limits(found)
            kept = reached + limit + after >= least
            found, reached, block = found[kept], reached[kept], block[kept]
            reached = reached + x.gains(found, block)
        docs, scores, start = np.append(docs, found), np.append(scores, reached), stop
        if len(scores) >= top:
            least = max(1, int(np.partition(scores, -top)[-top]))
    kept = scores >= least
    return docs[kept], scores[kept]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in chunks(batch.column("text")):
            words = find_words(texts, ALPHANUMERIC)
            rows = [distinct(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("query").slice(at, len(texts)), pa.array(rows, pa.list_(pa.int64()))], ["query", "terms"])


def _search_shards(index: DataFrame, queries: list[tuple[int, list[int]]], corpus: Corpus, top: int) -> DataFrame:
    """The best documents of every shard for some queries: rows (number, doc, score)."""
    sc = index.sparkSession.sparkContext
    terms = distinct(np.concatenate([np.array(t, dtype=np.int64) for _, t in queries]).view(np.uint64))
    wanted = sc.broadcast(terms)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, holders = (np.frombuffer(row[c], dtype=_ARRAYS[c]) for c in ("terms", "holders"))
                at = np.flatnonzero(np.isin(known, wanted.value, assume_unique=True))
                yield pa.RecordBatch.from_arrays([pa.array(known[at].view(np.int64)), pa.array(holders[at].astype(np.int64))], ["term", "holders"])

    counts = index.select("terms", "holders").mapInArrow(holders, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders"))
    weights = np.zeros(len(terms), dtype=np.int64)
    for row in counts.collect():
        weights[np.searchsorted(terms, np.uint64(row["term"] % 2**64))] = corpus.weight(row["holders"])
    asked = sc.broadcast((weights, [(number, np.searchsorted(terms, np.array(t, dtype=np.int64).view(np.uint64))) for number, t in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, (weights, queries) = wanted.value, asked.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(batch.schema.get_field_index(c))[i].as_buffer() for c in _ARRAYS}
                shard = {c: np.frombuffer(data, dtype=_ARRAYS[c]) for c, data in row.items()}
                shard["damping"], shard["block_damping"] = corpus.damping(shard["lengths"]), corpus.damping(shard["shortest"])
                place = np.minimum(np.searchsorted(shard["terms"], terms), len(shard["terms"]) - 1)
                there = (shard["terms"][place] == terms) & (weights > 0)
                lists = {int(t): _List(shard, int(place[t]), int(weights[t])) for t in np.flatnonzero(there)}
                for number, query in queries:
                    held = [lists[t] for t in query.tolist() if t in lists]
                    if held:
                        docs, scores = _best(held, len(shard["ids"]), top)
                        ids = shard["ids"][docs]
                        best = np.lexsort((ids, -scores))[:top]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), number)), pa.array(ids[best]), pa.array(scores[best])], ["number", "doc", "score"])

    return index.mapInArrow(search, "number long, doc long, score long")


def search(spark: SparkSession, path: str, queries: DataFrame, top: int = 10, id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` documents of an index for each query: ``id``, rank, doc_id, score.

    A score sums the query's terms, once each, by how rare a term is and how
    much of the document it makes up. Documents that share no term with the
    query are not listed. Equal scores are ranked by ascending doc_id. Queries
    with equal ids are one query with all their terms.
    """
    index = spark.read.schema(INDEX).parquet(path)
    given = queries.select(F.col(id).alias("query"), F.col(text).cast("string").alias("text"))
    shape = f"query {given.schema['query'].dataType.simpleString()}, terms array<long>"
    terms = given.mapInArrow(_terms, shape).groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    asked = saved(terms.withColumn("number", F.monotonically_increasing_id()), "queries")
    corpus = Corpus(*(x or 0 for x in index.agg(F.sum("docs"), F.sum("words")).first()))
    parts = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
    found = spark.createDataFrame([], "number long, doc long, score long")
    for part in range(parts if corpus.docs else 0):
        group = [(r["number"], r["terms"]) for r in asked.filter(F.pmod(F.hash("number"), F.lit(parts)) == part).collect() if r["terms"]]
        if group:
            found = found.union(_search_shards(index, group, corpus, top))
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(asked, "number").select(F.col("query").alias(id), "rank", F.col("doc").alias("doc_id"), "score")
