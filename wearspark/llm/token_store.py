"""Token ids of documents in binary blocks that can be read by document.

A block holds the raw ids of a run of documents and a minimal perfect hash of
their keys. The hash gives a document's place in the block in constant time,
a stored fingerprint tells whether the document is there at all, and the keys
themselves are not needed to find it. Blocks are rows of a Parquet table, so
any store that Spark writes to will do, and a task that dies leaves nothing
half-written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearspark.llm.word_cache import WordCache
from wearspark.llm.words import chunks, find_words, mix

BLOCK_TOKENS = 1 << 20
#: Text that is encoded at once, in bytes. Arrays of a piece take about 20 times as much.
PIECE_BYTES = 1 << 20
#: A level of the hash has so many places per key that is still without one.
_SPACE = 1.6

BLOCKS = "part int, block int, first_key long, last_key long, keys array<long>, sizes array<int>, tokens long, ids binary, levels binary, places binary"
_BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
        ("tokens", pa.int64()), ("ids", pa.binary()), ("levels", pa.binary()), ("places", pa.binary()),
    ]
)
_PLACE = np.dtype([("print", "<u4"), ("start", "<u4"), ("length", "<u4")])


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64((level * 0x9E3779B97F4A7C15 + 0xA5A5) % 2**64))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_level_hash(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of bits for distinct keys: a key's place is the set bit of the first level where it is alone.

    The number of set bits before it, over all levels, numbers the keys from 0
    without gaps.
    """
    levels = []
    while len(keys):
        size = int(_SPACE * len(keys)) + 1
        at = (_level_hash(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def find_places(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key; any number, or -1, for keys that the hash wasn't built for."""
    out, left, before = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
    for number, bits in enumerate(levels):
        at = (_level_hash(keys[left], number) % np.uint64(len(bits))).astype(np.int64)
        rank = np.cumsum(bits)
        hit = bits[at]
        out[left[hit]] = before + rank[at[hit]] - 1
        before += int(rank[-1])
        left = left[~hit]
    return out


def _block(part: int, number: int, keys: list[int], rows: list[np.ndarray]) -> dict:
    length = np.array([len(r) for r in rows])
    start = np.cumsum(length) - length
    values = np.array(keys, dtype=np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    levels = build_hash(values[first])
    places = np.zeros(len(first), dtype=_PLACE)
    at = find_places(levels, values[first])
    places["print"][at], places["start"][at], places["length"][at] = _fingerprint(values[first]), start[first], length[first]
    packed = b"".join(len(bits).to_bytes(4, "little") + np.packbits(bits).tobytes() for bits in levels)
    ids = np.concatenate(rows).astype("<u4").tobytes()
    return {
        "part": part, "block": number, "first_key": keys[0], "last_key": keys[-1], "keys": keys, "sizes": length.tolist(),
        "tokens": int(length.sum()), "ids": ids, "levels": packed, "places": places.tobytes(),
    }


class Encoder:
    """Token ids of whole texts by a tokenizer that joins no text across white space, nor letters and marks.

    Such a tokenizer gives a text the ids of its words one after the other, so
    each distinct word is encoded once and kept.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given each task its cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.folds = '"Lowercase"' in definition
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.cache, self.ids, self.held = WordCache(), np.zeros(1 << 16, dtype=np.uint32), 0

    def _learn(self, words: list[str]) -> np.ndarray:
        rows = [x.ids for k in range(0, len(words), 4096) for x in self.tokenizer.encode_batch_fast(words[k : k + 4096], add_special_tokens=False)]
        length = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
        new = np.fromiter((i for r in rows for i in r), dtype=np.uint32, count=int(length.sum()))
        if self.held + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.held], np.zeros(len(self.ids) + len(new), dtype=np.uint32)])
        start = self.held + np.cumsum(length) - length
        self.ids[self.held : self.held + len(new)] = new
        self.held += len(new)
        return (start << 24) | length

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without special tokens at its ends."""
        if self.held > 1 << 23:
            self.forget()
        words = find_words(texts, part_marks=True)
        if not self.folds or any(s in words.data.tobytes() for s in self.special):
            words = find_words(texts, lower=False)

        def learn(at: np.ndarray) -> np.ndarray:
            return self._learn([words.data[a:b].tobytes().decode() for a, b in zip(words.starts[at], words.ends[at], strict=True)])

        found = self.cache.look_up(words.hashes, learn)
        start, length = found >> 24, found & 0xFFFFFF
        upto = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - upto[:-1], length) + np.arange(upto[-1])]
        return np.split(ids, upto[words.first[1:-1]])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's JSON file in ``folder``, by default that in the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of each document, closed by ``end_id``, in ascending order of ``id``.

    ``definition`` is the JSON text of a tokenizer as ``Encoder`` needs it. Null texts are
    empty; rows without an id are left out. Documents with equal ids are all
    written; a lookup finds the first of them. An empty table gives no blocks.
    """
    # A worker process keeps a broadcast value, and with it the words that its earlier tasks encoded.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys: list[int] = []
        rows: list[np.ndarray] = []
        held = 0
        for batch in batches:
            kept = shared.value
            encoder = kept.get("encoder") or kept.setdefault("encoder", Encoder(kept["definition"]))
            ids = batch.column("id").to_pylist()
            for at, texts in chunks(batch.column("text"), PIECE_BYTES):
                for key, row in zip(ids[at : at + len(texts)], encoder.encode(texts), strict=True):
                    keys.append(key)
                    rows.append(np.append(row, np.uint32(end_id)))
                    held += len(row) + 1
                    if held >= BLOCK_TOKENS:
                        yield pa.RecordBatch.from_pylist([_block(part, number, keys, rows)], _BLOCK_ARROW)
                        keys, rows, held, number = [], [], 0, number + 1
        if keys:
            yield pa.RecordBatch.from_pylist([_block(part, number, keys, rows)], _BLOCK_ARROW)

    given = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null")
    given.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, BLOCKS).write.parquet(path)


def _unpack(block: dict) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    levels, at, packed = [], 0, block["levels"]
    while at < len(packed):
        size = int.from_bytes(packed[at : at + 4], "little")
        end = at + 4 + (size + 7) // 8
        levels.append(np.unpackbits(np.frombuffer(packed[at + 4 : end], dtype=np.uint8), count=size).astype(bool))
        at = end
    return levels, np.frombuffer(block["places"], dtype=_PLACE), np.frombuffer(block["ids"], dtype="<u4")


def read_by_key(block: dict, keys: np.ndarray) -> list[np.ndarray | None]:
    """Ids of each key's document in a block, None if the fingerprint says that it isn't there."""
    levels, places, ids = _unpack(block)
    at = find_places(levels, keys)
    there = (at >= 0) & (places["print"][at] == _fingerprint(keys))
    return [ids[p["start"] : p["start"] + p["length"]] if ok else None for ok, p in zip(there.tolist(), places[at], strict=True)]


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """Rows ``(key, ids)`` of some documents; only blocks whose range of keys holds one are read."""
    wanted = np.array(sorted(set(keys)), dtype=np.int64)
    within = F.exists(F.lit(wanted.tolist()), lambda k: k.between(F.col("first_key"), F.col("last_key"))) if len(wanted) else F.lit(False)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                inside = wanted[(wanted >= block["first_key"]) & (wanted <= block["last_key"])]
                found = [(k, r) for k, r in zip(inside.tolist(), read_by_key(block, inside), strict=True) if r is not None]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([r.tolist() for _, r in found], pa.list_(pa.int64()))], ["key", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path).filter(within).select("first_key", "last_key", "ids", "levels", "places")
    return blocks.mapInArrow(find, "key long, ids array<long>")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found by its key: ``key``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` is the number of ids of all documents before it. The checksum is
    that of the ids as little-endian unsigned 32-bit integers. Documents that
    share a key follow the first one, which is the one found by it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                keys, sizes = np.array(block["keys"], dtype=np.int64), np.array(block["sizes"], dtype=np.int64)
                start, ids = np.cumsum(sizes) - sizes, np.frombuffer(block["ids"], dtype="<u4")
                again = np.concatenate([[False], keys[1:] == keys[:-1]])
                rows = [ids[a : a + n] if x else row for x, row, a, n in zip(again, read_by_key(block, keys), start, sizes, strict=True)]
                numbers = ([f(r) for r in rows] for f in (len, lambda r: zlib.crc32(r.tobytes())))
                place = (pa.array([block[c]] * len(keys), pa.int32()) for c in ("part", "block"))
                yield pa.RecordBatch.from_arrays([*place, pa.array(keys), pa.array(start), *(pa.array(x, pa.int64()) for x in numbers)], names)

    names = ["part", "block", "key", "start", "n_tokens", "ids_crc32"]
    blocks = spark.read.schema(BLOCKS).parquet(path)
    held = blocks.groupBy("part").agg(F.sum("tokens").alias("held"))
    parts = held.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("earlier"))
    inner = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    starts = blocks.select("part", "block", inner.alias("inner")).join(parts, "part").select("part", "block", (F.col("inner") + F.col("earlier")).alias("before"))
    documents = blocks.select("part", "block", "keys", "sizes", "ids", "levels", "places").mapInArrow(read, "part int, block int, key long, start long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "block"]).select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
