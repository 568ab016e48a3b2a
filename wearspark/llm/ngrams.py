"""Word-pair language model with modified Kneser-Ney smoothing, and the likelihood of texts under it.

Spark counts words and pairs of neighbouring words. The counts end up as sorted
arrays of hashes in files of the shared folder, cut by hash range. A worker
maps a file into memory for the lookups of a batch and lets it go again, so a
model may be much larger than a worker's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wearspark.llm.scratch import saved
from wearspark.llm.words import chunks, find_words, mix

#: A file holds about so many different words, or the pairs of so many tokens. A task makes each in memory.
FILE_WORDS, FILE_TOKENS = 1 << 20, 1 << 22
#: A task counts the pairs of so many tokens before it passes its counts on.
TASK_TOKENS = 1 << 20
#: So many bytes of text are counted, or scored, at a time.
COUNTED_BYTES, SCORED_BYTES = 1 << 20, 2 << 20
#: Stands for the end of a text; no word has this hash in practice.
END = np.uint64(0x9D39247E33776D41)

#: Of a word: the tokens after it, how many different words follow it once, twice or more often, and how many precede it.
_STATS = np.dtype([("total", "<i8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("before", "<u4")])
_SCORES = ("tokens", "known", "log10", "unigram_log10")


class Model(NamedTuple):
    """Where the counts lie, and what all lookups need to know of them.

    ``pair_counts`` tells how many pairs occur 1, 2, 3 and 4 times and how many
    there are, ``before_counts`` how many words follow so many different ones.
    """

    folder: str
    tokens: int
    word_sizes: list[int]
    pair_files: int
    pair_counts: list[int]
    before_counts: list[int]

    @property
    def words(self) -> int:
        return sum(self.word_sizes)


def _mounted(path: str) -> str:
    """The path of a shared folder as files are opened by it: memory mapping needs a mounted folder."""
    if path.startswith("file:"):
        return "/" + path[5:].lstrip("/")
    if "://" in path:
        raise ValueError(f"the shared folder {path} has to be mounted, as workers map its files into memory")
    return path


def _store(folder: str, name: str, values: np.ndarray) -> None:
    """Write a file in one step, so that a task that dies, or runs twice, leaves no half of one."""
    os.makedirs(folder, exist_ok=True)
    draft = os.path.join(folder, f"{name}.{uuid.uuid4().hex}.draft")
    with open(draft, "wb") as f:
        np.save(f, values)
    os.replace(draft, os.path.join(folder, f"{name}.npy"))


def _map(folder: str, name: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")


def _file_of(hashes: np.ndarray, files: int) -> np.ndarray:
    """The file that holds each hash: its range of all hashes. Needs fewer than 2**32 files."""
    return (((hashes >> np.uint64(32)) * np.uint64(files)) >> np.uint64(32)).astype(np.int64)


def _look_up(folder: str, kind: str, files: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each hash its file, place in it (-1 if absent) and count."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    file = _file_of(ordered, files)
    place, count = np.full(len(hashes), -1, dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
    starts = np.flatnonzero(np.diff(file, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(file)], strict=True):
        known = _map(folder, f"{kind}-{file[a]}")
        if len(known):
            at = np.minimum(np.searchsorted(known, ordered[a:b]), len(known) - 1)
            hit = np.flatnonzero(known[at] == ordered[a:b])
            place[order[a + hit]] = at[hit]
            count[order[a + hit]] = _read_counts(folder, f"{kind}-{file[a]}", at[hit])
    out = np.empty(len(hashes), dtype=np.int64)
    out[order] = file
    return out, place, count


def _store_counts(folder: str, name: str, hashes: np.ndarray, counts: np.ndarray) -> None:
    """Write sorted hashes and their counts; counts take a byte each, and large ones stand apart."""
    large = np.flatnonzero(counts > 254)
    _store(folder, f"{name}-large", np.stack([large, counts[large]]).astype(np.int64))
    _store(folder, f"{name}-counts", np.minimum(counts, 255).astype(np.uint8))
    _store(folder, name, hashes)


def _read_counts(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    counts = _map(folder, f"{name}-counts")[at].astype(np.int64)
    large = np.flatnonzero(counts == 255)
    if len(large):
        places, values = _map(folder, f"{name}-large")
        counts[large] = values[np.searchsorted(places, at[large])]
    return counts


def _store_absent(folder: str, kind: str, files: int, there: set[int]) -> None:
    """Write empty files for hash ranges that got no rows, as happens with few different words."""
    for k in set(range(files)) - there:
        _store_counts(folder, f"{kind}-{k}", np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _times(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many are above 0."""
    return [*np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist(), int(np.count_nonzero(counts))]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, an end after each text, and where each text starts."""
    words = find_words(texts)
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes, words.first[1:], END), first


def _numbers(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word, -1 if it was never learnt, and its count."""
    distinct, each = np.unique(hashes, return_inverse=True)
    file, place, count = _look_up(model.folder, "words", len(model.word_sizes), distinct)
    before = np.cumsum(model.word_sizes) - model.word_sizes
    return np.where(place < 0, -1, before[file] + place)[each], count[each]


def _pairs(words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The number of the word before each token; ``start`` stands before a text."""
    before = np.concatenate([[start], words[:-1]])
    before[first[:-1]] = start
    return before


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def train(docs: DataFrame, folder: str, text: str = "text") -> Model:
    """Count all tokens of ``docs`` and their pairs into the new shared ``folder``.

    Words are the runs of characters between ASCII white space, with A-Z in
    lower case; each text, null or empty ones too, ends with an end token. No
    rows give a model that knows no word. There may be 2**32 different words.
    """
    spark, folder = docs.sparkSession, _mounted(folder)
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(batch.column("text"), COUNTED_BYTES):
                words, n = np.unique(_sequences(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = saved(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, different = words.agg(F.sum("n"), F.count("*")).first()
    if (different or 0) >= 2**32:
        raise ValueError("more than 2**32 different words")
    if not tokens:
        return Model(folder, 0, [], 0, [0] * 5, [0] * 5)
    files = different // FILE_WORDS + 1

    def store_words(rows: pa.Table) -> pa.Table:
        hashes, n = _summed(rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        file = rows["file"][0].as_py()
        _store_counts(folder, f"words-{file}", hashes, n)
        return pa.table({"file": [file], "size": [len(hashes)]})

    file = F.shiftright(F.shiftrightunsigned("word", 32) * files, 32)
    sizes = {r["file"]: r["size"] for r in words.withColumn("file", file).groupBy("file").applyInArrow(store_words, "file long, size long").collect()}
    _store_absent(folder, "words", files, set(sizes))
    known = Model(folder, tokens, [sizes.get(k, 0) for k in range(files)], tokens // FILE_TOKENS + 1, [], [])
    pair_counts, before_counts = _count_pairs(texts, known)
    return known._replace(pair_counts=pair_counts, before_counts=before_counts)


def _count_pairs(texts: DataFrame, model: Model) -> tuple[list[int], list[int]]:
    """Store all pairs and what is known of each word's neighbours.

    Returns ``pair_counts`` and ``before_counts`` of the model.
    """
    folder, files = model.folder, model.pair_files
    width = (model.words + files) // files

    def parcel(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        pairs, counts = _summed(pairs, counts)
        file = _file_of(mix(pairs), files)
        order = np.argsort(file, kind="stable")
        cuts = np.flatnonzero(np.diff(file[order], prepend=-1))
        data = [[x.tobytes() for x in np.split(v[order], cuts[1:])] for v in (pairs, counts.astype("<u4"))]
        return pa.RecordBatch.from_arrays([pa.array(file[order][cuts]), *(pa.array(x, pa.binary()) for x in data)], ["file", "pairs", "counts"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for _, part in chunks(batch.column("text"), COUNTED_BYTES):
                hashes, first = _sequences(part)
                words = _numbers(model, hashes)[0]
                held.append((_pairs(words, first, model.words).astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64))
                size += len(words)
                if size >= TASK_TOKENS:
                    yield parcel(np.concatenate(held), np.ones(size, dtype=np.int64))
                    held, size = [], 0
        if size:
            yield parcel(np.concatenate(held), np.ones(size, dtype=np.int64))

    def store_pairs(rows: pa.Table) -> pa.Table:
        joined = (np.frombuffer(b"".join(rows[c].to_pylist()), dtype=t) for c, t in (("pairs", "<u8"), ("counts", "<u4")))
        pairs, counts = _summed(*joined)
        counts = counts.astype(np.int64)
        hashes = mix(pairs)
        order = np.argsort(hashes)
        _store_counts(folder, f"pairs-{rows['file'][0].as_py()}", hashes[order], counts[order])
        before = (pairs >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(before, prepend=-1))
        after, preceded = np.unique((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), return_counts=True)
        stats = np.zeros(len(starts) + len(after), dtype=_STATS)
        for name, values in (("total", counts), ("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            stats[name][: len(starts)] = np.add.reduceat(values.astype(np.int64), starts)
        stats["before"][len(starts) :] = preceded
        word = np.concatenate([before[starts], after])
        order = np.argsort(word)
        word, stats = word[order], stats[order]
        cuts = np.flatnonzero(np.diff(word // width, prepend=-1))
        data = [[x.tobytes() for x in np.split(v, cuts[1:])] for v in (word.astype("<u4"), stats)]
        times = pa.array([_times(counts)] + [None] * (len(cuts) - 1), pa.list_(pa.int64()))
        return pa.table({"file": [rows["file"][0].as_py()] * len(cuts), "range": word[cuts] // width, "words": data[0], "stats": data[1], "times": times})

    def store_neighbours(rows: pa.Table) -> pa.Table:
        part, total = rows["range"][0].as_py(), np.zeros(width, dtype=_STATS)
        for words, stats in zip(rows["words"], rows["stats"], strict=True):
            at = np.frombuffer(words.as_buffer(), dtype="<u4").astype(np.int64) - part * width
            more = np.frombuffer(stats.as_buffer(), dtype=_STATS)
            for name in _STATS.names:
                np.add.at(total[name], at, more[name])
        _store(folder, f"neighbours-{part}", total)
        return pa.table({"times": pa.array([_times(total["before"])], pa.list_(pa.int64()))})

    def added(rows: DataFrame) -> list[int]:
        return list(rows.filter("times is not null").agg(*[F.sum(F.col("times")[k]) for k in range(5)]).first())

    parcels = texts.mapInArrow(count_pairs, "file long, pairs binary, counts binary")
    parts = saved(parcels.groupBy("file").applyInArrow(store_pairs, "file long, range long, words binary, stats binary, times array<long>"), "neighbours")
    _store_absent(folder, "pairs", files, {r["file"] for r in parts.select("file").distinct().collect()})
    merged = parts.select("range", "words", "stats").groupBy("range").applyInArrow(store_neighbours, "times array<long>")
    return added(parts), added(merged)


def discounts(times: list[int]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    one, two, three, four = times[:4]
    if not (one and two and three):
        return np.array([0, 0.5, 1, 1.5])
    y = one / (one + 2 * two)
    # Something is always left for words that never followed.
    return np.concatenate([[0], np.clip([1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0.1, [1, 2, 3])])


def _neighbours(model: Model, words: np.ndarray) -> np.ndarray:
    """What is known of the neighbours of each word; nothing for -1."""
    distinct, each = np.unique(words, return_inverse=True)
    out = np.zeros(len(distinct), dtype=_STATS)
    width = (model.words + model.pair_files) // model.pair_files
    part = np.where(distinct < 0, -1, distinct // width)
    for k in np.unique(part[part >= 0]).tolist():
        mine = np.flatnonzero(part == k)
        out[mine] = _map(model.folder, f"neighbours-{k}")[distinct[mine] - k * width]
    return out[each]


def log_likelihoods(texts: pa.Array, model: Model) -> dict[str, np.ndarray]:
    """Per text: its tokens, those that were learnt, and its log10 probability by the model and by single words alone."""
    hashes, first = _sequences(texts)
    counts, chance = np.zeros(len(hashes), dtype=np.int64), np.ones(len(hashes))
    if model.tokens:
        words, counts = _numbers(model, hashes)
        before = _pairs(words, first, model.words)
        times = np.zeros(len(words), dtype=np.int64)
        known = np.flatnonzero((words >= 0) & (before >= 0))
        pairs, each = np.unique((before[known].astype(np.uint64) << np.uint64(32)) | words[known].astype(np.uint64), return_inverse=True)
        times[known] = _look_up(model.folder, "pairs", model.pair_files, mix(pairs))[2][each]
        # A word's own share grows with the number of different words before it; one part is left for unknown words.
        less, preceded = discounts(model.before_counts), _neighbours(model, words)["before"].astype(np.int64)
        once, twice = model.before_counts[:2]
        left = less[1:] @ [once, twice, model.words - once - twice]
        chance = (preceded - less[np.minimum(preceded, 3)] + left / (model.words + 1)) / model.pair_counts[4]
        less, context = discounts(model.pair_counts), _neighbours(model, before)
        left = less[1] * context["once"] + less[2] * context["twice"] + less[3] * context["more"]
        seen = context["total"] > 0
        chance = np.where(seen, (times - less[np.minimum(times, 3)] + left * chance) / np.maximum(context["total"], 1), chance)
    alone = (counts + 0.5) / (model.tokens + 0.5 * (model.words + 1))
    columns = (np.ones(len(hashes), dtype=np.int64), (counts > 0).astype(np.int64), np.log10(chance), np.log10(alone))
    return {name: np.add.reduceat(values, first[:-1]) for name, values in zip(_SCORES, columns, strict=True)}


def with_likelihood(docs: DataFrame, into: str, model: Model, text: str = "text") -> DataFrame:
    """Add a struct column ``into`` for each whole text: ``tokens``, ``known``, ``log10`` and ``unigram_log10``.

    The perplexity of a text is ``10 ** (-log10 / tokens)``. A null text is
    empty and has its end token alone. An existing column ``into`` is replaced.
    """
    held = tuple(model)

    @arrow_udf("tokens long, known long, log10 double, unigram_log10 double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [log_likelihoods(part, Model(*held)) for _, part in chunks(texts, SCORED_BYTES)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[name] for p in parts])) for name in _SCORES], list(_SCORES))

    return docs.withColumn(into, score(F.col(text).cast("string")))
