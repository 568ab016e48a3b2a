"""Identify the language of texts with naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wearspark.llm.scratch import new_name
from wearspark.llm.words import chunks, code_points, mix

#: Lengths of the n-grams, and the number of counters that they are hashed to.
NGRAMS, FEATURES = (1, 2, 3), 1 << 15
#: Texts are taken apart in pieces of about so many bytes, which bounds a worker's memory.
CHUNK_BYTES = 1 << 20
#: At most about so many labelled texts are learnt from, chosen by a hash of the text.
TRAINING_TEXTS = 50_000
UNKNOWN = "und"


class Model(NamedTuple):
    """``weights[f, l]``: log-probability of feature ``f`` in language ``l``; ``folded``: see ``fold_table``."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    folded: np.ndarray


def fold_table() -> np.ndarray:
    """Lower-case form of every letter; 0 for all other characters."""
    out = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for c in map(chr, range(sys.maxunicode + 1)):
        if c.isalpha():
            low = c.lower()
            out[ord(c)] = ord(low) if len(low) == 1 else ord(c)
    return out


def features(texts: pa.Array, folded: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Whether each text has a letter, and for each length in turn all hashed n-grams with the text that each is from.

    Other characters between letters count as one gap, so digits, marks and
    white space tell nothing but where words end.
    """
    points, offsets = code_points(texts)
    letters = folded[points]
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    lettered = np.bincount(owner[letters > 0], minlength=len(sizes)) > 0
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
    letters, owner = letters[keep], owner[keep]

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Long texts are taken in pieces too; a piece has the starts of its n-grams.
        for n, start in product(NGRAMS, range(0, len(letters), CHUNK_BYTES)):
            piece, of = (x[start : start + CHUNK_BYTES + n - 1] for x in (letters, owner))
            last = max(0, len(piece) - n + 1)
            code = np.full(last, n, dtype=np.uint64)
            for k in range(n):
                code = (code << np.uint64(21)) ^ (code >> np.uint64(43)) ^ piece[k : k + last]
            whole = of[:last] == of[n - 1 : n - 1 + last]
            yield (mix(code[whole]) % np.uint64(FEATURES)).astype(np.int32), of[:last][whole]

    return lettered, grams()


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> Model:
    """Learn from labelled texts; rows without text or label are ignored.

    A table without any such row gives a model that knows no language.
    """
    spark = docs.sparkSession
    labelled = docs.select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label")).dropna()
    share = min(1.0, TRAINING_TEXTS / max(1, labelled.count()))
    if share < 1:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    folded = spark.sparkContext.broadcast(fold_table())

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            names = np.array(batch.column("label").to_pylist(), dtype=object)
            for at, part in chunks(batch.column("text"), CHUNK_BYTES):
                here = names[at : at + len(part)]
                of = {name: here == name for name in set(here)}
                for grams, owner in features(part, folded.value)[1]:
                    for name, mine in of.items():
                        counts[name] = counts.get(name, 0) + np.bincount(grams[mine[owner]], minlength=FEATURES)
                for name, mine in of.items():
                    rows[name] = rows.get(name, 0) + int(mine.sum())
        for name, count in counts.items():
            seen = np.flatnonzero(count)
            values = [pa.array([name] * (len(seen) + 1), pa.string()), pa.array(np.append(seen, -1)), pa.array(np.append(count[seen], rows[name]))]
            yield pa.RecordBatch.from_arrays(values, ["label", "feature", "n"])

    found = labelled.mapInArrow(tally, "label string, feature long, n long").groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["label"].unique())
    table = np.zeros((FEATURES + 1, len(languages)))
    table[found["feature"], found["label"].map({name: k for k, name in enumerate(languages)}).astype(int)] = found["n"]
    smooth = table[:-1] + 0.5
    return Model(languages, np.log(np.maximum(table[-1], 1) / max(1, table[-1].sum())), np.log(smooth / smooth.sum(axis=0)), folded.value)


def classify(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The likeliest language of each text, its posterior probability, and how well it fits.

    The fit is the mean log-probability of the text's n-grams in that language
    above that of n-grams drawn at random.
    """
    lettered, parts = features(texts, model.folded)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    total, count = np.zeros((len(model.languages), len(texts))), np.zeros(len(texts))
    for grams, owner in parts:
        count += np.bincount(owner, minlength=len(texts))
        for k, column in enumerate(model.weights.T):
            total[k] += np.bincount(owner, column[grams], len(texts))
    fit = total.max(axis=0) / np.maximum(count, 1) + np.log(FEATURES)
    total += model.prior[:, None]
    best = total.argmax(axis=0)
    score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
    return names, np.where(lettered, score, 0.0), np.where(lettered, fit, 0.0)


def with_language(docs: DataFrame, into: str, model: Model, text: str = "text") -> DataFrame:
    """Add a struct column ``into`` with the language of each whole text: ``lang``, ``score`` (0 to 1) and ``fit``.

    Null texts and texts without a letter are ``und`` with score 0. Of equally
    likely languages the first by name is taken. An existing column ``into`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang string, score double, fit double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = Model(*shared.value)
        held = held._replace(weights=np.asfortranarray(held.weights))
        for texts in batches:
            found = [classify(part, held) for _, part in chunks(texts, CHUNK_BYTES)]
            names = pa.array([name for part in found for name in part[0]], pa.string())
            numbers = [pa.array(np.concatenate([np.zeros(0), *(part[k] for part in found)])) for k in (1, 2)]
            yield pa.StructArray.from_arrays([names, *numbers], ["lang", "score", "fit"])

    return docs.withColumn(into, identify(F.col(text)))


def recognised(found: Column) -> Column:
    """Whether a text is in a known language: the posterior only tells known languages apart, so its n-grams must also fit."""
    return (found["lang"] != UNKNOWN) & (found["score"] >= 0.5) & (found["fit"] > 0)


def keep_recognised(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Documents in a known language, with their own columns."""
    name = new_name(docs, "language")
    found = with_language(docs, name, model, text)
    return found.filter(recognised(found[name])).drop(name)
