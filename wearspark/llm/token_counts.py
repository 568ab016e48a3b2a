"""Count byte-pair tokens of whole texts with array operations.

Texts are cut into pre-tokens by comparing neighbouring characters' classes.
The distinct pre-tokens of a batch then merge in step: all of them lie end to
end in one array, and every round applies each pre-token's lowest-ranked pair
at all its places. What is left at the end is counted.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wearspark.llm.word_cache import WordCache
from wearspark.llm.words import chunks, code_points, hash_spans, text_bytes

OTHER, SPACE, LETTER, NUMBER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(sys.maxunicode + 1))
    out = np.full(len(every), OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            out[run.start() : run.end()] = kind
    return out


def pre_token_starts(points: np.ndarray, borders: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in characters laid end to end; ``borders`` are the texts' starts and their end.

    A pre-token is a run of letters, of numbers or of other characters, with
    one plain space before it if there is one; or an apostrophe and one of the
    CONTRACTIONS; or white space, whose last character before a text goes on
    stands alone unless it is that plain space.
    """
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = classes[points]
    edge = np.zeros(n + 1, dtype=bool)
    edge[borders] = True
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space of a run that something follows starts anew; a plain space then takes what follows along.
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1])
    start[last_space] = True
    start[last_space[points[last_space] == 0x20] + 1] = False
    quotes = np.flatnonzero((points == 0x27) & start[:n])
    after = quotes[(quotes + 1 < n)]
    ends = np.append(np.flatnonzero(edge), n)
    limit = ends[np.searchsorted(ends, after, "right")]
    open_ = np.ones(len(after), dtype=bool)
    for tail in CONTRACTIONS:
        fits = open_ & (after + len(tail) < limit)
        for k, letter in enumerate(tail, 1):
            fits &= points[np.minimum(after + k, n - 1)] == ord(letter)
        at = after[fits]
        start[at + 1] = False
        beyond = at + 1 + len(tail)
        start[beyond[beyond < n]] = True
        open_ &= ~fits
    return np.flatnonzero(start)


class PairMerger:
    """Merges of a byte-level vocabulary, as arrays that many sequences use at once."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        vocabulary = model["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        # Printable bytes stand for themselves in the vocabulary, the others for the characters from 256 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        shifted = iter(range(256, 512))
        self.bytes = np.array([vocabulary[chr(b if b in plain else next(shifted))] for b in range(256)], dtype=np.int64)
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.special = [t["content"].encode() for t in model.get("added_tokens", ())]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Symbols left of each non-empty byte string when no pair has a rank any more."""
        size = ends - starts
        out, alive = size.copy(), np.arange(len(size))
        first = np.cumsum(size) - size
        symbols = self.bytes[data[np.repeat(starts - first, size) + np.arange(int(size.sum()))]]
        none = len(self.merged)
        while len(alive):
            owner = np.repeat(np.arange(len(alive)), size)
            pair = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            low = np.minimum.reduceat(rank, np.cumsum(size) - size)
            hit = (rank < none) & (rank == low[owner])
            # Of places that overlap, as in a run of one symbol, every second one merges.
            run = np.flatnonzero(hit)
            begins = np.concatenate([[True], np.diff(run) > 1]) if len(run) else np.zeros(0, dtype=bool)
            into = np.arange(len(run)) - np.maximum.accumulate(np.where(begins, np.arange(len(run)), 0))
            run = run[into % 2 == 0]
            symbols = symbols.copy()
            symbols[run] = self.merged[rank[run]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[run + 1] = False
            size = size - np.bincount(owner[run], minlength=len(alive))
            going = low < none
            out[alive] = size
            keep &= going[owner]
            symbols, alive, size = symbols[keep], alive[going], size[going]
        return out


def count_tokens(texts: pa.Array, merger: PairMerger, classes: np.ndarray, cache: WordCache) -> np.ndarray:
    """Tokens of each text; special tokens in a text count one and part what is around them."""
    data, byte_offsets = text_bytes(texts)
    if any(s in data.tobytes() for s in merger.special):
        cut = regex.compile(b"|".join(map(regex.escape, merger.special)))
        pieces = [cut.split(t.encode()) for t in texts.to_pylist()]
        counts = count_tokens(pa.array([p.decode() for t in pieces for p in t], pa.string()), merger, classes, cache)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        return np.bincount(owner, counts, len(pieces)).astype(np.int64) + np.array([len(p) - 1 for p in pieces])
    points, offsets = code_points(texts)
    starts = pre_token_starts(points, offsets, classes)
    begins = np.flatnonzero((data & 0xC0) != 0x80)[starts]
    ends = np.append(begins[1:], len(data))[: len(begins)]
    counts = cache.look_up(hash_spans(data, begins, ends), lambda at: merger.count(data, begins[at], ends[at]))
    upto = np.concatenate([[0], np.cumsum(counts)])
    return np.diff(upto[np.searchsorted(begins, byte_offsets)])


def with_token_counts(docs: DataFrame, into: str, definition: str, text: str = "text") -> DataFrame:
    """Add a column ``into`` with the number of tokens of each whole text; null and empty texts have none.

    ``definition`` is the JSON text of a byte-level byte-pair tokenizer. An
    existing column ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, character_classes()))

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger, cache = PairMerger(shared.value[0]), WordCache()
        for texts in batches:
            parts = [count_tokens(part, merger, shared.value[1], cache) for _, part in chunks(texts)]
            yield pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]))

    return docs.withColumn(into, count(F.col(text)))
