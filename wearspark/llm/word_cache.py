"""Remember what a slow per-word function gave, for arrays of word hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_BITS = 21


class WordCache:
    """Numbers per distinct word, in a table of fixed size that newer words take over.

    A text's words repeat, so most lookups are one array access; only words
    that are not in the table reach the function, each once per call.
    """

    def __init__(self) -> None:
        self.hashes = np.zeros(1 << _BITS, dtype=np.uint64)
        self.values = np.zeros(1 << _BITS, dtype=np.int64)

    def look_up(self, hashes: np.ndarray, learn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The number of each word; ``learn`` gets positions of words not yet known and returns theirs."""
        slot = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
        out = self.values[slot]
        missing = np.flatnonzero(self.hashes[slot] != hashes)
        if len(missing):
            order = missing[np.argsort(hashes[missing])]
            new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
            values = learn(order[new])
            out[order] = values[np.cumsum(new) - 1]
            # Two new words may claim one place; its number must be that of the word whose hash stays.
            learnt = order[new]
            self.hashes[slot[learnt]] = hashes[learnt]
            learnt = learnt[self.hashes[slot[learnt]] == hashes[learnt]]
            self.values[slot[learnt]] = out[learnt]
        return out
