"""Ranked search against scoring every document, over small rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wearspark.llm import search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: dict, queries: dict, top: int) -> set[tuple]:
    held = {i: Counter(terms(t)) for i, t in docs.items() if terms(t)}
    n_docs, words = len(held), sum(c.total() for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    out = set()
    for q, text in queries.items():
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores += [(-score, i)] if score else []
        out |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])}
    return out


def test_packed_numbers_read_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**40, 5])
    assert search.unpack(search.pack(values)[0]).tolist() == values.tolist()


@pytest.mark.parametrize("shard_words", [1 << 21, 3000])
def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, shard_words):
    monkeypatch.setattr(search, "SHARD_WORDS", shard_words)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    frequency = [1 / (i + 1) for i in range(400)]
    docs = {i: " ".join(rng.choices(vocabulary, frequency, k=rng.choice([1, 5, 40, 90]))) for i in range(1500)}
    docs |= {1500: docs[7], 1501: docs[7].upper(), 1502: None, 1503: "", 1504: "... !", 1505: "w399 " * 40_000, 1506: "Ünï wörd", 2**40: "w3 w3"}
    queries = {k: " ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for k in range(40)} | {40: None, 41: "absent", 42: docs[7], 43: "wörd-ünï Ünï", 44: "w399"}
    path = str(tmp_path / "index")
    table = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, docs int").repartition(3)
    search.write_index(table, path)
    asked = spark.createDataFrame([*queries.items(), (5, queries[5])], "item_id long, text string")
    for top in (10, 3):
        assert {tuple(r) for r in search.search(spark, path, asked, top).collect()} == ranked(docs, queries, top)
    assert search.search(spark, path, asked.limit(0)).count() == 0
    search.write_index(table.limit(0), str(tmp_path / "empty"))
    assert search.search(spark, str(tmp_path / "empty"), asked).count() == 0
