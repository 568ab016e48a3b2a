"""The language model against plain-Python counts, over small rows made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wearspark.llm import ngrams

WORDS = [f"w{i}" for i in range(60)]


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def plain_model(texts: list[str | None]):
    """Probability of a word after another, and the count of each word, from dictionaries."""
    pairs, words = Counter(), Counter()
    for t in texts:
        row = tokens(t)
        words.update(row)
        pairs.update(zip(["\t", *row], row))
    before, after = Counter(b for _, b in pairs), defaultdict(list)
    for (a, _), n in pairs.items():
        after[a].append(n)

    def less(counts):
        n = Counter(counts)
        if not (n[1] and n[2] and n[3]):
            d = [0.5, 1, 1.5]
        else:
            y = n[1] / (n[1] + 2 * n[2])
            d = [min(k, max(0.1, k - (k + 1) * y * n[k + 1] / n[k])) for k in (1, 2, 3)]
        return lambda c: 0 if not c else d[min(c, 3) - 1]

    pair_less, word_less = less(pairs.values()), less(before.values())

    def chance(a, b):
        alone = (before[b] - word_less(before[b]) + sum(map(word_less, before.values())) / (len(words) + 1)) / len(pairs)
        if a not in after:
            return alone
        return (pairs[a, b] - pair_less(pairs[a, b]) + sum(map(pair_less, after[a])) * alone) / sum(after[a])

    return chance, words


@pytest.mark.parametrize("file_tokens", [1 << 23, 900])
def test_likelihoods_equal_plain_counts(spark, tmp_path, monkeypatch, file_tokens):
    monkeypatch.setattr(ngrams, "FILE_TOKENS", file_tokens)
    monkeypatch.setattr(ngrams, "TASK_TOKENS", file_tokens)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n", "Same same SAME " * 400, "日本 é"]
    asked = [*texts[150:], "never seen words", "w1 never w2 w1", "W3\tw4"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, tokens int").repartition(3)
    model = ngrams.train(docs, str(tmp_path / "counts"))
    chance, words = plain_model(texts)
    total, kinds = words.total(), len(words)
    assert (model.tokens, model.words) == (total, kinds)
    got = {r["text"]: r["found"] for r in ngrams.with_likelihood(spark.createDataFrame([(t,) for t in asked], "text string"), "found", model).collect()}
    for t in asked:
        row = tokens(t)
        want = sum(math.log10(chance(a, b)) for a, b in zip(["\t", *row], row))
        alone = sum(math.log10((words[b] + 0.5) / (total + 0.5 * (kinds + 1))) for b in row)
        assert tuple(got[t]) == (len(row), sum(b in words for b in row), pytest.approx(want), pytest.approx(alone)), t
    # All words that can follow another, and one unknown word, share the whole probability.
    for a in ("w1", "\t", "never"):
        assert sum(chance(a, b) for b in [*words, "never"]) == pytest.approx(1)


def test_many_words_are_dealt_over_tasks(spark, tmp_path):
    # Made-up texts of 1,000 words each, none of them twice.
    docs = spark.range(1500).selectExpr("array_join(transform(sequence(1000 * id, 1000 * id + 999), x -> concat('w', x)), ' ') as text")
    model = ngrams.train(docs, str(tmp_path / "counts"))
    assert model.words == 1_500_001 and max(model.word_sizes) < 1 << 20
    likely = ngrams.with_likelihood(docs.limit(3), "found", model).select("found.*").collect()
    assert [(r["tokens"], r["known"]) for r in likely] == [(1001, 1001)] * 3


def test_nothing_learnt(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    model = ngrams.train(docs.limit(0), str(tmp_path / "counts"))
    assert sorted(tuple(r["m"]) for r in ngrams.with_likelihood(docs, "m", model).collect()) == [(1, 0, 0.0, 0.0), (3, 0, 0.0, 0.0)]


def test_large_counts_and_remote_folders(tmp_path):
    hashes, counts = np.arange(0, 2**63, 2**59, dtype=np.uint64), np.array([1, 254, 255, 256, 10**9] * 3 + [7])
    ngrams._store_counts(str(tmp_path), "x-0", hashes, counts)
    _, place, found = ngrams._look_up(str(tmp_path), "x", 1, np.append(hashes[::-1], np.uint64(5)))
    assert found.tolist() == [*counts[::-1].tolist(), 0] and place.tolist() == [*range(15, -1, -1), -1]
    assert ngrams._mounted("file:///shared/a") == "/shared/a"
    with pytest.raises(ValueError, match="mounted"):
        ngrams._mounted("hdfs://name/a")
    assert len(ngrams.log_likelihoods(pa.array(["a"]), ngrams.Model("", 0, [], 0, [0] * 5, [0] * 5))) == 4
