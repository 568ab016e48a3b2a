"""Repeated lines against a plain comparison of all lines."""

import random

from wearspark.llm import repeated_lines


def plain_repeats(texts: dict[int, str | None]) -> dict[int, tuple[int, list[int]]]:
    """All lines compared with all others."""
    lines = [((i, k), line.strip(" \t\x0b\x0c\r").lower()) for i, t in sorted(texts.items()) if t is not None for k, line in enumerate(t.split("\n"))]
    sets = {at: {x[k : k + 8] for k in range(max(1, len(x) - 7))} for at, x in lines if x}
    out = {i: (0 if t is None else len(t.split("\n")), []) for i, t in texts.items()}
    left = list(sets)
    while left:
        todo = [left.pop(0)]
        while todo:
            x = sets[todo.pop()]
            near = [b for b in left if 4 * len(x & sets[b]) >= 3 * len(x | sets[b])]
            left = [b for b in left if b not in near]
            todo += near
            for i, k in near:
                out[i][1].append(k)
    return {i: (n, sorted(gone)) for i, (n, gone) in out.items()}


def test_equals_a_comparison_of_all_lines(spark):
    # Made-up lines: copies with some words changed, short ones, odd white space and ids beyond 2^40.
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvwxyzäß本") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(2, 25))) for _ in range(60)]

    def line() -> str:
        x = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            x[rng.randrange(len(x))] = rng.choice(words)
        return rng.choice(["", " ", "\t"]) + " ".join(x) + rng.choice(["", "\r", " \t"])

    texts = {i: "\n".join(line() for _ in range(rng.randint(1, 12))) for i in range(60)}
    texts |= {1 << 41: "short\r\n\t\n \nshort\nÄB", (1 << 41) + 1: "short\näb\n", 100: None, 101: "", -5: "\n".join(base[:3]), 102: "x" * 50_000 + "\n" + "x" * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_lines"], r["repeated"]) for r in repeated_lines.repeated_lines(docs).collect()}
    want = plain_repeats(texts)
    assert got == want and sum(len(gone) for _, gone in want.values()) > 100


def test_texts_keep_their_columns(spark):
    rows = [(1, "one line of text\nand another", 7, "x"), (2, "One line of text \nnot seen before", 8, "y"), (3, None, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated int, place string")
    got = repeated_lines.without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [rows[0], (2, "not seen before", 8, "y"), rows[2]]
    assert repeated_lines.repeated_lines(docs.limit(0)).count() == 0
