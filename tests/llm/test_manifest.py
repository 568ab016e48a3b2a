"""The manifest against a plain-Python tree, over small rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wearspark.llm import jobs, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, asked int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top digest, and for each node the other digests on its way up."""
    others, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for i, p in enumerate(place):
            others[i] += "".join(d for k, d in enumerate(runs[p // 3]) if k != p % 3)
            place[i] = p // 3
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], others


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sources: dict = {}
    for i, text, lang, source, n, _ in sorted(rows):
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))
        sources.setdefault(source, []).append((i, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in sources[s]]) for s in names}
    root, others = tree([trees[s][0] for s in names])
    return {
        i: (leaf, trees[s][0], root, sha(trees[s][1][k] + others[at]))
        for at, s in enumerate(names)
        for k, (i, leaf) in enumerate(sources[s])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4, "": 1, "é": 10, "Z": 2}, {"hot": 1500, "b": 730, "c": 729}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 % 10007, None if i % 11 == 5 else f"text é\n{i}" if i % 3 else f"{i}", None if i % 4 else "en", source, i if i % 5 else None, 1))
            i += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    damaged = docs.withColumn("text", F.replace("text", F.lit("\n"), F.lit("")))
    got = {r["doc_id"]: r for r in jobs.audited_copies(docs, damaged).collect()}
    want = expected(rows)
    assert {k: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for k, r in got.items()} == want
    changed = {r[0] for r in rows if "\n" in (r[1] or "")}
    assert {k for k, r in got.items() if not r["verified"]} == changed


def test_repeated_unknown_and_missing_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x", None, "s", 1, 1), (1, "x", None, "s", 1, 2), (None, None, None, None, None, 3)], SCHEMA)
    manifest.write_manifest(docs, str(tmp_path / "some"))
    asked = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "doc_id long, digest string")
    got = manifest.with_proofs(asked, "runs", str(tmp_path / "some")).collect()
    assert sorted((r["doc_id"], r["digest"]) for r in got) == [(1, "a"), (1, "b")]
    manifest.write_manifest(docs.limit(0), str(tmp_path / "none"))
    assert manifest.root(spark, str(tmp_path / "none")) is None
    assert manifest.with_proofs(asked, "proof", str(tmp_path / "none")).count() == 0
