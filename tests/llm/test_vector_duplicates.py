"""Links between vectors against all pairs, over vectors made up for this test."""

import numpy as np

from wearspark.llm.vector_duplicates import recall, vector_groups


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(300 + i, (base[i] + rng.normal(size=16) * 0.03).tolist(), i % 2) for i in range(60)]
    rows += [(400 + i, base[0].tolist(), 0) for i in range(50)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, base[0].tolist(), None), (904, [None] * 16, 1), (905, [], 1), (906, [1.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    groups = vector_groups(vectors).cache()
    got = {r["vec_id"]: r for r in groups.collect()}
    true = {int(i): int(n) - 1 for i, n in zip(ids, linked.sum(axis=1), strict=True)}
    assert all(got[i]["n_links"] <= n for i, n in true.items())
    assert sum(got[i]["n_links"] for i in true) >= 0.9 * sum(true.values())
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)
    assert {got[400 + i]["component_id"] for i in range(50)} == {0}
    assert recall(vectors, groups) >= 0.9


def test_large_groups_of_different_near_copies_keep_their_links(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=16) + rng.normal(size=(9000, 16)) * 0.08, rng.normal(size=(3000, 16))])
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1)[:, None]
    true = np.concatenate([(x[a : a + 1000] @ x.T >= 0.98).sum(axis=1) - 1 for a in range(0, len(x), 1000)])
    rows = vector_groups(vectors).orderBy("vec_id").collect()
    found = np.array([r["n_links"] for r in rows])
    assert true.max() > 5000 and (found <= true).all()
    assert found.sum() >= 0.99 * true.sum(), found.sum() / true.sum()
