"""Connected components against a plain union of sets."""

import random

from wearspark.llm.components import connected_components


def _expected(links):
    group = {}
    for a, b in links:
        if a != b:
            both = group.get(a, {a}) | group.get(b, {b})
            group |= dict.fromkeys(both, both)
    return {i: min(members) for i, members in group.items()}


def _found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r["id"]: r["root"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    chain = list(range(1000, 1060))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(2000, 2000 + k) for k in range(1, 30)] + [(3000 - k, 3000) for k in range(1, 30)]
    links += [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(7, 7), (-5, 2**40), (2**40, -5), (-5, 2**40)]
    assert _found(spark, links) == _expected(links)


def test_no_links(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(4, 4)]) == {}
