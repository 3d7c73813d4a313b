"""Links within a key are those of a comparison of all pairs, in one block and in a grid."""

import numpy as np
import pytest

from textvec.llm import links


@pytest.mark.parametrize("weight", [2_000_000, 4_000])
def test_every_component_that_a_link_joins_is_joined(spark, monkeypatch, weight):
    monkeypatch.setattr(links, "BLOCK_WEIGHT", weight)
    rng = np.random.default_rng(3)
    base = rng.choice(10_000, 60, replace=False)
    sets = {n: {int(x) for x in np.where(rng.random(60) < rng.choice([0.02, 0.12]), 10_000 + n * 100 + np.arange(60), base)} for n in range(40)}
    filed = spark.createDataFrame([(7, n, [0]) for n in sets], "key long, node long, signature array<long>")
    full = spark.createDataFrame([(n, sorted(s), len(s)) for n, s in sets.items()], "node long, shingles array<long>, n int")
    nodes = full.selectExpr("node", "n", "node AS component")
    found = links.links_within_keys(filed, nodes, full, 80, 16, 0, None).collect()

    def components(pairs):
        of = {n: n for n in sets}
        for a, b in pairs:
            low, high = sorted((of[a], of[b]))
            of = {n: low if c == high else c for n, c in of.items()}
        return of

    near = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert components((r.a, r.b) for r in found) == components(near)
    assert {tuple(sorted((r.a, r.b))) for r in found} <= set(near)
