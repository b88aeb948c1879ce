"""Near-duplicate embeddings against all cosines."""

import math

import numpy as np
import pytest

from kestrel.llm import cap_filters

SCHEMA = "vec_id long, embedding array<double>, uid int, component_id string, tiles int"


def brute_force(vectors, cosine=cap_filters.COSINE):
    """{vec_id: (n_links, component_id, kept)}"""
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in vectors.items()
              if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    usable = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    near = {i: {j for j, w in usable.items() if j != i and len(v) == len(w) and v @ w >= cosine} for i, v in usable.items()}
    found = {}
    for i in sorted(vectors):
        group, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - group
            group |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(group), min(group) == i)
    return found


@pytest.mark.parametrize("tile", [16, 1000])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(cap_filters, "TILE", tile)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    vectors = {i: (centres[i % 30] + rng.normal(0, 0.05 + 0.2 * (i % 3), 24)).tolist() for i in range(300)}
    vectors |= {i: (centres[0] + rng.normal(0, 0.02, 24)).tolist() for i in range(300, 380)}  # one crowded spot
    vectors |= {400: vectors[7], 401: vectors[7], 402: [3 * x for x in vectors[7]], 403: [-x for x in vectors[7]],
                404: None, 405: [], 406: [0.0] * 24, 407: [None] + vectors[7][1:], 408: [math.nan] * 24,
                409: [math.inf] * 24, 410: [1.0, 2.0], 411: [1.0, 2.1], 412: [1e300, 2e300], 413: [5e-3]}
    df = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors.items()], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cap_filters.link_vectors(df).collect()}
    assert got == brute_force(vectors)
    assert cap_filters.link_vectors(df.limit(0)).collect() == []


def test_pairs_at_the_least_cosine_are_found():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    for n in (1000, 100_000, 1_000_000):
        code = cap_filters.CapCode(64, n, 0.9)
        passed = [set(zip(*(x.tolist() for x in code.filters(side)))) for side in (a, b)]
        assert len({row for row, _ in passed[0] & passed[1]}) >= 990
        assert len(passed[0]) < 100 * len(a)
