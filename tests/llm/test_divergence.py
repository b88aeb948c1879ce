"""Distances between sources on small made-up documents, against sums over every term."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, least):
    held, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        terms = [t.translate(SMALL) for t in TERM.findall(text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    found = []
    for lang, sources in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}
        whole, own = share(sum(sources.values(), Counter())), {s: share(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(values)]
    return sorted(found)


@pytest.mark.parametrize("cells", [40, 250_000])
def test_distances_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "PART_CELLS", cells)
    monkeypatch.setattr(divergence, "WINDOW", 32)
    rng = np.random.default_rng(2)
    rows = [("en", f"s{i % 40}", " ".join(f"W{chr(97 + int(k) % 26)}{chr(97 + int(k) // 26)}" for k in
                                          rng.zipf(1.4, 30) % 300 + i % 5)) for i in range(400)]
    rows += [(None, None, "über Über ÜBER don't 漢字 a1b\x00c"), (None, "b", None), ("", "", "über a b c"),
             ("de", "only", "a a a"), ("de", "only", "a"), ("fr", "x", "!?"), ("fr", "y", ""), ("fr", "y", "z" * 50_000)]
    rows += [("en", "s0", "again and again " * 5000)] * 3
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string")
    got = divergence.source_divergence(df, least_documents=2)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 2)
    assert divergence.source_divergence(df.limit(0)).collect() == []


def test_shares_stay_exact_for_large_counts():
    counts, total = 3_000_000_000_000_017, 9_000_000_000_000_001
    got = divergence.shares(np.array([counts, 0, total - 2]), np.array([total] * 3))
    assert got.tolist() == [1 + 10 ** 9 * (c + 2) // total for c in (counts, 0, total - 2)]
