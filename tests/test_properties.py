"""Properties of the core operators on random small inputs (made up for the tests), checked against brute force."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators.collect import sorted_values
from kestrel.operators.joins import cogroup_lists, outer_join_in_parts
from kestrel.operators.ranking import sequence_number, tie_rank, top_n_per_group
from kestrel.operators.reshape import group_values, ungroup_values

KEYS = st.sampled_from(["a", "b", "B", "b ", "hot"])
VALUES = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))
PAIRS = st.lists(st.tuples(KEYS, VALUES), min_size=0, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, parts):
    return spark.createDataFrame(rows, "k string, v int").repartition(parts)


@SETTINGS
@given(rows=PAIRS, parts=st.integers(min_value=1, max_value=6))
def test_positions_follow_the_order_within_groups(spark, rows, parts):
    df = frame(spark, rows, parts)
    out = sequence_number(df, [F.col("v").asc_nulls_last()], partition_by=["k"], name="pos")
    ranked = tie_rank(out, ["k"], ["v"], "pos", "rank").collect()
    by_key = collections.defaultdict(list)
    for r in ranked:
        by_key[r.k].append(r)
    for k, items in by_key.items():
        items.sort(key=lambda r: r.pos)
        assert [r.pos for r in items] == list(range(1, len(items) + 1))
        values = [r.v for r in items]
        assert values == sorted(values, key=lambda v: (v is None, v if v is not None else 0))
        for r in items:
            assert r.rank == 1 + sum(1 for x in values if (x is not None and (r.v is None or x < r.v)))


@SETTINGS
@given(rows=PAIRS, parts=st.integers(min_value=1, max_value=6))
def test_value_lists_and_ungrouping(spark, rows, parts):
    df = frame(spark, rows, parts)
    got = {r.k: (r.vals, r.nulls) for r in sorted_values(df, ["k"], "v").collect()}
    want = {}
    for k, v in rows:
        vals, nulls = want.get(k, ([], 0))
        want[k] = (vals + [v], nulls) if v is not None else (vals, nulls + 1)
    assert got == {k: (sorted(vals), nulls) for k, (vals, nulls) in want.items()}
    back = ungroup_values(group_values(df, ["k"], "v"), ["k"], "v").collect()
    assert collections.Counter((r.k, r.v) for r in back) == collections.Counter(rows)


@SETTINGS
@given(left=PAIRS, right=PAIRS, parts=st.integers(min_value=1, max_value=5))
def test_cogroup_and_outer_joins_match_brute_force(spark, left, right, parts):
    l, r = frame(spark, left, parts), frame(spark, right, parts)
    got = {row.k: (sorted(row.lv, key=str), sorted(row.rv, key=str))
           for row in cogroup_lists(l, r, "k", "v", "v", "lv", "rv").collect()}
    keys = {k for k, _ in left} | {k for k, _ in right}
    want = {k: (sorted([v for kk, v in left if kk == k], key=str), sorted([v for kk, v in right if kk == k], key=str))
            for k in keys}
    assert got == want
    rl = r.withColumnRenamed("v", "w")
    full = collections.Counter(tuple(x) for x in outer_join_in_parts(l, rl, "k", "full").collect())
    brute = collections.Counter()
    for k, v in left:
        matches = [w for kk, w in right if kk == k]
        for w in matches or [None]:
            brute[(k, v, w)] += 1
    for k, w in right:
        if not any(kk == k for kk, _ in left):
            brute[(k, None, w)] += 1
    assert full == brute


@SETTINGS
@given(rows=PAIRS, parts=st.integers(min_value=1, max_value=6), n=st.integers(min_value=1, max_value=3))
def test_top_n_per_group_keeps_the_smallest(spark, rows, parts, n):
    df = frame(spark, [(k, v) for k, v in rows if v is not None], parts)
    got = collections.defaultdict(list)
    for r in top_n_per_group(df, ["k"], [F.col("v").asc()], n).collect():
        got[r.k].append(r.v)
    want = collections.defaultdict(list)
    for k, v in rows:
        if v is not None:
            want[k].append(v)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v)[:n] for k, v in want.items()}


@SETTINGS
@given(counts=st.lists(st.integers(min_value=0, max_value=12), max_size=15), chunk=st.integers(min_value=1, max_value=5))
def test_expanded_counts_repeat_each_row(spark, counts, chunk):
    from kestrel.operators.reshape import expand_counts
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "id int, c bigint")
    got = collections.Counter(r.id for r in expand_counts(df, "c", chunk=chunk, partitions=3).collect())
    assert got == collections.Counter({i: c for i, c in enumerate(counts) if c > 0})
