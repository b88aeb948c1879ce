"""Visitor jobs and the day table on small made-up logs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.combine import combine_by_key
from kestrel.operators.graph import page_rank
from kestrel.plans import profile
from tests.conftest import bag, data_dir, duck


@pytest.mark.parametrize("parts", [1, 50])
def test_a_key_combines_by_the_callers_rules(spark, monkeypatch, parts):
    from kestrel.operators import combine
    monkeypatch.setattr(combine, "HELD_KEYS", 3)
    rows = [(i % 7 or None, f"w{i % 11}", 2 ** 60 + i if i % 7 == 1 else i) for i in range(300)] + [(1, None, None)]
    df = spark.createDataFrame(rows, "k int, word string, v long").repartition(parts)

    def total(so_far, v):
        return (so_far[0] + (v or 0), so_far[1] + (v is not None))
    sums = combine_by_key(df.where("v < 1000 OR v IS NULL"), ["k"], ["v"], lambda v: total((0, 0), v), total,
                          lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda b: b, "total long, n long")
    want = df.where("v < 1000 OR v IS NULL").groupBy("k").agg(F.coalesce(F.sum("v"), F.lit(0)), F.count("v"))
    assert bag(sums.collect()) == bag(want.collect())
    largest = combine_by_key(df, ["k"], ["v"], lambda v: v or 0, lambda b, v: max(b, v or 0), max, lambda b: (b,), "v long")
    assert {r.k: r.v for r in largest.collect()}[1] == max(v for k, _, v in rows if k == 1 and v)  # beyond a double's digits

    # The longest word path in alphabetical order is no built-in aggregate.
    words = combine_by_key(df, ["k"], ["word"], lambda w: {w}, lambda b, w: b | {w}, lambda a, b: a | b,
                           lambda b: ("-".join(sorted(w for w in b if w)),), "words string")
    want = {k: "-".join(sorted({w for key, w, _ in rows if key == k and w})) for k, _, _ in rows}
    assert {r.k: r.words for r in words.collect()} == want
    assert combine_by_key(df.limit(0), ["k"], ["v"], max, max, max, lambda b: (b,), "v long").collect() == []


def test_one_text_file_is_read_in_parts_without_a_shuffle(spark, tmp_path, capsys):
    from kestrel.sources.tables import read_text
    (tmp_path / "log.txt").write_text("".join(f"line {i}\n" for i in range(1000)))
    lines = read_text(spark, str(tmp_path / "log.txt"), min_partitions=7)
    assert lines.rdd.getNumPartitions() == 7 and lines.distinct().count() == 1000
    lines.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != lines.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")


def solved_ranks(nodes, edges):
    """PageRank by solving its equations; nodes without outgoing edges lead everywhere alike."""
    at, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[at[target], at[source]] += weight
    out = weights.sum(0)
    chances = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * chances, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("edges", [
    [], [("a", "b", 1), ("b", "a", 1)], [("a", "b", 3), ("a", "c", 1), ("c", "d", 1)], [("a", "a", 1), ("b", "c", 5), ("c", "b", 1), ("c", "a", 1)]])
def test_ranks_of_odd_graphs(spark, edges):
    nodes = ["a", "b", "c", "d"]
    got = page_rank(spark.createDataFrame([(n,) for n in nodes], "node string"),
                    spark.createDataFrame(edges, "source string, target string, weight long"))
    assert {r.node: r["rank"] for r in got.collect()} == pytest.approx(solved_ranks(nodes, edges), rel=1e-4)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_profile_matches_its_sql(spark, dataset):
    df = profile.table_profile(spark, data_dir(dataset))
    assert bag(df.collect()) == bag(duck(data_dir(dataset)).execute(profile.TABLE_PROFILE_SQL).fetchall())


def test_profile_of_odd_columns(spark):
    df = spark.createDataFrame([("a", None), ("A", None), ("a ", None), ("", None), ("a", None)], "`x.y` string, n int")
    assert bag(profile.profile(df, "t").collect()) == bag([("t", "x.y", 5, 0, 4, 2), ("t", "n", 5, 5, 0, 0)])
    assert bag(profile.profile(df.limit(0), "t").collect()) == bag([("t", "x.y", 0, 0, 0, 0), ("t", "n", 0, 0, 0, 0)])
