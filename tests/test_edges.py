"""Edge cases on small tables built by the tests (all rows are made up for the tests)."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import explode_tokens
from kestrel.operators import sets
from kestrel.operators.ranking import sequence_number
from kestrel.plans import keyed, people, temps, words
from tests.conftest import bag, data_dir


@pytest.fixture
def tables(spark, tmp_path):
    """Writes small tables as <name>.parquet into a fresh folder and returns the folder."""
    def write(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def log_line(ip, site, day="2026-10-01", ts="1790813557859", user="42", action="View", extra=None):
    parts = [ip, "Reg", day, ts, user, site, action] + ([extra] if extra else [])
    return "\t".join(parts)


def test_tokens_drop_empty_pieces_unless_asked(spark):
    df = spark.createDataFrame([("a  b ",)], "line string")
    assert [r.word for r in explode_tokens(df).collect()] == ["a", "b"]
    assert [r.word for r in explode_tokens(df, keep_empty=True).collect()] == ["a", "", "b", ""]


def test_word_jobs_count_exact_tokens(spark, tables):
    lines = [("hello world",), ("hello ann",), ("hello spark",), ("good ann",), ("",), ("   ",),
             ("Hello\thello",), ("hello",)]
    folder = tables(corpus_lines=(lines, "line string"))
    counts = {r.word: r.n for r in words.word_counts(spark, folder).collect()}
    assert counts == {"hello": 4, "world": 1, "ann": 2, "spark": 1, "good": 1, "Hello\thello": 1}
    top = [(r.rank, r.word) for r in words.top_words(spark, folder, k=2).orderBy("rank").collect()]
    assert top == [(1, "hello"), (2, "ann")]
    assert words.top_word_tokens(spark, folder).count() == 6
    coc = {(r.freq, r.words) for r in words.count_of_counts(spark, folder).collect()}
    assert coc == {(1, 4), (2, 1), (4, 1)}


def test_truncated_mean_and_wide_sums(spark, tables):
    rows = [("n", -3), ("n", -4), ("big", 2147483647), ("big", 2147483647), ("nil", None), ("odd", 7)]
    folder = tables(keyed_values=(rows, "k string, v int"))
    stats = {r.k: r for r in keyed.keyed_value_stats(spark, folder).collect()}
    assert stats["n"].mean_trunc == -3 and stats["n"].sum == -7
    assert stats["big"].sum == 4294967294
    assert stats["nil"].n == 0 and stats["nil"].mean_trunc is None and stats["nil"].smallest_two == []
    assert stats["n"].smallest_two == [-4, -3]
    combined = {r.k: (r.sum, r.n, r.mean_trunc) for r in keyed.combine_sum_count(spark, folder).collect()}
    assert combined["n"] == (-7, 2, -3) and combined["nil"] == (None, 0, None)
    vals = {r.k: (r.vals, r.nulls) for r in keyed.values_per_key(spark, folder).collect()}
    assert vals["nil"] == ([], 1) and vals["big"] == ([2147483647, 2147483647], 0)
    metrics = keyed.observed_metrics(spark, folder).first()
    # weights: -3 odd 100, -4 even 1, two odd 2147483647 100 each, 7 odd 100, NULL nothing
    assert (metrics.rows, metrics.acc_sum, metrics.acc_count) == (6, 401, 5)
    assert metrics.acc_mean == 401 / 5


def test_subtract_keeps_left_repeats_and_matches_null(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "x int")
    b = spark.createDataFrame([(3,), (None,)], "x int")
    assert sorted(r.x for r in sets.subtract_keep_repeats(a, b).collect()) == [1, 1, 2]
    assert sorted(r.x for r in sets.intersect_distinct(a, b).collect() if r.x is not None) == [3]


def test_hottest_days_with_negative_readings(spark, tables):
    lines = [("2019-1-1\t-5",), ("2019-01-01\t-2",), ("2019-1-2\t-9",), ("2019-1-3\t-2",),
             ("2019-2-30\t5",), ("2019/1/4\t1",), ("2019-1-5\t3O",), ("2019-1-6\t1.5",), (" 2019-1-7\t1",),
             ("2019-1-8\t1\tx",), ("2019-13-1\t1",)]
    folder = tables(temp_lines=(lines, "line string"))
    top = [(r.rank, r.day, r.temp) for r in temps.hottest_days(spark, folder).orderBy("rank").collect()]
    assert top == [(1, 1, -2), (2, 3, -2)]
    stats = temps.monthly_stats(spark, folder).first()
    assert (stats.readings, stats.min_temp, stats.max_temp) == (4, -9, -2)
    typed = temps.typed_readings(spark, folder).collect()
    assert len(typed) == len(lines)
    assert sum(1 for r in typed if r.day is None) == 4


def test_json_people_are_typed_strictly(spark, tables):
    lines = ['{"name":"Ann","age":40}', '{"age":"27","name":5}', '{"name":" Bo ","age":12.5,"sex":1}',
             '{"name":"Cy","age":1099511627776}', '{"name":"Dee"', "", "[1]", '{"tags":[1],"addr":{"a":1}}',
             '{"name":null,"age":null}']
    folder = tables(person_json=([(x,) for x in lines], "line string"))
    loaded = bag(people.people_json_load(spark, folder).collect())
    assert loaded == bag([("Ann", 40), (None, None), (" Bo ", None), ("Cy", 1099511627776), (None, None), (None, None)])
    typed = bag(people.typed_records(spark, folder).collect())
    assert ("Cy", None, None) in typed and (" Bo ", None, 1) in typed


def test_sequence_number_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000, 1, 9).select((F.col("id") % 13).alias("g"), (F.col("id") * 7919 % 1000).alias("v"))
    out = sequence_number(df, [F.col("v").asc()], partition_by=["g"], name="pos").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.pos, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for _, v in items)


def test_outer_joins_in_parts_equal_native_outer_joins(spark):
    from kestrel.operators.joins import outer_join_in_parts
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (4, "d"), (4, "d")], "id int, x string")
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (None, 0)] + [(4, 40)] * 50, "id int, y int")
    for how in ("left", "right", "full"):
        native = left.join(right, left.id == right.id, how).select(
            F.coalesce(left.id, right.id).alias("id") if how == "full" else (left.id if how == "left" else right.id).alias("id"),
            "x", "y")
        assert bag(outer_join_in_parts(left, right, "id", how).collect()) == bag(native.collect())


def test_partition_trace_keeps_rows_and_places_each_key_once(spark):
    folder = data_dir("odd")
    traced = keyed.partition_trace(spark, folder, partitions=5)
    rows = traced.collect()
    original = spark.read.parquet(f"{folder}/keyed_values.parquet").collect()
    assert bag([(r.k, r.v) for r in rows]) == bag(original)
    homes = {}
    for r in rows:
        assert 0 <= r.part_after < 5
        assert homes.setdefault(r.k, r.part_after) == r.part_after


def test_people_load_keeps_invalid_lines_apart(spark, tables, tmp_path):
    lines = ['{"name":"Ann","age":40}', '{"name":"Dee"', "", "[1]", '{"name":"Bo"}']
    folder = tables(person_json=([(x,) for x in lines], "line string"))
    out = str(tmp_path / "people-out")
    loaded = people.load_people(spark, folder, out)
    assert bag(loaded.collect()) == bag([("Ann", 40), ("Bo", None)])
    assert bag(spark.sql("SELECT name FROM people_view WHERE age IS NULL").collect()) == bag([("Bo",)])
    assert sorted(r.line for r in people.quarantined_lines(spark, out).collect()) == sorted(['{"name":"Dee"', "", "[1]"])


def test_identical_rows_spread_over_partitions_when_numbered(spark):
    from kestrel.operators.ranking import ordered_partitions
    df = spark.range(0, 6000, 1, 6).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(-1)).alias("v"))
    parts = (ordered_partitions(df, [F.col("v").asc()], 8).where("v = -1")
             .groupBy(F.spark_partition_id().alias("p")).count().collect())
    assert len(parts) >= 4 and max(r["count"] for r in parts) < 4000 / 2
    numbered = sequence_number(df, [F.col("v").asc()], name="pos").collect()
    assert sorted(r.pos for r in numbered) == list(range(1, 6001))
