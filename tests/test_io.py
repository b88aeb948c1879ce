"""Sinks, catalog objects, JDBC and user functions, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import udfs
from kestrel.operators.lookup import enrich_per_partition
from kestrel.plans import people
from tests.conftest import bag, data_dir


def test_catalog_table_restores_current_database(spark):
    before = spark.catalog.currentDatabase()
    first = people.people_catalog_table(spark, data_dir("sf0.001"), "kestrel_people_a")
    second = people.people_catalog_table(spark, data_dir("sf0.001"), "kestrel_people_b")
    assert spark.catalog.currentDatabase() == before
    assert bag(first.collect()) == bag(second.collect())
    listed = bag(people.catalog_list(spark, data_dir("sf0.001"), "kestrel_people_c").collect())
    assert listed == bag([("database", None, "kestrel_people_c"), ("table", "kestrel_people_c", "people"),
                          ("view", None, "people_view")])


class DictStore:
    """A lookup connection over an in-process dict (made up for the test)."""
    opened = 0

    def __init__(self, table):
        self.table = table

    def lookup(self, keys):
        return {k: self.table[k] for k in keys if k in self.table}

    def close(self):
        pass


def test_per_partition_lookup_keeps_every_row(spark):
    table = {1: "a", 2: None, 3: "c"}
    s = spark.createDataFrame([(1, 5), (1, 5), (4, 2), (3, None)], "id bigint, score int").repartition(3)
    got = enrich_per_partition(s, "id", "name", "string", lambda: DictStore(table))
    assert bag(got.collect()) == bag([(1, 5, "a"), (1, 5, "a"), (4, 2, None), (3, None, "c")])


def test_user_functions_from_sql(spark):
    udfs.register_all(spark)
    df = spark.createDataFrame([("A", 1, 90), ("A", 2, None), ("B", 1, 5), ("B", 1, 6)], "name string, class int, score int")
    assert bag(spark.sql("SELECT name, times_ten(score) AS x FROM {d}", d=df).collect()) == \
        bag([("A", 900), ("A", None), ("B", 50), ("B", 60)])
    df = df.union(df.selectExpr("'C'", "class", "CAST(NULL AS INT)"))
    means = bag([("A", 90.0), ("B", 5.5), ("C", None)])
    assert bag(spark.sql("SELECT name, mean_score(score) AS m FROM {d} GROUP BY name", d=df).collect()) == means
    counted = df.groupBy("name", "score").count()
    assert bag(spark.sql("SELECT name, mean_score(score, count) AS m FROM {d} GROUP BY name", d=counted).collect()) == means
    lines = spark.createDataFrame([("a  b",), ("",), ("x",)], "line string")
    rows = spark.sql("SELECT t.word, t.pos FROM {l}, LATERAL tokens_of(line) t", l=lines).collect()
    assert bag(rows) == bag([("a", 0), ("b", 1), ("x", 0)])
    batch_rows = spark.sql("SELECT word, pos FROM tokens_of_batch(TABLE({l}))", l=lines).collect()
    assert bag(batch_rows) == bag(rows)


def test_a_failed_writer_is_closed_and_commits_nothing(tmp_path):
    import pandas as pd
    from kestrel.operators.sinks import JsonLinesWriter
    writer = JsonLinesWriter(str(tmp_path), partition=3, attempt=0)
    try:
        writer.write(pd.DataFrame({"k": ["a"], "v": [1]}))
        raise RuntimeError("task lost")
    except RuntimeError:
        pass
    finally:
        writer.close()
    assert writer.handle.closed and not writer.committed
    assert not (tmp_path / "part-00003.jsonl").exists()
    retry = JsonLinesWriter(str(tmp_path), partition=3, attempt=1)
    retry.write(pd.DataFrame({"k": ["a", "b"], "v": [1, None]}))
    retry.commit()
    assert (tmp_path / "part-00003.jsonl").read_text().count("\n") == 2


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from kestrel.cli import JOBS, main
    assert main(["list"]) == 0
    assert "top_sites:" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["run", "top_sites", "--input", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert all(callable(f) for f in JOBS.values())


def test_a_repeated_json_key_takes_its_last_value(spark):
    from kestrel.functions.people import typed_people

    lines = ['{"name":"a","name":"b","age":3,"age":"4"}', '{"name":"c","tags":{"x":1,"x":2}}']
    got = typed_people(spark.createDataFrame([(x,) for x in lines], "line string"), [("name", "string"), ("age", "int")])
    assert bag(got.collect()) == bag([("b", None), ("c", None)])


def test_a_hot_key_expands_in_several_tasks(spark):
    from kestrel.operators.reshape import expand_counts

    out = expand_counts(spark.createDataFrame([("k", 2_000_000)], "k string, n long"), "n")
    assert out.count() == 2_000_000
    assert out.groupBy(F.spark_partition_id()).count().count() > 1


def test_text_after_an_object_makes_a_line_invalid(spark):
    from kestrel.functions.people import with_validity

    lines = ['{"name":"a"}', ' {"name":"a"} ', '{"name":"a"} x', '{"name":"a"}{"name":"b"}', '{"name":"a"},{"name":"b"}',
             '{"name":"a"}] {}', '{"name":"a"}} {}', '{"name":"a"},"x":{}', "[1]", "null", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = with_validity(df, ["name"]).select("line", "_valid").collect()
    assert [r.line for r in got if r._valid] == lines[:2]


def test_a_time_beyond_all_timestamps_is_skipped(spark):
    from kestrel.streaming import weblog

    line = "10.0.0.1\tR\t2026-10-01\t{}\t1\ts.test\tView"
    df = spark.createDataFrame([(line.format("9" * 18),), (line.format(1790812800000),)], "line string")
    assert weblog.hourly_site_views(df).count() == 1
