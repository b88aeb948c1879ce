"""Operators against plain Python versions of what they compute, on made-up rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import line_dedup, packing, secrets, suffix_tree

SPACES = " \t\n\v\f\r"


def test_scores_do_not_depend_on_which_symbols_are_frequent(docs, odd_rows, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [*odd_rows, *((i, " ".join(rng.choice(["Alpha", "beta", "gamma\x1c", "δέλτα", f"own{i}"], 30))) for i in range(20, 60))]
    scores = lambda: sorted((tuple(r) for r in suffix_tree.score_texts(docs(rows), F.col("doc_id") % 3 > 0).collect()), key=repr)
    sent = scores()
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 2)
    joined = scores()
    assert len(sent) == len(joined) == len(rows)
    tokens = lambda text: [w for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))] + ["\n"]
    counts = Counter(w for i, text in rows if i is not None and i % 3 > 0 for w in tokens(text))
    total = sum(counts.values())
    each = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    want = sorted(((i, len(t), sum(counts[w] > 0 for w in t), total, sum(map(each, t))) for i, t in ((i, tokens(x)) for i, x in rows)), key=repr)
    for found in (sent, joined):
        got = sorted(((r[0], *r[2:6]) for r in found), key=repr)
        assert [r[:4] for r in got] == [r[:4] for r in want]
        assert sum(r[4] for r in got) == pytest.approx(sum(r[4] for r in want))
    assert [r[6] for r in sent] == pytest.approx([r[6] for r in joined])
    assert all(r[6] < 0 for r in sent)


def test_shared_lines_equal_brute_force(docs):
    rng = np.random.default_rng(6)
    pool = ["short", "", "Exactly 10", "nine char", "A line that many share", " a LINE that many share\t", "Ünï longer line", "ünï longer line", "one more long line\x0b"]
    rows = [(i, "\n".join(rng.choice(pool, rng.integers(0, 7)))) for i in range(80)]
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACES))
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 10 or i == min(holders[key(line)])
    want = {i: "\n".join(x for x in text.split("\n") if stays(i, x)) for i, text in rows}
    assert {r.doc_id: r.lines.text for r in line_dedup.drop_shared_lines(docs(rows)).collect()} == want


def test_plain_secrets_equal_brute_force():
    """The credentials are made up for the test."""
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rng = np.random.default_rng(7)
    parts = ["token", "Secret", "api_key", "APIKEY", "password", "=", ":", " ", '"', "'", "made-up", "x1", "AKIA", "A" * 16, "0f" * 12, "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, 12))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secrets.find_secrets(text)[0] == sorted(want), text


def test_shards_on_disk_hold_every_row_once(spark, docs, tmp_path):
    rows = [(i, f"text {i % 7}") for i in range(60)]
    for name, df in (("shard", docs(rows)), ("shard_", docs(rows).withColumn("shard", F.lit("own")))):
        path = str(tmp_path / name)
        packing.write_shards(df, path, shards=4)
        back = spark.read.parquet(path)
        assert set(back.columns) == {*df.columns, name}
        assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(rows)
        assert back.select(name).distinct().count() == 4


def test_pipeline_stages_take_odd_rows(spark, docs, odd_rows, tmp_path):
    """Each stage keeps the columns, and its decisions take effect."""
    spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    table = docs(odd_rows).withColumn("kept_lines", F.lit("own"))
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        for df in (table, table.drop("n_chars"), table.limit(0)):
            assert stages[name](spark, df, str(tmp_path)).columns == df.columns
    found = {r.doc_id: r for r in stages["line_dedup"](spark, table, str(tmp_path)).collect()}
    assert found[2].text == "second" and found[2].n_chars == 6 and found[2].kept_lines == "own"
    assert [r.doc_id for r in stages["near_duplicates"](spark, docs(odd_rows[5:8]), str(tmp_path)).collect()] == [6]
