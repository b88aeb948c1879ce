"""Row-level parsers against independent Python versions, on random lines (all made up)."""

import datetime as dt
import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions import sampling, weblog as wl
from kestrel.functions.people import typed_people
from kestrel.functions.temps import parse_readings

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("ab1-9\t .\r") + ["é", "中"]), max_size=30)


def frame(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


@SETTINGS
@given(lines=st.lists(TEXT, max_size=40), seed=st.integers(0, 99), fraction=st.floats(0.05, 0.95))
def test_hash_sample_matches_md5(spark, lines, seed, fraction):
    got = sorted(r.line for r in frame(spark, lines).where(sampling.keep(F.col("line"), fraction, seed)).collect())
    want = sorted(x for x in lines
                  if int(hashlib.md5(f"{seed}:{x}".encode("utf-8")).hexdigest()[:8], 16) < fraction * 2 ** 32)
    assert got == want


def brute_class(line: str) -> str:
    parts = line.split("\t")
    if line == "":
        return "empty"
    if len(parts) < 7:
        return "short"
    if len(parts) > 7:
        return "long"
    ts, user = parts[3], parts[4]
    if not (1 <= len(ts) <= 18 and all(c in "0123456789" for c in ts)):
        return "bad_ts"
    if not (1 <= len(user) <= 19 and all(c in "0123456789" for c in user) and int(user) < 2 ** 63):
        return "bad_user"
    return "ok"


FIELD = st.one_of(st.text(alphabet="0123456789", min_size=0, max_size=20), TEXT)
LINES = st.one_of(st.lists(FIELD, min_size=0, max_size=9).map("\t".join), TEXT)


@SETTINGS
@given(lines=st.lists(LINES, max_size=40))
def test_line_classes_match_the_rules(spark, lines):
    got = [r.c for r in frame(spark, lines).select(wl.line_class(F.col("line")).alias("c")).collect()]
    assert got == [brute_class(x) for x in lines]


def brute_reading(line: str):
    parts = line.split("\t")
    if len(parts) != 2:
        return None
    day, temp = parts
    d = day.split("-")
    if len(d) != 3 or len(d[0]) != 4 or not all(p.isascii() and p.isdigit() for p in d) \
            or not (1 <= len(d[1]) <= 2 and 1 <= len(d[2]) <= 2):
        return None
    body = temp[1:] if temp.startswith("-") else temp
    if not body or not (body.isascii() and body.isdigit()):
        return None
    value = int(temp)
    if not -2 ** 31 <= value < 2 ** 31:
        return None
    try:
        return dt.date(int(d[0]), int(d[1]), int(d[2])), value
    except ValueError:
        return None


DATES = st.tuples(st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 32), st.booleans())
TEMPS = st.one_of(st.integers(-2 ** 32, 2 ** 32).map(str), st.sampled_from(["NA", "--", "3O", "1.5", "", "+4", "-"]))


@SETTINGS
@given(items=st.lists(st.tuples(DATES, TEMPS, st.sampled_from(["", " ", "\tx", "\r"])), max_size=40))
def test_temperature_lines_match_the_rules(spark, items):
    lines = []
    for (y, m, d, pad), temp, tail in items:
        ms, ds = (f"{m:02d}", f"{d:02d}") if pad else (str(m), str(d))
        lines.append(f"{y}-{ms}-{ds}\t{temp}{tail}")
    got = sorted((r.day, r.temp) for r in parse_readings(frame(spark, lines)).collect())
    want = sorted(x for x in map(brute_reading, lines) if x is not None)
    assert got == want


JSON_VALUES = st.one_of(st.none(), st.booleans(), st.integers(-2 ** 70, 2 ** 70),
                        st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5),
                        st.lists(st.integers(0, 3), max_size=2))


def brute_person(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return "invalid"
    if not isinstance(obj, dict):
        return "invalid"
    name = obj.get("name")
    age = obj.get("age")
    name = name if isinstance(name, str) else None
    age = age if isinstance(age, int) and not isinstance(age, bool) and -2 ** 63 <= age < 2 ** 63 else None
    return name, age


@SETTINGS
@given(people=st.lists(st.tuples(st.dictionaries(st.sampled_from(["name", "age", "sex", "tags"]), JSON_VALUES),
                                 st.sampled_from(["whole", "cut", "array"])), max_size=30))
def test_people_typing_matches_json_rules(spark, people):
    lines = []
    for obj, shape in people:
        text = json.dumps(obj, ensure_ascii=False)
        lines.append(text if shape == "whole" else (text[:-1] if shape == "cut" else f"[{text}]"))
    got = sorted(typed_people(frame(spark, lines), [("name", "string"), ("age", "bigint")]).collect(), key=repr)
    want = sorted((x for x in map(brute_person, lines) if x != "invalid"), key=repr)
    assert [tuple(r) for r in got] == want


WORDY = st.text(alphabet=st.sampled_from(list("ab -9\t\r.") + ["\u00c9", "\u0301", "\U0001f600"]), max_size=25)


@SETTINGS
@given(lines=st.lists(WORDY, max_size=30))
def test_word_tokens_and_socket_parsing(spark, lines):
    from kestrel.functions.text import explode_tokens
    from kestrel.streaming.socket import parse

    got = sorted(r.word for r in explode_tokens(frame(spark, lines)).collect())
    assert got == sorted(t for x in lines for t in x.split(" ") if t)
    stamp = dt.datetime(2026, 10, 15, 10, 0, 0)
    feed = spark.createDataFrame([(stamp, x) for x in lines], "arrival_ts timestamp, line string")
    parsed = sorted(((r.key, r.n) for r in parse(feed).collect()), key=repr)

    def number(t):
        body = t[1:] if t.startswith("-") else t
        ok = body != "" and all(c in "0123456789" for c in body) and -2 ** 31 <= int(t) < 2 ** 31
        return int(t) if ok else None

    want = []
    for x in lines:
        toks = [t for t in x.split(" ") if t]
        if toks:
            want.append((toks[0], number(toks[1]) if len(toks) > 1 else None))
    assert parsed == sorted(want, key=repr)
