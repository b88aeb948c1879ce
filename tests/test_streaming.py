"""Streaming jobs on small made-up feeds, replayed from files in two runs with one checkpoint."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from kestrel.streaming import socket, source, topics, weblog
from kestrel.streaming.runner import read_sink, run, run_batches
from kestrel.streaming.store import StoredTable
from tests.conftest import bag

T0 = dt.datetime(2026, 10, 15, 10, 0, 0)
SOCKET = "arrival_ts timestamp, line string"
TOPIC = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def socket_rows():
    """Made-up feed: two clients saying 'hello n', 'hi n', 'hi n' each second, with mangled lines,
    a repeated row and one line arriving 90 seconds late."""
    rows = []
    for client, start in ((0, 0.0), (1, 2.5)):
        for n in range(1, 40):
            t = T0 + dt.timedelta(seconds=start + n)
            rows += [(t, f"hello {n}"), (t + dt.timedelta(microseconds=50), f"hi {n}"),
                     (t + dt.timedelta(microseconds=100), f"hi {n}")]
    rows += [(T0 + dt.timedelta(seconds=7), "x17"), (T0 + dt.timedelta(seconds=8), ""),
             (T0 + dt.timedelta(seconds=9), "  hello  3 "), (T0 + dt.timedelta(seconds=9), "  hello  3 ")]
    rows.append((T0 + dt.timedelta(seconds=5), "hi 99"))
    return rows


def land(spark, folder, rows, schema, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/slice-{i:05d}")


def replay(spark, tmp_path, rows, schema, build, mode, keys=None, transform=None, end_row=None, fmt="parquet",
           options=None, processing_time=None, parts=None):
    """Lands the rows in two parts (or the given ``parts``) and runs the job once per part,
    restarting from the same checkpoint each time."""
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    half = len(rows) // 2 if rows else 0
    parts = parts or (rows[:half], rows[half:])
    for i, part in enumerate(parts):
        land(spark, landing, part, schema, i)
        if i == len(parts) - 1 and end_row:
            land(spark, landing, [end_row], schema, 9)
        reader = spark.readStream.schema(schema)
        if fmt == "parquet":
            stream = reader.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        else:
            for k, v in (options or {}).items():
                reader = reader.option(k, v)
            stream = reader.format(fmt).option("path", landing).load()
        run(build(stream), sink, ckpt, mode, transform, processing_time=processing_time)
    return read_sink(spark, sink, keys=keys)


def parsed_lines(rows):
    out = []
    for ts, line in rows:
        toks = [t for t in line.split(" ") if t]
        if toks:
            out.append((ts, toks[0], line))
    return out


def test_sliding_counts_equal_the_batch_answer(spark, tmp_path):
    rows = socket_rows()
    got = replay(spark, tmp_path, rows, SOCKET,
                 lambda s: socket.window_counts(socket.parse(s), "5 seconds", "1 second"),
                 "update", keys=["window_start", "key"])
    want = collections.Counter()
    for ts, key, _ in parsed_lines(rows):
        sec = ts.replace(microsecond=0)
        for back in range(5):
            want[(sec - dt.timedelta(seconds=back), key)] += 1
    assert bag(got.collect()) == bag([(w, k, n) for (w, k), n in want.items()])


def test_pane_sliding_counts_equal_plain_sliding(spark, tmp_path):
    rows = socket_rows()
    end = (T0 + dt.timedelta(days=1), "end-of-input 0")
    got = replay(spark, tmp_path, rows, SOCKET, lambda s: socket.sliding_from_panes(socket.parse(s)),
                 "append", end_row=end).where("key <> 'end-of-input'")
    plain = socket.window_counts(socket.parse(spark.createDataFrame(rows, SOCKET)), "5 seconds", "1 second")
    assert bag(got.collect()) == bag(plain.collect())


def test_running_count_survives_a_restart(spark, tmp_path):
    rows = socket_rows()
    got = {r.key: r.n for r in replay(spark, tmp_path, rows, SOCKET,
                                      lambda s: socket.running_counts(socket.parse(s)), "update",
                                      keys=["key"]).collect()}
    assert got == dict(collections.Counter(k for _, k, _ in parsed_lines(rows)))


def totals(spark, tmp_path, parts, schema=SOCKET, make=socket.placed_lines):
    return socket.running_totals(replay(spark, tmp_path, None, schema, make, "update", keys=["key", "span", "position"], parts=parts))


def expected_totals(rows):
    want, seen = [], collections.Counter()
    for ts, key, line in sorted(parsed_lines(rows), key=lambda r: (r[1], r[0], r[2])):
        seen[key] += 1
        want.append((ts, key, seen[key]))
    return bag(want)


def test_running_totals_follow_arrival_order(spark, tmp_path):
    rows = socket_rows()
    got = totals(spark, tmp_path, (rows[:90], rows[90:]))
    assert bag(got.collect()) == expected_totals(rows)


def test_a_line_an_hour_late_moves_the_later_totals(spark, tmp_path):
    """Made-up lines: the second batch is older than the first, and partly between its lines."""
    rows = [(T0 + dt.timedelta(seconds=s), f"hi {s}") for s in (0, 10, 20, 70, 3600)]
    late = [(T0 - dt.timedelta(hours=1), "hi -1"), (T0 + dt.timedelta(seconds=10), "hi 1"), (T0 + dt.timedelta(seconds=15), "hi 15")]
    assert bag(totals(spark, tmp_path, (rows, late)).collect()) == expected_totals(rows + late)


def test_allow_lists_hold_after_every_batch(spark, tmp_path):
    """Made-up lines: the third batch brings an older first second, so what was kept before is taken back."""
    def at(second, *numbers):
        return [(T0 + dt.timedelta(seconds=second), f"hi {n}") for n in numbers]
    parts = [at(5, 1, 7, 99) + at(6, 2, 8), at(5, 3, 9) + at(7, 10), at(4, 4, 11) + at(5, 5, 12), [(T0, "")], at(8, 6, None)]
    path, so_far = str(tmp_path / "table"), []
    for i, part in enumerate(parts):
        land(spark, str(tmp_path / "landing"), part, SOCKET, i)
        stream = spark.readStream.schema(SOCKET).option("recursiveFileLookup", "true").parquet(str(tmp_path / "landing"))
        table = StoredTable(spark, path, socket.KEPT)
        run_batches(socket.parse(stream), socket.allow_list_updater(table), str(tmp_path / "ckpt"))
        so_far += [(ts, key, int(line.split()[1])) for ts, key, line in parsed_lines(part) if line[-1].isdigit()]
        first = min(ts for ts, _, _ in so_far)
        want = [r for r in so_far if (1 <= r[2] <= 5 if r[0] == first else 6 <= r[2] <= 15)]
        assert bag(socket.allowed_lines(StoredTable(spark, path, socket.KEPT)).collect()) == bag(want)


def test_latest_records_ignore_late_and_replayed_batches(spark, tmp_path):
    """Made-up records: late ones, ties, a NULL value, another topic, a record without a key."""
    def record(key, value, offset, minute, partition=0, topic="test"):
        return (key, value, topic, partition, offset, T0 + dt.timedelta(minutes=minute))
    batches = [[record("a", "1", 0, 10), record("b", "1", 1, 10), record(None, "x", 2, 50), record("a", "x", 3, 60, topic="test_audit")],
               [record("a", "old", 4, 5), record("b", None, 5, 20), record("c", "late but first", 6, -600)],
               [record("a", "tie", 7, 10), record("a", "higher partition", 1, 10, partition=1), record("b", "1", 1, 10)]]
    path = str(tmp_path / "latest")
    for i, rows in enumerate(batches):
        update = topics.latest_updater(StoredTable(spark, path, topics.RECORDS), "test", buckets=2)
        update(spark.createDataFrame(rows, TOPIC), i)
        before = StoredTable(spark, path, topics.RECORDS)
        update(spark.createDataFrame([record("a", "replayed", 99, 99)], TOPIC), i)
        assert StoredTable(spark, path, topics.RECORDS).parts == before.parts and before.batch == i
    got = {r.key: (r.value, r.partition, r.offset) for r in StoredTable(spark, path, topics.RECORDS).read().collect()}
    assert got == {"a": ("higher partition", 1, 1), "b": (None, 0, 5), "c": ("late but first", 0, 6)}
    assert sorted(before.note) == [[0, 1, 8], [1, 1, 2]]


def topic_rows():
    """Made-up topic records over two partitions, with redeliveries and late timestamps."""
    rows = []
    for p in (0, 1):
        for off in range(0, 60, 1 if p == 0 else 2):
            ts = T0 + dt.timedelta(minutes=7 * off) - (dt.timedelta(hours=2) if off % 13 == 0 else dt.timedelta())
            rows.append((None if off % 17 == 0 else f"item{off % 3}", f"action{off % 4}", "test" if off % 5 else "test_audit", p, off, ts))
    rows.sort(key=lambda r: (r[4], r[3]))
    return rows + rows[10:20]


def test_offset_ranges_count_each_record_once(spark, tmp_path):
    rows = topic_rows()
    stored = replay(spark, tmp_path, rows, TOPIC, topics.deduplicated, "append",
                    transform=lambda b, i: topics.batch_offset_ranges(b))
    got = bag(topics.committed_ranges(stored).collect())
    distinct = {(t, p, o) for _, _, t, p, o, _ in rows}
    want = collections.defaultdict(list)
    for t, p, o in distinct:
        want[(t, p)].append(o)
    assert got == bag([(t, p, min(v), max(v) + 1, len(v)) for (t, p), v in want.items()])


def test_hourly_key_counts_and_seek(spark, tmp_path):
    rows = topic_rows()
    got = replay(spark, tmp_path, rows, TOPIC, topics.hourly_key_counts, "update",
                 keys=["topic", "window_start", "key"])
    distinct = {(t, p, o): (k, ts) for k, _, t, p, o, ts in rows}
    want = collections.Counter((t, ts.replace(minute=0, second=0, microsecond=0), k) for (t, p, o), (k, ts) in distinct.items())
    assert bag(got.collect()) == bag([(t, w, k, n) for (t, w, k), n in want.items()])
    sought = topics.seek(spark.createDataFrame(rows, TOPIC), {1: 40}, default_start=22)
    assert all(r.offset >= (40 if r.partition == 1 else 22) for r in sought.collect())


def test_custom_source_caps_batches_and_resumes(spark, tmp_path):
    source.register(spark)
    rows = socket_rows()
    got = replay(spark, tmp_path, rows, SOCKET, lambda s: s, "append", fmt=source.NAME,
                 options={"maxRecordsPerTrigger": "40", "progressPath": str(tmp_path / "progress.json")},
                 processing_time="0 seconds")
    assert bag(got.collect()) == bag(rows)
    per_batch = spark.read.parquet(str(tmp_path / "sink")).groupBy("_batch").count().collect()
    assert max(r["count"] for r in per_batch) <= 40 and len(per_batch) >= len(rows) // 40


def test_weblog_hourly_stream_equals_batch(spark, tmp_path):
    lines = []
    for i in range(300):
        ts = 1790812800000 + i * 97_000 - (3_600_000 * 5 if i % 50 == 7 else 0)
        lines.append((f"10.0.0.{i % 9}\tR\t2026-10-01\t{ts}\t{i}\tsite{i % 4}.test\tView",))
    lines += [("10.0.0.1\tR\t2026-10-01\tx\t1\tsite0.test\tView",), ("short",)]
    got = replay(spark, tmp_path, lines, "line string", weblog.hourly_site_views, "update",
                 keys=["window_start", "site"])
    batch = weblog.hourly_site_views(spark.createDataFrame(lines, "line string"))
    assert bag(got.collect()) == bag(batch.collect())


def test_stored_records_are_deduplicated_like_streamed_ones(spark, tmp_path):
    rows = topic_rows()
    streamed = replay(spark, tmp_path, rows, TOPIC, topics.deduplicated, "append")
    stored = topics.deduplicated(spark.createDataFrame(rows + rows[:5], TOPIC))
    assert bag(stored.select(*topics.ID).collect()) == bag(streamed.select(*topics.ID).collect())


def test_values_concatenate_per_batch_in_partition_and_offset_order(spark, tmp_path):
    rows = topic_rows()
    got = replay(spark, tmp_path, rows, TOPIC, topics.deduplicated, "append",
                 transform=lambda b, i: topics.concat_values_by_key(b))
    got = {(r.topic, r.key): r["values"] for r in got.collect()}
    half = len(rows) // 2
    seen, want = set(), {}
    for part in (rows[:half], rows[half:]):
        fresh = []
        for k, v, t, p, o, ts in part:
            if (t, p, o) not in seen:
                seen.add((t, p, o))
                fresh.append((t, k, p, o, v))
        groups = {}
        for t, k, p, o, v in sorted(fresh, key=lambda r: (r[2], r[3])):
            groups.setdefault((t, k), []).append(v)
        for key, values in groups.items():
            want.setdefault(key, []).append("".join(values))
    batches = collections.defaultdict(list)
    for (t, k), value in got.items():
        batches[(t, k)].append(value)
    assert set(got) <= set(want)
    for key, values in want.items():
        assert got.get(key) in values


def test_late_lines_are_dropped_only_beyond_the_allowance(spark, tmp_path):
    base = 1790812800000
    first = [(f"10.0.0.1\tR\t2026-10-01\t{base + i * 600_000}\t1\ts.test\tView",) for i in range(30)]
    late = [(f"10.0.0.2\tR\t2026-10-01\t{base + 30 * 600_000 - 3 * 3_600_000}\t2\ts.test\tView",)]
    strict = replay(spark, tmp_path / "strict", None, "line string",
                    lambda s: weblog.hourly_site_views(s, lateness="1 hour"), "update", keys=["window_start", "site"],
                    parts=[first, late])
    loose = replay(spark, tmp_path / "loose", None, "line string",
                   lambda s: weblog.hourly_site_views(s, lateness="12 hours"), "update", keys=["window_start", "site"],
                   parts=[first, late])
    assert strict.agg(F.sum("pv")).first()[0] == 30
    assert loose.agg(F.sum("pv")).first()[0] == 31


def test_an_empty_stream_reads_back_as_an_empty_table(spark, tmp_path):
    landing = tmp_path / "landing"
    land(spark, str(landing), [], SOCKET, 0)
    stream = spark.readStream.schema(SOCKET).option("recursiveFileLookup", "true").parquet(str(landing))
    run(socket.window_counts(socket.parse(stream), "5 seconds"), str(tmp_path / "sink"), str(tmp_path / "ckpt"),
        "update")
    out = read_sink(spark, str(tmp_path / "sink"), keys=["window_start", "key"])
    assert out.columns == ["window_start", "key", "n_lines"] and out.count() == 0


def test_boundary_event_belongs_to_the_window_starting_there(spark):
    rows = [(T0 + dt.timedelta(seconds=5), "hello 1"), (T0 + dt.timedelta(seconds=4, microseconds=999999), "hello 2")]
    counts = socket.window_counts(socket.parse(spark.createDataFrame(rows, SOCKET)), "5 seconds")
    got = sorted((r.window_start, r.n_lines) for r in counts.collect())
    assert got == [(T0, 1), (T0 + dt.timedelta(seconds=5), 1)]


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    from kestrel.streaming.runner import batch_writer
    write = batch_writer(str(tmp_path / "sink"))
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write(batch, 7)
    write(batch, 7)
    assert bag(read_sink(spark, str(tmp_path / "sink")).collect()) == bag([("a", 1), ("b", 2)])


def test_records_a_day_late_are_kept_once(spark, tmp_path):
    """Made-up records: two in time, then two a day late with one redelivery."""
    day = dt.timedelta(days=1)
    first = [("a", "1", "test", 0, 0, T0), ("a", "2", "test", 0, 1, T0)]
    later = [("a", "3", "test", 0, 2, T0 - day), ("a", "4", "test", 0, 3, T0 - day), first[0]]
    got = replay(spark, tmp_path, first, TOPIC, topics.deduplicated, "append", parts=(first, later))
    assert bag(got.collect()) == bag(first + later[:2])


def test_a_line_an_hour_late_counts(spark, tmp_path):
    """Made-up lines: the second batch holds one that is an hour older than the first batch."""
    late = T0 - dt.timedelta(hours=1)
    parts = ([(T0, "hi 1"), (T0, "hi 2")], [(T0, "hi 3"), (late, "hi 4")])
    replay(spark, tmp_path, parts[0], SOCKET, socket.parse, "append", parts=parts,
           transform=lambda b, i: socket.window_counts(b, "5 seconds"))
    got = read_sink(spark, str(tmp_path / "sink"), keys=["window_start", "key"], totals=["n_lines"])
    assert bag(got.collect()) == bag([(T0, "hi", 3), (late, "hi", 1)])


def test_running_totals_do_not_depend_on_the_time_zone(spark, tmp_path):
    lines = [(1_760_000_000 + i // 2, f"hi {i}") for i in (3, 1, 2, 0, 5, 4)]
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = totals(spark, tmp_path / zone.replace("/", "-"), (lines[:3], lines[3:]), "at long, line string",
                          lambda s: socket.placed_lines(s.select(F.timestamp_seconds("at").alias("arrival_ts"), "line")))
            found.append(bag(rows.select(F.unix_micros("arrival_ts"), "key", "total").collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and sorted(t for _, _, t in found[0]) == [1, 2, 3, 4, 5, 6]


def test_a_busy_keys_values_are_joined_in_order_by_several_tasks(spark):
    rows = [("busy" if i % 2 else f"k{i}", chr(97 + i % 26), "test", i % 3, i, T0) for i in range(400)]
    batch = spark.createDataFrame(rows[::-1], TOPIC).repartition(5)
    got = {r.key: r["values"] for r in topics.concat_values_by_key(batch, offsets_each=50).collect()}
    assert got["busy"] == "".join(r[1] for r in sorted(rows, key=lambda r: r[3:5]) if r[0] == "busy") and len(got) == 201


def test_sliding_counts_of_a_batch_equal_plain_windows(spark):
    parsed = socket.parse(spark.createDataFrame(socket_rows(), SOCKET))
    assert bag(socket.sliding_counts(parsed).collect()) == bag(socket.window_counts(parsed, "5 seconds", "1 second").collect())


def test_a_trigger_looks_only_at_new_files(spark, tmp_path, monkeypatch):
    """Counts the folders listed and the footers read, also after a restart."""
    looked = collections.Counter()

    def counting(name, of):
        def call(fs, path):
            looked[name, path.rsplit("/", 1)[-1] if name == "folder" else ""] += 1
            return of(fs, path)
        return call
    feed, store = str(tmp_path / "feed"), str(tmp_path / "log")
    for i in range(20):
        land(spark, feed, [(T0, f"hi {i}")] * (i + 1), SOCKET, i)
    log = source.FileLog(feed, store)
    log.refresh()
    assert len(log.files) == 20 and log.rows == 210
    monkeypatch.setattr(source, "_entries", counting("folder", source._entries))
    monkeypatch.setattr(source, "_row_count", counting("footer", source._row_count))
    log.refresh()
    assert looked == {("folder", "feed"): 1, ("folder", "slice-00019"): 1}
    land(spark, feed, [(T0, "hi")], SOCKET, 20)
    looked.clear()
    log = source.FileLog(feed, store)
    log.refresh()
    assert log.rows == 211 and looked == {("folder", "log"): 1, ("folder", "feed"): 1, ("folder", "slice-00019"): 1,
                                          ("folder", "slice-00020"): 1, ("footer", ""): 1}


def test_late_records_split_and_join_periods(spark, tmp_path):
    """Made-up records of one key over three days, arriving in any order, some twice."""
    values = ["a", "a", "b", "b", "b", None, None, "a", "b", "b"]
    rows = [("k", v, "test", 0, i, T0 + dt.timedelta(hours=8 * i)) for i, v in enumerate(values)]
    path = str(tmp_path / "records")
    for i, part in enumerate([rows[::3] + rows[:2], rows[1::3], rows[::-1]]):
        topics.record_updater(StoredTable(spark, path, topics.RECORDS), "test")(spark.createDataFrame(part, TOPIC), i)
    got = topics.key_history(StoredTable(spark, path, topics.RECORDS).read()).orderBy("period").collect()
    starts = [rows[i][5] for i in (0, 2, 5, 7, 8)]
    assert [tuple(r) for r in got] == [("k", i + 1, v, starts[i], (starts + [None])[i + 1], n) for i, (v, n) in enumerate(
        [("a", 2), ("b", 3), (None, 2), ("a", 1), ("b", 2)])]


def test_gaps_are_found_within_and_between_ranges(spark):
    offsets = [0, 1, 4, 5, 9, 10, 25, 26]
    rows = [("k", "v", "test", 0, o, T0 + dt.timedelta(minutes=o)) for o in [*offsets, 4]]
    got = topics.offset_gaps(spark.createDataFrame(rows, TOPIC), offsets_each=5).orderBy("first_missing").collect()
    assert [(r.first_missing, r.last_missing, r.missing) for r in got] == [(2, 3, 2), (6, 8, 3), (11, 24, 14)]
    assert (got[2].before_ts, got[2].after_ts) == (T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=25))
