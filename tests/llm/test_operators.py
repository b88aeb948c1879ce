"""Every operator on small made-up tables, against brute force, a round trip or held-out accuracy."""

import base64
import gzip
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import (bpe, line_dedup, mixing, packing, perfect_hash, secrets, simhash, suffix_tree, syncmers,
                         top_search, toxicity)


def test_search_equals_brute_force(spark, docs):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [None] * 8), (304, [math.nan] * 8),
             (305, [math.inf] * 8), (350, [-3e6] + [0.1] * 7), (351, [2e5] * 8), (352, [4e6, -1.0] * 4), (306, [0.5, 0.5]), (307, [0.0] * 8), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_search.search(df, df.where("vec_id % 50 = 0 OR vec_id = 306")).collect()
    usable = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q and len(v) == 8)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    assert top_search.search(df.limit(0), df.limit(0)).collect() == []


def test_mix_meets_the_targets(docs, odd_rows):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 9 else None) for i in range(400)] + [(400, "w", "d"), (401, None, "e")]
    sizes = mixing.document_sizes(docs(rows), "text", "doc_id", "source", seed=0)
    plan = mixing.plan_mix(sizes)
    found = sizes.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "size", "source_size", "target", mixing.taken_words(F.col("size"), F.col("key")).alias("taken")).collect()
    taken, target = Counter(), {}
    for r in found:
        assert r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    mixed = mixing.mix_documents(docs(odd_rows))
    assert mixed.columns == docs([(1, "a")]).columns
    assert max(Counter(r.doc_id for r in mixed.where("doc_id <> 7").collect()).values()) <= 2
    assert mixing.mix_documents(docs(rows).limit(0)).collect() == []


def test_anchors_find_the_same_passage_anywhere(docs, odd_rows):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, "a b c " + passage), (2, passage + " d e f g"), (3, "q w e r t y u i o p")]
    got = syncmers.with_anchors(docs(rows), "text", "anchors").orderBy("doc_id").collect()
    one, two, three = (set(r.anchors) for r in got)
    assert len(one & two) / len(one | two) > 0.7 and not one & three
    named = syncmers.with_next(docs(odd_rows).select("doc_id", "text"), "doc_id", ["text"]).collect()
    texts = {r.doc_id: r.next_text for r in named}
    assert len(named) == len(odd_rows) and texts[1] == odd_rows[1][1] and texts[None] == odd_rows[0][1]
    assert syncmers.with_next(docs(rows).limit(0), "doc_id", ["text"]).collect() == []


def test_anchors_place_a_short_passage_in_long_texts(docs):
    fill = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, f"{fill('a', 9000)} {fill('p', 50)} {fill('b', 5000)}"), (2, f"{fill('c', 700)} {fill('p', 50)} {fill('d', 9000)}")]
    got = syncmers.with_placed_anchors(docs(rows), "text", "anchors").orderBy("doc_id").collect()
    one, two = ({a.hash: a.position for a in r.anchors} for r in got)
    shared = [(one[h], two[h]) for h in one.keys() & two.keys() if 9000 <= one[h] < 9050]
    assert len(shared) > 10 and all(a - 9000 == b - 700 for a, b in shared)


def test_different_short_texts_have_different_anchors(docs):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(1 + i % 8))) for i in range(80)]
    got = [tuple(r.anchors) for r in syncmers.with_anchors(docs(rows), "text", "anchors").collect()]
    assert all(got) and len(set(got)) == len(rows)


def test_shards_are_even_and_numbered(docs, odd_rows):
    rows = [(i, f"text {i} " * (i % 50)) for i in range(1500)] + [(2000 + i, "a copy of one text") for i in range(700)]
    shards = defaultdict(list)
    for r in packing.pack(docs(rows), shards=8).collect():
        shards[r.shard].append(r)
    loads = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(shards) == 8 and max(loads) < 1.02 * min(loads)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert packing.pack(docs(odd_rows)).count() == len(odd_rows)
    assert packing.pack(docs(rows).limit(0)).collect() == []


def test_a_group_that_fits_a_shard_stays_whole(docs):
    rows = [(i, f"text {i} " * (i % 50)) for i in range(3000)]
    rows += [(10_000 * g + i, f"copy {g} " * 20) for g in range(1, 6) for i in range(60 * g)]
    homes, loads = defaultdict(set), Counter()
    for r in packing.pack(docs(rows), shards=8).collect():
        loads[r.shard] += r["size"]
        homes[r.doc_id // 10_000].add(r.shard)
    assert all(len(homes[g]) == 1 for g in range(1, 6))
    assert max(loads.values()) < 1.02 * min(loads.values())


def test_likeness_counts_all_anchors(spark, docs, tmp_path):
    fill = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, fill("a", 3000) + " " + fill("s", 1000)), (2, fill("b", 500) + " " + fill("s", 1000)), (3, None), (4, "")]
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in syncmers.document_fingerprints(spark, str(tmp_path)).collect()}
    one, two = ({a.hash for a in got[i].anchors} for i in (1, 2))
    assert got[1].near_next == len(one & two) / len(one | two) and abs(got[1].near_next - 1000 / 4500) < 0.03
    assert got[3].near_next == 1 and got[4].near_next == 0 and got[3].fingerprint == got[4].fingerprint == ""


def test_suffix_tree_prefers_held_out_text_of_its_language(docs, odd_rows):
    rng = np.random.default_rng(2)
    make = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(80))
    rows = [(i, make(["ba", "di", "ko", "lu"])) for i in range(60)] + [(100, make(["ba", "di", "ko", "lu"])), (101, make(["zx", "qv", "wj", "kk"]))]
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs(rows + odd_rows[2:4]), F.col("doc_id") < 60).collect()}
    assert got[100].score > got[101].score + 50 and got[100].score > -80 * 3
    counts = Counter(w for i, t in [*rows, *odd_rows[2:4]] if i < 60 for w in [*(t or "").split(), "\n"])
    total = sum(counts.values())
    base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*rows[60][1].split(), "\n"])
    assert got[100].base_score == pytest.approx(base) and got[100].train_tokens == total
    assert suffix_tree.score_texts(docs(odd_rows), F.lit(False)).count() == len(odd_rows)
    assert suffix_tree.score_texts(docs(rows).limit(0), F.lit(True)).collect() == []


def test_near_duplicates_equal_brute_force(docs, odd_rows):
    got = simhash.group_documents(docs(odd_rows)).collect()
    prints = [(r.doc_id, r.fingerprint) for r in got]
    assert Counter(prints) == Counter((i, simhash.fingerprint(t)) for i, t in odd_rows)
    label = {f: f for _, f in prints}
    for _ in prints:
        for a in label:
            label[a] = min(label[b] for b in label if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    least = defaultdict(list)
    for i, f in prints:
        least[label[f]] += [i] if i is not None else []
    assert all(r.component_id == min(least[label[r.fingerprint]], default=None) for r in got)
    kept = simhash.keep_one_of_each_group(docs(odd_rows)).collect()
    assert len(kept) == len({label[f] for _, f in prints})
    assert simhash.keep_one_of_each_group(docs(odd_rows).limit(0)).collect() == []


def test_forest_connects_chains_and_dense_groups():
    chain = np.array([(1 << i) - 1 for i in range(0, 60, 3)] + [2**63 + 2**62 - 1], np.uint64)
    a, b = simhash.forest(chain, 3)
    assert len(a) == len(set(b.tolist())) == 19


def test_shared_lines_stay_in_the_first_document(docs, odd_rows):
    got = {r.doc_id: r.lines for r in line_dedup.drop_shared_lines(docs(odd_rows)).collect()}
    assert got[1].text == odd_rows[0][1] and got[2].text == "second" and got[None].text == "no id"
    assert got[3].text is None and got[3].n_lines == 1 and got[5].n_dropped == 0
    assert got[6].n_dropped == 0 and got[7].text == "" and got[7].n_dropped == 1
    assert line_dedup.drop_shared_lines(docs(odd_rows).limit(0)).collect() == []


def test_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.random.default_rng(3).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    numbers = perfect_hash.PerfectHash.of(keys)
    assert sorted(numbers(keys)) == list(range(5000))


def test_encoding_equals_the_tokenizers_library(docs, odd_rows):
    rows = [*odd_rows, (20, "It's<|endoftext|>x ΑΣ 12\x1c\x00 ́ İ½")]
    own = Tokenizer.from_file(bpe.vocabulary_path())
    for r in bpe.encode_texts(docs(rows)).collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        assert r.tokens.ids == ids and r.tokens.decoded == own.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs(rows).limit(0)).collect() == []


def test_words_merged_together_equal_words_merged_alone():
    made_up = np.random.default_rng(5)
    words = ["".join(made_up.choice(list("aehinorst'é1\u2009"), n)) for n in made_up.integers(1, 60, 2000)]
    own = bpe.encoder(bpe.vocabulary_path())
    alone = [own.merge([i for s in [*w[:-1], w[-1] + own.suffix] if (i := own.vocabulary.get(s)) is not None]) for w in words]
    assert own.merge_together(words) == alone
    assert own.merge_together([]) == []


def test_secrets_in_nested_layers_map_to_the_text(docs, odd_rows):
    """The credentials are made up for the test."""
    inner = base64.b64encode(b"secret=made-up-1").decode()
    packed = base64.b64encode(gzip.compress(f"token: {inner}".encode())).decode()
    text = f"é password = made_up_2 {packed} passwd%3Dmade-up-3 \\u0074oken=made-up-4"
    base, found = secrets.find_secrets(text)
    assert [text[a:b] for a, _, b in base] == ["password = made_up_2"]
    assert [text[a:b] for a, _, b in found] == ["password = made_up_2", packed, "passwd%3Dmade-up-3", "\\u0074oken=made-up-4"]
    assert secrets.find_secrets("token=abc")[0] == [] and len(secrets.find_secrets("f" * 30 + " AKIA" + "A" * 16)[0]) == 2
    rows = docs(odd_rows).select(secrets.secrets_in(F.col("text")).alias("s")).collect()
    assert len(rows) == len(odd_rows) and all(r.s.spans == "" for r in rows)


def test_every_copy_of_an_encoded_secret_is_found():
    """The credential is made up for the test."""
    packed = base64.b64encode(b"secret=made-up-1").decode()
    text = f"first {packed} again {packed} and %20 {packed}"
    places = [i for i in range(len(text)) if text.startswith(packed, i)]
    assert secrets.find_secrets(text) == ([], [(i, 0, i + len(packed)) for i in places])


def test_wrapped_and_large_encoded_layers_are_scanned_to_their_end():
    """The credentials are made up for the test."""
    spans = lambda text: [(text[a:b], kind) for a, kind, b in secrets.find_secrets(text)[1]]
    inner = "\n".join(f"line {i * 7919 % 1009}" for i in range(60)) + " secret=made-up-1"
    for data in (inner.encode(), gzip.compress(inner.encode())):
        for after in ("\nRegards\nJo", "\n\nRegards", " ends"):
            wrapped = base64.encodebytes(data).decode().strip()
            assert (wrapped, 0) in spans(f"attached\n{wrapped}{after}")
            assert (wrapped, 0) in spans(f"data: {wrapped}{after}")
    short = base64.b64encode(b"secret=made-up-2").decode()
    assert spans(f"{short[:11]}\r\n{short[11:]}") == [(f"{short[:11]}\r\n{short[11:]}", 0)]
    for odd in ("a\u00a0b secret=made-up-3", "x secret=made-up-3"):
        packed = base64.b64encode(odd.encode()).decode()
        assert spans(packed) == [(packed, 0)]
    large = base64.b64encode(gzip.compress(b"many words " * 2_000_000 + b"secret=made-up-4")).decode()
    assert spans(large) == [(large, 0)]


def test_toxicity_on_held_out_texts(spark, docs, odd_rows):
    """Made-up labels: toxic texts hold words from a short list of invented insults."""
    rng = np.random.default_rng(4)
    plain = ["".join(rng.choice(["ba", "di", "ko", "lu", "me"], 3)) for _ in range(200)]
    make = lambda toxic: " ".join(w if not toxic or rng.random() > 0.1 else str(rng.choice(["zubrak", "vopnik"]))
                                  for w in rng.choice(plain, 80))
    rows = [(i, make(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs(rows), labels)
    scores = {r.doc_id: r.score for r in docs(rows).select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 97
    assert all(0 <= r[0] <= 1 for r in docs(odd_rows).select(model.score(F.col("text"))).collect())
    untrained = toxicity.train(docs(rows), labels.limit(0))
    assert docs(rows[:2]).select(untrained.score(F.col("text"))).first()[0] == 0.5
