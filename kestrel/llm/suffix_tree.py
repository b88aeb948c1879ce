"""Scores texts with a probabilistic suffix tree over the letters of their words.

The tree predicts a letter from the letters before it in the word; a word's first letters are also predicted
from the last letters of the word before, which tell its language.  A longer context becomes a state only
if its next-letter distribution diverges from its parent's by more than its extra parameters are worth.
A letter's probability comes from the longest state that ends at it, smoothed towards shorter ones.  A word
ends with a space and a text with a line break, so a word's probability is the product over its letters.
What follows a word's first letters is also predicted as a whole, from counts of the words that start
with them; these counts are smoothed towards the probability of the single letters.

The counts of words are a table that grows with the corpus.  The tree takes only contexts above a fixed share of
all letters, so it stays small enough for every task.  Every different symbol of the texts is scored once, and the
texts then add up the scores of their symbols.  A unigram score of the same tokens serves as a yardstick.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.frames import broadcast_if_small, documents, staged

#: Letters in the longest context; ^ stands for the start of a word.
DEPTH = 6
#: So many first letters of a word are predicted across the word's start, from so many letters before it.
HEAD, TAIL = 3, 2
END = "\n"
#: Between the last letters of one word and the first of the next; it is in no word.
JOINT = "\t"
#: Symbols with more than this share of all are frequent; there can be no more than its inverse.
FREQUENT_SHARE = 2e-7
#: Contexts with a smaller share of all letters are no states; there can be no more of a length than its inverse.
MIN_SHARE = 1e-6
#: Texts or symbols that are in memory at the same time, and letter counts kept before they are passed on.
SLICE_ROWS = 2048
CACHE_ENTRIES = 500_000
#: Stands for all letters that a state has not seen; it is in no context.
OTHER = "\t"
BASE_COUNT = 0.1


class Symbols:
    """What some texts consist of: tokens, each followed by its joint with the token before.

    Tokens are words with A-Z lower-cased, and one end a text.  A joint holds the last letters of the word
    before, JOINT, and the token's first letters.  ``codes`` are places in ``names``, ``starts`` the place of
    each text's first symbol.
    """

    def __init__(self, texts: pa.Array) -> None:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
        coded = lists.flatten().dictionary_encode()
        codes, words = np.asarray(coded.indices), coded.dictionary
        full = codes != pc.index(words, "").as_py()  # outer white space leaves empty words
        offsets = np.asarray(lists.offsets)
        starts = np.concatenate([[0], np.cumsum(full)])[offsets - offsets[0]]
        codes = np.insert(codes[full], starts[1:], len(words))
        starts = starts[:-1] + np.arange(len(texts))
        heads = pc.utf8_slice_codeunits(pc.binary_join_element_wise(words, " ", ""), 0, HEAD)
        heads = pa.concat_arrays([heads, pa.array([END])]).dictionary_encode()
        tails = pa.concat_arrays([pc.utf8_slice_codeunits(words, -TAIL), pa.array([""])]).dictionary_encode()
        before = np.roll(np.asarray(tails.indices)[codes], 1).astype(np.int64)
        before[starts] = tails.indices[-1].as_py()  # no word stands before the first
        joints = pa.array(before * len(heads.dictionary) + np.asarray(heads.indices)[codes]).dictionary_encode()
        tail, head = np.divmod(np.asarray(joints.dictionary), len(heads.dictionary))
        names = pc.binary_join_element_wise(tails.dictionary.take(pa.array(tail)), heads.dictionary.take(pa.array(head)), JOINT)
        self.names = pa.concat_arrays([words, pa.array([END]), names])
        self.codes = np.column_stack([codes, len(words) + 1 + np.asarray(joints.indices)]).ravel()
        self.starts = 2 * starts

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.codes))


def slices(batch: pa.Array | pa.RecordBatch) -> Iterator:
    return (batch.slice(start, SLICE_ROWS) for start in range(0, len(batch), SLICE_ROWS))


def spelling(symbol: str) -> tuple[str, int]:
    """Letters, and the place of the first one that the symbol stands for; those before are its context.

    A joint stands for a token's first letters, a token for its other letters and the space that ends it.
    """
    tail, joint, head = symbol.partition(JOINT)
    return (f"{tail}^{head}", len(tail) + 1) if joint else (f"^{symbol} ", 1 + HEAD)


def count_symbols(texts: DataFrame) -> DataFrame:
    """(symbol, n, seen) over ``texts`` (text, training): occurrences in the training texts and in all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            symbols = Symbols(part.column(0))
            training = np.repeat(np.asarray(part.column(1).to_numpy(zero_copy_only=False), bool), symbols.lengths())
            n, seen = (np.bincount(codes, minlength=len(symbols.names)) for codes in (symbols.codes[training], symbols.codes))
            yield pa.record_batch([symbols.names, pa.array(n), pa.array(seen)], ["symbol", "n", "seen"]).filter(pa.array(seen > 0))

    return texts.mapInArrow(counted, "symbol string, n long, seen long").groupBy("symbol").agg(
        F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def letter_counts(counts: DataFrame) -> DataFrame:
    """(context, letter, n) for the contexts of every length that occur; ``counts``: (symbol, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array([s[0] for s in found], pa.string()), pa.array([s[1] for s in found], pa.string()),
                                    pa.array(found.values(), pa.int64())], ["context", "letter", "n"])

        for batch in batches:
            for symbol, n in zip(*(c.to_pylist() for c in batch.columns)):
                letters, first = spelling(symbol)
                for i in range(first, len(letters)):
                    found[letters[max(0, i - DEPTH):i], letters[i]] += n
                if len(found) > CACHE_ENTRIES:
                    yield rows()
                    found.clear()
        yield rows()

    longest = counts.select("symbol", "n").mapInArrow(counted, "context string, letter string, n long").groupBy(
        "context", "letter").agg(F.sum("n").alias("n"))
    lengths = F.explode(F.sequence(F.lit(0), F.char_length("context"))).alias("length")
    return longest.select("context", "letter", "n", lengths).groupBy(
        F.expr("right(context, length)").alias("context"), "letter").agg(F.sum("n").alias("n"))


def grow_tree(letters: DataFrame) -> DataFrame:
    """(context, letter, n) of the states among the contexts of ``letters``, the result of ``letter_counts``.

    States are the empty context and those that pass the divergence test: twice the count times the
    Kullback-Leibler divergence from the parent must exceed the number of the context's letters times the
    logarithm of all counts.  Contexts below MIN_SHARE of all letters are no states.
    """
    counts = staged(letters, "letter-counts")
    all_counts = counts.where("context = ''").agg(F.sum("n")).first()[0] or 1
    totals = counts.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= all_counts * MIN_SHARE)
    own = staged(counts.join(totals, "context").select("context", "letter", "n", (F.col("n") / F.col("total")).alias("share")), "contexts")
    parents = own.select(F.col("context").alias("parent"), "letter", F.col("share").alias("expected"))
    gain = 2 * F.sum(F.col("n") * F.log(F.col("share") / F.col("expected"))) - F.count("*") * float(np.log(all_counts))
    apart = own.where("context <> ''").withColumn("parent", F.expr("substring(context, 2)")).join(
        parents, ["parent", "letter"]).groupBy("context").agg(gain.alias("gain")).where("gain > 0")
    states = own.select("context", "letter", "n")
    return states.join(apart, "context", "left_semi").union(states.where("context = ''"))


def log_chances(states: dict[str, dict[str, int]]) -> dict[str, float]:
    """log10 probability of each letter after each state, keyed by both joined.

    A state's counts are smoothed towards the next shorter state, in proportion to its number of different
    letters.  A state joined with OTHER has the factor for letters that it has not seen.
    """
    known: dict[str, float] = {OTHER: log10(1 / 0x110000)}
    for state in sorted(states, key=len):
        counts = states[state]
        kinds, total = len(counts), sum(counts.values())
        shorter = {letter: chance(known, state[1:], letter) if state else known[OTHER] for letter in counts}
        known |= {state + letter: log10((n + kinds * 10 ** shorter[letter]) / (total + kinds))
                  for letter, n in counts.items()}
        known[state + OTHER] = log10(kinds / (total + kinds)) + (0 if state else known[OTHER])
    return known


def chance(known: dict[str, float], context: str, letter: str) -> float:
    """log10 probability of a letter: from the longest suffix of ``context`` that is a state."""
    factor = 0.0
    while (found := known.get(context + letter)) is None:
        factor += known.get(context + OTHER, 0.0)
        if not context:
            return factor
        context = context[1:]
    return factor + found


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words in a row as numbers, the word of each letter and its place in the word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    return letters, np.repeat(np.arange(len(words)), lengths), np.arange(len(letters)) - first


def step_keys(letters: np.ndarray, at: np.ndarray, before: np.ndarray, letter: int | None = None) -> list[np.ndarray]:
    """64-bit hashes of the letters ``at`` with 0 to DEPTH letters before them, as far as ``before`` reaches.

    With ``letter``, that one stands in the place of the last.
    """
    key = letters[at] if letter is None else np.full(len(at), letter, np.uint64)
    keys = [key]
    for back in range(1, DEPTH + 1):
        key = key * np.uint64(0x9E3779B97F4A7C15) + np.where(before >= back, letters[at - np.minimum(before, back)] + np.uint64(1), 0)
        keys.append(key)
    return keys


class SuffixTree:
    """Scores letters with the result of ``log_chances``, held as sorted hashes and their values."""

    def __init__(self, known: dict[str, float]) -> None:
        steps = list(known)
        letters, _, place = letters_of(steps)
        last = np.flatnonzero(np.append(place[1:], 0) == 0)
        keys = np.stack(step_keys(letters, last, place[last]))[place[last], np.arange(len(last))]
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.fromiter(known.values(), np.float32, len(known))[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; not a number where the tree has none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)

    def chances(self, letters: np.ndarray, at: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 probability of the letters ``at`` after the ``before`` ones, from the longest state that has seen them."""
        before = np.minimum(before, DEPTH)
        seen, unseen = step_keys(letters, at, before), step_keys(letters, at, before, ord(OTHER))
        chance, left = np.zeros(len(at)), np.arange(len(at))
        for length in range(DEPTH, -1, -1):
            here = left[before[left] >= length]
            found = self.find(seen[length][here])
            other = here[np.isnan(found)]
            chance[here] += np.nan_to_num(found)
            chance[other] += np.nan_to_num(self.find(unseen[length][other]))  # 0 if the context is no state
            left = np.concatenate([left[before[left] < length], other])
        return chance

    def spelled(self, symbols: list[str]) -> np.ndarray:
        """log10 probability of the letters that each symbol stands for; equal steps are scored once."""
        spellings = [spelling(symbol) for symbol in symbols]
        letters, symbol, place = letters_of([s for s, _ in spellings])
        at = np.flatnonzero(place >= np.array([first for _, first in spellings], np.int64)[symbol])
        keys = pa.array(step_keys(letters, at, place[at])[-1]).dictionary_encode()
        codes = np.asarray(keys.indices)
        example = np.zeros(len(keys.dictionary), np.int64)
        example[codes] = at
        return np.bincount(symbol[at], self.chances(letters, example, place[example])[codes], len(symbols))


def symbol_scores(counts: DataFrame, tree) -> DataFrame:
    """(key, seen, n, score) of every symbol; ``tree``: the broadcast SuffixTree, ``n``: NULL for joints.

    Joints have the score of their letters.  A token's count among those with the same first letters is
    smoothed towards the score of its other letters, in proportion to the number of different such tokens.
    """

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            letters = pa.array(tree.value.spelled(part.column(0).to_pylist()))
            yield pa.record_batch([*part.columns, letters], [*part.schema.names, "letters"])

    is_joint = F.contains("symbol", F.lit(JOINT))
    head = F.when(F.col("symbol") == END, END).when(~is_joint, F.left(F.concat("symbol", F.lit(" ")), F.lit(HEAD)))
    heads = counts.where(~is_joint & (F.col("n") > 0)).groupBy(head.alias("head")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    total, kinds = F.coalesce("total", F.lit(0)), F.coalesce("kinds", F.lit(1))
    # The power of a very long word is 0, so its logarithm is not taken from it.
    mixed = F.when(F.col("n") > 0, F.log10(F.col("n") + kinds * F.pow(F.lit(10.0), "letters"))).otherwise(
        F.log10(kinds) + F.col("letters")) - F.log10(total + kinds)
    found = counts.select("symbol", "n", "seen").mapInArrow(spelled, "symbol string, n long, seen long, letters double")
    return found.withColumn("head", head).join(broadcast_if_small(staged(heads, "heads")), "head", "left").select(
        F.xxhash64("symbol").alias("key"), "seen", F.when(~is_joint, F.col("n")).alias("n"),
        F.when(is_joint, F.col("letters")).otherwise(mixed).cast("float").alias("score"))


def _first_scores(text: Column, frequent) -> Column:
    """Per text: its tokens, the sums over its frequent symbols, and the hashes of the others."""

    def parts(texts: pa.Array, keys: np.ndarray, values: dict[str, np.ndarray]) -> pa.StructArray:
        symbols = Symbols(texts)
        hashes = np.fromiter(map(symbol_key, symbols.names.to_pylist()), np.uint64, len(symbols.names)).view(np.int64)
        at = np.searchsorted(keys, hashes)
        missing = keys[at] != hashes
        each = lambda found: pa.array(np.add.reduceat(found[symbols.codes], symbols.starts))
        others = missing[symbols.codes]
        ends = np.cumsum(np.add.reduceat(others.astype(np.int64), symbols.starts))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes[symbols.codes[others]]))
        sums = {name: each(np.where(missing, 0, value[at])) for name, value in values.items()}
        return pa.StructArray.from_arrays([pa.array(symbols.lengths() // 2), *sums.values(), lists], ["n_tokens", *sums, "others"])

    @F.arrow_udf("struct<n_tokens:bigint,known:bigint,base:double,score:double,others:array<bigint>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([parts(part, *frequent.value) for part in slices(texts)])

    return scored(text)


def symbol_key(symbol: str) -> int:
    """The hash that Spark's xxhash64 gives, unsigned."""
    return xxhash.xxh64_intdigest(symbol, 42)


def score_texts(df: DataFrame, training: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) per row of ``df``.

    Learns from the rows for which ``training`` holds.  Scores are log10 probabilities of the whole text;
    NULL and empty texts consist of the end token.  The scores of frequent symbols, which are few, travel to the
    texts; those of all others are joined.  Without training rows every token is unknown.
    """
    context = df.sparkSession.sparkContext
    chosen = F.coalesce(training, F.lit(False))
    counts = staged(count_symbols(df.select(F.col(text).alias("text"), chosen.alias("training"))), "symbol-counts")
    learned = F.when(~F.contains("symbol", F.lit(JOINT)) & (F.col("n") > 0), F.col("n"))
    total, kinds, seen = counts.agg(F.coalesce(F.sum(learned), F.lit(0)), F.count(learned), F.coalesce(F.sum("seen"), F.lit(0))).first()
    states: dict[str, dict[str, int]] = {}
    for row in grow_tree(letter_counts(counts.where("n > 0"))).toLocalIterator():
        states.setdefault(row.context, {})[row.letter] = row.n
    tree = context.broadcast(SuffixTree(log_chances(states)))
    del states  # the executors' copy is enough
    known, base = F.coalesce((F.col("n") > 0).cast("long"), F.lit(0)), F.coalesce(F.log10(F.col("n") + BASE_COUNT), F.lit(0.0))
    scores = staged(symbol_scores(counts, tree), "symbol-scores").select(
        "key", "seen", known.alias("known"), base.alias("base"), F.col("score").cast("double").alias("score"))
    is_frequent = F.col("seen") > seen * FREQUENT_SHARE
    sent = scores.where(is_frequent).drop("seen").toArrow().sort_by("key")
    # The last key stands behind all others, so a search always ends at a key.
    frequent = context.broadcast((np.append(sent["key"].to_numpy(), 2**63 - 1), {
        name: np.append(sent[name].to_numpy(), 0) for name in ("known", "base", "score")}))
    del sent
    first = staged(df.select(
        F.col(doc_id).alias("doc_id"), chosen.alias("training"), F.monotonically_increasing_id().alias("uid"),
        _first_scores(F.col(text), frequent).alias("s")).select("doc_id", "training", "uid", "s.*"), "first-scores")
    others = first.select("uid", F.explode("others").alias("key")).join(scores.where(~is_frequent), "key").groupBy("uid").agg(
        *(F.sum(name).alias(f"other_{name}") for name in ("known", "base", "score")))
    both = lambda name: F.col(name) + F.coalesce(f"other_{name}", F.lit(0))
    each = log10(total + BASE_COUNT * (kinds + 1))
    return first.drop("others").join(others, "uid", "left").select(
        "doc_id", "training", "n_tokens", both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * each).alias("base_score"), both("score").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(documents(spark, folder), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
