"""Byte-pair encoding of texts with a published vocabulary, and decoding of the ids.

The adjacent pair with the lowest merge rank (leftmost on ties) merges first.  The ordinary words of many
texts merge together, as whole arrays: one pair of every word at a time.  A long word's symbols form a doubly
linked list instead, and its pairs wait in a priority queue; an entry whose pair has changed since is skipped.
A word of n symbols then costs O(n log n), so very long words stay cheap.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.frames import documents

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words, and chunks of each of two generations, remembered by one Python worker.
CACHE_ENTRIES = 50_000
#: Bytes of text encoded together; a longer text is encoded on its own.
SLICE_BYTES = 1_000_000
#: Chunks given to the library's splitter at once.
SPLIT_TOGETHER = 1000
#: Symbols of the longest words that merge together with others.
ORDINARY_WORD = 64
#: Rank of a pair that does not merge.
NO_MERGE = 1 << 30
ENCODED = "ids array<int>, decoded string"


class Encoder:
    """Encodes and decodes with one vocabulary file (lower-casing, word ends marked by a suffix)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocabulary[left], self.vocabulary[right]] = (
                rank, self.vocabulary[left + right])
        found = np.array([(left << 32 | right, rank, merged) for (left, right), (rank, merged) in sorted(self.merges.items())])
        self.pairs, self.ranks, self.merged = found.reshape(-1, 3).T.copy()
        one = {ord(s): i for s, i in self.vocabulary.items() if len(s) == 1}
        end = {ord(s[0]): i for s, i in self.vocabulary.items() if s and s[1:] == self.suffix}
        self.inner, self.final = np.full((2, max([0, *one, *end]) + 2), -1)
        self.inner[list(one)], self.final[list(end)] = list(one.values()), list(end.values())
        self.latin_words = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.splitter = Tokenizer.from_file(path)
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known_words: dict[str, list[int]] = {}
        self.recent_chunks: dict[str, list[int]] = {}
        self.earlier_chunks: dict[str, list[int]] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Applies the merges to a word's symbols, lowest rank first."""
        last = len(ids) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        merges, queue = self.merges, []
        for at in range(last):
            if found := merges.get((ids[at], ids[at + 1])):
                queue.append((found[0], at, found[1]))
        heapq.heapify(queue)
        while queue:
            rank, at, merged = heapq.heappop(queue)
            right = after[at]
            if ids[at] < 0 or right > last or merges.get((ids[at], ids[right])) != (rank, merged):
                continue  # one of the two symbols has been merged meanwhile
            ids[at], ids[right] = merged, -1
            after[at] = following = after[right]
            if following <= last:
                before[following] = at
                if found := merges.get((merged, ids[following])):
                    heapq.heappush(queue, (found[0], at, found[1]))
            if (previous := before[at]) >= 0 and (found := merges.get((ids[previous], merged))):
                heapq.heappush(queue, (found[0], previous, found[1]))
        return [i for i in ids if i >= 0]

    def merge_together(self, words: list[str]) -> list[list[int]]:
        """Ids of many words, each given as the symbols of its bytes; every step merges one pair of each word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).clip(max=len(self.inner) - 1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        last = np.cumsum(lengths) - 1
        ids, word = self.inner[codes], np.repeat(np.arange(len(words)), lengths)
        ids[last] = self.final[codes[last]]
        ids, word = ids[ids >= 0], word[ids >= 0]

        def places(at: np.ndarray) -> np.ndarray:
            """Where the pairs that start at ``at`` stand among all merges, or -1."""
            right = np.minimum(at + 1, len(ids) - 1)
            pair = ids[at] << 32 | ids[right]
            place = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
            return np.where((self.pairs[place] == pair) & (word[at] == word[right]) & (at < right), place, -1)

        place = places(np.arange(len(ids))) if len(self.pairs) else np.full(len(ids), -1)
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            rank = np.where(place < 0, NO_MERGE, self.ranks[place]) if len(self.pairs) else np.full(len(ids), NO_MERGE)
            least = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
            goes_on = least >> 32 < NO_MERGE
            stays = np.repeat(goes_on, np.diff(starts, append=len(ids)))
            done.append((word[~stays], ids[~stays]))
            at = least[goes_on] & 0xFFFFFFFF
            ids[at] = self.merged[place[at]]
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            ids, word, place = ids[stays], word[stays], place[stays]
            changed = np.concatenate([at[at > 0] - 1, at])
            place[changed] = places(changed)
        word, ids = (np.concatenate(x) for x in zip(*done)) if done else (word, ids)
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
        merged = ids[order].tolist()
        return [merged[a:b] for a, b in zip(ends, ends[1:])]

    def word(self, symbols: str) -> list[int]:
        """Ids of one word, given as the symbols of its bytes."""
        ids = self.known_words.get(symbols)
        if ids is None:
            known = self.vocabulary.get
            parts = [*map(known, symbols[:-1]), known(symbols[-1] + self.suffix)]
            ids = self.merge([i for i in parts if i is not None] if None in parts else parts)
            if len(self.known_words) >= CACHE_ENTRIES:
                self.known_words.clear()
            if len(symbols) <= ORDINARY_WORD:
                self.known_words[symbols] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """The words of a text, each as the symbols of its bytes.

        Letters and digits of other scripts depend on the Unicode version, so those texts go through
        the tokenizers library's own normalizer and splitter.
        """
        if text.isascii() and text.isprintable():
            return self.latin_words.findall(text.lower())
        tokenizer = self.splitter
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))
        return [piece for piece, _ in pieces]

    def split_together(self, chunks: list[str]) -> list[list[str]]:
        """``split`` for chunks without white space, in one call of the library."""
        tokenizer = self.splitter
        text = tokenizer.normalizer.normalize_str(" ".join(chunks))
        words: list[list[str]] = []
        end = -1
        lengths = iter(map(len, text.split(" ")))
        for piece, (start, _) in tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while start > end:
                words.append([])
                end += next(lengths) + 1
            words[-1].append(piece)
        return words + [[] for _ in lengths]

    def ids(self, words: list[str]) -> list[int]:
        return self.word(words[0]) if len(words) == 1 else [i for word in words for i in self.word(word)]

    def chunk(self, text: str) -> list[int]:
        """Ids of a text, special tokens included."""
        ids, at = [], 0
        for found in self.specials.finditer(text):
            ids += self.ids(self.split(text[at:found.start()]))
            ids.append(self.special[found[0]])
            at = found.end()
        return ids + self.ids(self.split(text[at:]))

    def chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of distinct chunks; frequent ones are remembered, those of the generation before come back."""
        if len(self.recent_chunks) >= CACHE_ENTRIES:
            self.earlier_chunks, self.recent_chunks = self.recent_chunks, {}
        recent, earlier = self.recent_chunks, self.earlier_chunks
        found = [recent.get(c) or earlier.get(c) for c in chunks]
        words: dict[int, list[str]] = {}
        other = []
        any_special = self.specials.search(" ".join(chunks)) is not None
        for i, ids in enumerate(found):
            if ids is None:
                chunk = chunks[i]
                if any_special and self.specials.search(chunk):
                    found[i] = self.chunk(chunk)
                elif chunk.isascii() and chunk.isprintable():
                    words[i] = self.latin_words.findall(chunk.lower())
                elif len(chunk.split()) != 1:
                    words[i] = self.split(chunk)
                else:
                    other.append(i)
        for start in range(0, len(other), SPLIT_TOGETHER):
            part = other[start:start + SPLIT_TOGETHER]
            words.update(zip(part, self.split_together([chunks[i] for i in part])))
        if len(self.known_words) >= CACHE_ENTRIES:
            self.known_words.clear()
        new = [w for w in set(chain.from_iterable(words.values())).difference(self.known_words) if len(w) <= ORDINARY_WORD]
        self.known_words.update(zip(new, self.merge_together(new)))
        for i, parts in words.items():
            found[i] = self.ids(parts)
        recent.update((c, ids) for c, ids in zip(chunks, found) if len(c) <= 64)
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids and decoded string of each text.

        White space only separates, so chunks between spaces encode on their own, and each distinct one
        once; the texts are put together from them as whole arrays.
        """
        pieces = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        ends = pieces.offsets.to_numpy()
        chunks = pieces.flatten().dictionary_encode()
        found = self.chunks(chunks.dictionary.to_pylist())
        ids = pa.array(found, pa.list_(pa.int32())).take(chunks.indices)
        upto = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])[ends]
        offsets, ids = pa.array(upto, pa.int32()), ids.flatten()
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, ids), self.decode(offsets, ids)], ["ids", "decoded"])

    def forget(self) -> None:
        """Gives back what the encoder remembers, for a Python worker that goes on with other work."""
        for remembered in (self.known_words, self.recent_chunks, self.earlier_chunks):
            remembered.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, offsets: pa.Array, ids: pa.Array) -> pa.Array:
        """Each text's vocabulary strings, joined by spaces, special tokens included; ``offsets`` cut the ids into texts."""
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.strings.take(ids)), " ")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary file and Python process."""
    return Encoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(df: DataFrame, text: str = "text", name: str = "tokens",
                 vocabulary: str | None = None) -> DataFrame:
    """Adds ``name``: struct of ``ids`` and the ``decoded`` string of each whole text.

    NULL and empty texts give no ids and an empty string.  Every row keeps its other columns; one that is
    called ``name`` already is replaced.  The vocabulary file must be readable by the executors under the same path.
    """
    path = vocabulary or vocabulary_path()

    @F.arrow_udf(ENCODED_TYPE)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(path)
        for texts in batches:
            size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
            yield pa.concat_arrays([bpe.encode(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])
        bpe.forget()

    return df.withColumn(name, encoded(F.col(text)))


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")


ENCODED_TYPE = f"struct<{ENCODED.replace('ids ', 'ids:').replace('decoded ', 'decoded:')}>"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the decoded text."""
    docs = documents(spark, folder).select("doc_id", "text")
    encoded = encode_texts(docs).select("doc_id", "tokens")
    return encoded.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text(F.col("tokens.ids")), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"))
