"""Finds secrets in texts, also under layers of encoding.

The text is scanned, and so is every layer that can be decoded in it (URL and Unicode escapes, base64, also
wrapped over several lines, compressed data), and in these layers, until nothing new turns up.  Finds in
decoded layers are reported at the characters of the original text that they come from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.frames import documents

#: Kind, pattern, the group whose length counts, and its least length.
KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2})+")
ESCAPED = re.compile(r"\\[ux]\{?([0-9A-Fa-f]+)")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Runs of base64 characters with single line breaks between them.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]+(?:\r?\n[A-Za-z0-9+/_-]+)+={0,2}")
LEAST_BASE64 = 16
#: Text, and the starts of compressed data, between other decoded bytes.
READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12,}")
COMPRESSED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\x00")
CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]")
#: Compressed layers are scanned in pieces of about so many characters, which share at least so many.
PIECE, OVERLAP = 8_000_000, 100_000
#: Bytes decompressed at once; few, because they can unfold to many thousand times as much.
COMPRESSED_STEP = 512

Span = tuple[int, int]


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the finds in one layer."""
    return [(m.start(), kind, m.end()) for kind, (_, pattern, group, least) in enumerate(KINDS)
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _from_url(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_unicode(run: str) -> str:
    letters = "".join(chr(min(int(code, 16), 0x10FFFF)) for code in ESCAPED.findall(run))
    return letters.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")  # joins surrogates


def _unescaped(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> tuple[str, Callable[[int, int], Span]] | None:
    """The text with its escapes decoded, and the way back from its spans; None without escapes."""
    parts, starts, sources, at, length = [], [], [], 0, 0
    for match in pattern.finditer(text):
        for piece, source in ((text[at:match.start()], None), (decode(match[0]), match.span())):
            if piece:
                parts.append(piece)
                starts.append(length)
                sources.append(source or (at, None))
                length += len(piece)
        at = match.end()
    if not at:
        return None
    parts.append(text[at:])
    starts.append(length)
    sources.append((at, None))

    def back(start: int, end: int) -> Span:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        a, b = sources[first], sources[last]
        return (a[0] if a[1] is not None else a[0] + start - starts[first],
                b[1] if b[1] is not None else b[0] + end - starts[last])

    return "".join(parts), back


def _decompressor(data: bytes):
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(31)
    if data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0:
        return zlib.decompressobj()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else None


def _unfolded(data: bytes) -> Iterator[str]:
    """The text of compressed data up to its end or first damage, in overlapping pieces of bounded size.

    A run of base64 characters that is open at the end of a piece is whole in the next one, up to PIECE characters.
    """
    decode = codecs.getincrementaldecoder("utf-8")("replace").decode
    parts, fresh = [], 0
    while unfold := _decompressor(data):
        at = 0
        try:
            while at < len(data) and not unfold.eof:
                parts.append(decode(unfold.decompress(data[at:at + COMPRESSED_STEP])))
                at += COMPRESSED_STEP
                fresh += len(parts[-1])
                if fresh >= PIECE:
                    text = "".join(parts)
                    yield text
                    closed = len(text.rstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=\r\n"))
                    parts, fresh = [text[max(len(text) - PIECE, min(len(text) - OVERLAP, closed), 0):]], 0
        except (zlib.error, lzma.LZMAError, OSError):
            break
        data = unfold.unused_data + data[at:]  # compressed files may follow each other
    if fresh:
        yield "".join(parts)


def _unpacked(run: str) -> Iterator[str]:
    """Text in a run of base64 characters, decompressed if need be."""
    run = run.rstrip("=")
    try:
        data = base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4))
    except binascii.Error:
        return
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = ""
    if text and not CONTROL.search(text):
        yield text
    else:
        yield from _unfolded(data)


def _inside(run: str) -> Iterator[tuple[str, Span]]:
    """Text that is encoded somewhere within a run of base64 characters, and its span in the run.

    Other characters of the alphabet can stand before it, as the path before an encoded part of a URL does,
    so decoding starts at each of the four places that a group of characters can begin at.
    """
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    for shift in range(4):
        part = run[shift:len(run) - ((len(run) - shift) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        for match in READABLE.finditer(data):
            yield match[0].decode(), (shift + match.start() * 4 // 3, shift - (-match.end() * 4 // 3))
        if match := COMPRESSED.search(data):
            for text in _unfolded(data[match.start():]):
                yield text, (shift + match.start() * 4 // 3, len(run))


def _joined_runs(widths: list[int]) -> Iterator[list[tuple[int, int]]]:
    """Which runs on successive lines can be one wrapped text: (first, last) by choice, the longest first.

    Its lines are equally long.  The last can be shorter, and the first too if other text stands before it; both
    can also be ordinary words beside it.  All runs together are tried for texts wrapped in another way.
    """
    last, at = len(widths) - 1, 0
    tried = set()
    for width, group in groupby(widths):
        end = at + sum(1 for _ in group) - 1
        ends = [end + 1, end] if end < last and widths[end + 1] < width else [end]
        for start in ([0, 1] if at == 1 else [at]):
            tried.add((start, ends[0]))
            yield [(start, e) for e in ends if e > start]
        at = end + 1
    if (0, last) not in tried:
        yield [(0, last)]


def _wrapped_layers(text: str) -> Iterator[tuple[str, Span]]:
    """Text in base64 that line breaks cut, and its span."""
    for match in WRAPPED.finditer(text):
        runs = [(match.start() + m.start(), match.start() + m.end()) for m in re.finditer(r"[^\r\n]+", match[0])]
        for choice in _joined_runs([end - start for start, end in runs]):
            for first, last in choice:
                found = False
                if sum(end - start for start, end in runs[first:last + 1]) >= LEAST_BASE64:
                    for inner in _unpacked("".join(text[start:end] for start, end in runs[first:last + 1])):
                        found = True
                        yield inner, (runs[first][0], runs[last][1])
                if found:
                    break


def layers_in(text: str) -> Iterator[tuple[str, Callable[[int, int], Span]]]:
    """Everything that decodes in a text, with the way back to the text's spans."""
    if "%" in text and (found := _unescaped(text, URL, _from_url)):
        yield found
    if ("\\u" in text or "\\x" in text) and (found := _unescaped(text, UNICODE, _from_unicode)):
        yield found
    for match in BASE64.finditer(text):
        whole = False
        for inner in _unpacked(match[0]):
            whole = True
            yield inner, lambda start, end, span=match.span(): span
        if not whole:
            for inner, (first, last) in _inside(match[0]):
                yield inner, lambda start, end, span=(match.start() + first, match.start() + last): span
    if "\n" in text:
        for inner, span in _wrapped_layers(text):
            yield inner, lambda start, end, span=span: span


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Finds in the text itself, and in all layers together, sorted by start and kind."""
    base = sorted(scan(text))
    digest = lambda layer: blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest()
    found, seen = set(base), {(digest(text), (0, len(text)))}
    # Layers are taken one at a time, each with all that is in it, so few are in memory together.
    todo = [(layers_in(text), lambda start, end: (start, end))]
    while todo:
        layers, origin = todo[-1]
        inner, back = next(layers, (None, None))
        if inner is None:
            todo.pop()
            continue
        to_text = lambda start, end, back=back, origin=origin: origin(*back(start, end))
        place = digest(inner), to_text(0, len(inner))
        if place in seen:  # a layer that decodes to an earlier one would never end
            continue
        seen.add(place)
        for start, kind, end in scan(inner):
            start, end = to_text(start, end)
            found.add((start, kind, end))
        todo.append((layers_in(inner), to_text))
    return base, sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    """kind:start:end of each span, comma-joined."""
    return ",".join(f"{KINDS[kind][0]}:{start}:{end}" for start, kind, end in spans)


def secrets_in(text: Column) -> Column:
    """Struct of ``counts`` by kind and ``base`` spans in the text itself, and ``spans`` in all layers."""

    @F.arrow_udf("struct<counts:array<bigint>,base:string,spans:string>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, bases, spans = [], [], []
            for text in texts:
                base, every = find_secrets(text.as_py() or "")
                counts.append([sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))])
                bases.append(written(base))
                spans.append(written(every))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.list_(pa.int64())), pa.array(bases, pa.string()),
                                              pa.array(spans, pa.string())], ["counts", "base", "spans"])

    return scanned(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind it shows, and where, decoded layers included.

    NULL and empty texts have none.
    """
    found = documents(spark, folder).select("doc_id", secrets_in(F.col("text")).alias("found"))
    return found.select("doc_id", *(F.get("found.counts", F.lit(k)).alias(f"n_{kind[0]}") for k, kind in enumerate(KINDS)),
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
