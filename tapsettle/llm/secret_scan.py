"""Secrets in texts, also behind nested encodings.

Every text is scanned for assigned credentials, access keys and long runs of
hexadecimal digits. Then its encoded parts are unwrapped: URL escapes, Unicode
and character escapes, base64 (also wrapped over lines or inside a path) and
compressed data of any size. Each layer is scanned and unwrapped in turn until
nothing is left to unwrap; one that holds itself is not taken again, so cycles
end. What a layer holds is remembered by its content and reported at every
place in the original text where that content stands.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.tables import read_columns

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
#: An escaped escape mark, escaped any number of times; it says as much as the mark alone.
_NESTED = re.compile(
    r"%(?:25)+(?=[0-9A-Fa-f]{2})|&#(?:(?:0*38|[xX]0*26);#)+(?=[0-9xX])|\\(?:x5[cC]|u005[cC]|u\{0*5[cC]\})+(?=[xu])"
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The end of a line of wrapped base64, with the indent or quote mark of the next; also written as an escape.
_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>#*]*")
_WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)+={{0,2}}")
_JOINT = re.compile(r"[/_-]+")
#: Base64 characters by which a part of a run is judged before all of it is decoded.
_SAMPLE = 16
#: How compressed data starts.
_PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda", b"BZh", b"\xfd7zXZ\x00")
#: Data that unpacks to more bytes is read in windows of this size, which overlap by half.
WINDOW = 64 << 20
#: Bytes unpacked at a time.
PIECE = 1 << 20


def scan_layer(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand openly in ``text``."""
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        yield from (("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18)
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))


@dataclass
class _Layer:
    """A text and, for each of its characters, the span it has in the original (None: itself)."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def rewritten(self, pattern: re.Pattern, decode: Callable[[str], str | None]) -> _Layer | None:
        """This layer with every match replaced by what it decodes to."""
        parts, starts, ends, at = [], [], [], 0
        own_starts = np.arange(len(self.text)) if self.starts is None else self.starts
        own_ends = np.arange(1, len(self.text) + 1) if self.ends is None else self.ends
        for m in pattern.finditer(self.text):
            plain = decode(m[0])
            if plain is None:
                continue
            begin, end = m.span()
            first, last = self.origin(begin, end)
            parts += [self.text[at:begin], plain]
            starts += [own_starts[at:begin], np.full(len(plain), first)]
            ends += [own_ends[at:begin], np.full(len(plain), last)]
            at = end
        if not parts:
            return None
        rest = [self.text[at:]]
        return _Layer("".join(parts + rest), np.concatenate([*starts, own_starts[at:]]), np.concatenate([*ends, own_ends[at:]]))


def _from_url(escaped: str) -> str | None:
    try:
        return unquote_to_bytes(escaped).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _from_escape(escaped: str) -> str | None:
    if escaped[0] == "&":
        return html.unescape(escaped)
    if escaped.startswith("\\u{"):
        point = int(escaped[3:-1], 16)
        return chr(point) if point < 0x110000 else None
    if escaped.startswith("\\x"):
        return chr(int(escaped[2:], 16))
    units = b"".join(int(u, 16).to_bytes(2, "little") for u in escaped.split("\\u")[1:])
    return units.decode("utf-16-le", "replace")


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    parts = (text[i : i + PIECE] for i in range(0, len(text), PIECE))
    return text if text and all("".join(part.split()).isprintable() for part in parts) else None


def _unpacker(data: bytes):
    """A decompressor for data that starts like this, None if it is not compressed."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0):
        return zlib.decompressobj(zlib.MAX_WBITS | 32)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


def _unpacked(unpack, source: Iterator[bytes]) -> Iterator[bytes]:
    """What ``source`` unpacks to, piece by piece, up to its end or the first fault."""
    try:
        for data in source:
            while not unpack.eof:
                out = unpack.decompress(data, PIECE)
                data = getattr(unpack, "unconsumed_tail", b"")
                if out:
                    yield out
                elif not data:
                    break
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _from_base64(token: str) -> bytes | None:
    bare = token.rstrip("=").replace("-", "+").replace("_", "/")
    if len(bare) % 4 == 1:
        return None
    try:
        return base64.b64decode(bare + "=" * (-len(bare) % 4))
    except binascii.Error:
        return None


def _inner_texts(data: bytes | None) -> Iterator[str]:
    """The text in decoded data, through any number of compressions; long texts come in overlapping windows."""
    pieces, seen, outer = iter([data or b""]), set(), b""
    while True:
        # Up to one window is held; longer data stays a stream.
        held = bytearray()
        while len(held) <= WINDOW and (piece := next(pieces, None)) is not None:
            held += piece
        # Text can start like compressed data; it unpacks to nothing.
        start = bytes(held) or outer
        mark = hashlib.sha256(start).digest()
        unpack = _unpacker(start)
        if unpack is None or mark in seen:
            break
        seen.add(mark)
        outer, pieces = start, _unpacked(unpack, chain([start], pieces))
    del outer
    if len(start) <= WINDOW:
        if text := _readable(start):
            yield text
        return
    while True:
        whole = _whole_characters(start)
        if text := _readable(whole):
            yield text
        held = bytearray(start[len(start) - WINDOW // 2 :])
        kept = len(held)
        while len(held) <= WINDOW and (piece := next(pieces, None)) is not None:
            held += piece
        if len(held) == kept:
            return
        start = bytes(held)


def _whole_characters(data: bytes) -> bytes:
    """``data`` without the parts of UTF-8 characters cut off at its ends."""
    first = next((i for i in range(min(4, len(data))) if data[i] & 0xC0 != 0x80), 0)
    last = next((i for i in range(len(data) - 1, max(-1, len(data) - 5), -1) if data[i] & 0xC0 != 0x80), 0)
    size = 1 + sum(data[last] >= lead for lead in (0xC0, 0xE0, 0xF0))
    return data[first : last if last + size > len(data) else len(data)]


def _readable_length(data: bytes) -> int:
    """How many bytes at the start of ``data`` are readable text; a character cut off at the end counts."""
    try:
        text, good = data.decode("utf-8"), len(data)
    except UnicodeDecodeError as e:
        text, good = data[: e.start].decode("utf-8"), len(data) if e.reason == "unexpected end of data" else e.start
    bad = next((i for i, c in enumerate(text) if not (c.isprintable() or c.isspace())), None)
    return good if bad is None else len(text[:bad].encode())


def _readable_bytes(run: str, start: int, end: int) -> int:
    """How many bytes of the base64 from ``start`` on are readable; only a little more than those is decoded."""
    size = 4 * _SAMPLE
    while True:
        stop = min(end, start + size)
        data = _from_base64(run[start : stop - ((stop - start) % 4 == 1)]) or b""
        good = _readable_length(data)
        if stop == end or good < len(data):
            return good
        size *= 4


def _parts(run: str) -> Iterator[tuple[int, int]]:
    """Start and end of base64 tokens between the joints of a run, as in the path of a URL."""
    joints = [m.span() for m in _JOINT.finditer(run)]
    stops = [start for start, _ in joints]
    done = 0
    for start in [0, *(end for _, end in joints)]:
        if start < done or len(run) - start < _SAMPLE:
            continue
        sample = _from_base64(run[start : start + _SAMPLE]) or b""
        if sample.startswith(_PACKED):
            yield start, len(run) - ((len(run.rstrip("=")) - start) % 4 == 1)
        elif _readable_length(sample) == len(sample):
            whole = len(run.rstrip("=")) - start
            good = _readable_bytes(run, start, start + whole)
            # A token of n characters holds n * 3 // 4 bytes.
            last = bisect_right(stops, start + (good * 4 + 3) // 3) - 1
            done = len(run) if good >= whole * 3 // 4 else stops[last] if last >= 0 else 0
            if done - start >= _SAMPLE:
                yield start, done


def _wrapped_blocks(text: str) -> Iterator[list[list[tuple[int, int]]]]:
    """Blocks of line-wrapped base64 as spans of their lines.

    All lines but the first and last of a block are equally long. A word in
    the line before or after may look like a part of it, so each block comes
    with and without its outer lines.
    """
    for m in _WRAPPED.finditer(text):
        breaks = [b.span() for b in _BREAK.finditer(text, *m.span())]
        lines = list(zip([m.start(), *(end for _, end in breaks)], [*(start for start, _ in breaks), m.end()]))
        width = [len(text[start:end].rstrip("=")) for start, end in lines]
        at = 0
        while at + 1 < len(lines):
            stop = at + 2
            while stop < len(lines) and width[stop] == width[at + 1]:
                stop += 1
            stop += stop < len(lines) and width[stop] < width[at + 1]
            choices = [lines[first:last] for first in (at, at + 1) for last in (stop, stop - 1)]
            yield [c for c in choices if len(c) > 1]
            at = stop


def _unwrapped(layer: _Layer, lines: list[tuple[int, int]]) -> Iterator[_Layer]:
    """The text in a block of wrapped base64; its characters come from the lines that hold them."""
    data = _from_base64("".join(layer.text[start:end] for start, end in lines))
    places = np.array([layer.origin(*line) for line in lines])
    for inner in _inner_texts(data):
        if len(inner) > len(data) or inner.encode() != data:
            yield _spread(inner, places[0, 0], places[-1, 1])
            continue
        until = np.cumsum([end - start for start, end in lines])
        size = np.array([len(c.encode()) for c in inner])
        after = np.cumsum(size)
        first = np.searchsorted(until, (after - size) * 4 // 3, side="right")
        last = np.searchsorted(until, (after * 4 - 1) // 3, side="right")
        yield _Layer(inner, places[first, 0], places[np.minimum(last, len(lines) - 1), 1])


def _spread(text: str, start: int, end: int) -> _Layer:
    """A text whose characters all come from one place; the place is stored once."""
    return _Layer(text, np.broadcast_to(np.int64(start), len(text)), np.broadcast_to(np.int64(end), len(text)))


def _mark(text: str) -> bytes:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()


def _decoded_layers(layer: _Layer) -> Iterator[_Layer]:
    """The texts in the base64 of ``layer``."""

    def token(start: int, end: int) -> Iterator[_Layer]:
        for inner in _inner_texts(_from_base64(layer.text[start:end])):
            yield _spread(inner, *layer.origin(start, end))

    for m in _BASE64.finditer(layer.text):
        found = False
        for inner in token(*m.span()):
            found = True
            yield inner
        if not found:
            for start, end in _parts(m[0]):
                yield from token(m.start() + start, m.start() + end)
    for choices in _wrapped_blocks(layer.text):
        for lines in choices:
            found = False
            for inner in _unwrapped(layer, lines):
                found = True
                yield inner
            if found:
                break


def _inner_layers(layer: _Layer) -> Iterator[_Layer]:
    """Every text that one step of unwrapping finds in ``layer``."""
    yield from _decoded_layers(layer)
    if nested := layer.rewritten(_NESTED, lambda chain: "&#" if chain[0] == "&" else chain[0]):
        yield nested
        return
    if "%" in layer.text and (inner := layer.rewritten(_URL, _from_url)):
        yield inner
    if ("\\" in layer.text or "&#" in layer.text) and (inner := layer.rewritten(_ESCAPE, _from_escape)):
        yield inner


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Secrets standing openly in ``text``, and all secrets with those behind encodings.

    Both lists hold kind, start and end (code points, end exclusive) by
    start, then kind.
    """
    text = text or ""

    def ordered(spans) -> list[tuple[str, int, int]]:
        rank = {k: i for i, k in enumerate(KINDS)}
        return sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))

    base = list(scan_layer(text))
    #: Secrets of every content unwrapped so far, as places in it.
    known: dict[bytes, set[tuple[str, int, int]]] = {}
    # The present layer and those around it, each with its content's mark, its secrets and the layers inside still to come.
    work = [(_Layer(text), _mark(text), set(base), _inner_layers(_Layer(text)))]
    around = {work[0][1]}
    while True:
        layer, mark, spans, inside = work[-1]
        inner = next(inside, None)
        if inner is None:
            known[mark] = spans
            around.discard(mark)
            work.pop()
            if not work:
                return ordered(base), ordered(spans)
            work[-1][2].update((kind, *layer.origin(s, e)) for kind, s, e in spans)
        elif (inner_mark := _mark(inner.text)) in known:
            spans.update((kind, *inner.origin(s, e)) for kind, s, e in known[inner_mark])
        elif inner_mark not in around:
            around.add(inner_mark)
            work.append((inner, inner_mark, set(scan_layer(inner.text)), _inner_layers(_Layer(inner.text))))


def joined(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of all spans, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document.

    Takes ``doc_id`` and ``text`` (NULL: empty). Returns per row how many
    secrets of each kind stand openly in the text, the SHA-256 of their spans
    and, in ``spans``, all places including those behind encodings.
    """
    fields = [f"n_{k} long" for k in KINDS] + ["base_sha256 string", "spans string"]

    def digest(text: str) -> tuple:
        base, spans = find_secrets(text)
        counts = [sum(s[0] == kind for s in base) for kind in KINDS]
        return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)

    @F.pandas_udf(", ".join(fields))
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([digest(t) for t in texts], columns=[f.split()[0] for f in fields])

    return docs.select("doc_id", found(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, openly written or encoded."""
    return scan_secrets(read_columns(spark, root, "documents", "doc_id", "text"))
