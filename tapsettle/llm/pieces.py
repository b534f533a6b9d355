"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

A batch is encoded through its distinct segments (a word with the spaces
before it, which no piece of the vocabulary reaches across):

1. The segments' text is concatenated and its suffixes are sorted.
2. Every piece of the vocabulary is binary-searched in that order; the range
   found holds all its occurrences, each an edge from its first character to
   the character after its last.
3. The edges are put in order of position and length.
4. Starting from single characters, each segment is relaxed: of all edges that
   join two neighbouring symbols, the best-ranked, leftmost one is taken until
   none is left. That is the byte-pair rule of the model, so the ids equal
   those of the reference tokenizer.

Characters without a piece become one id for each of their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.tables import read_columns

SPACE = "▁"
#: Characters of new segments indexed at once, and segments remembered by a task.
INDEX_CHARS = 1 << 20
_REMEMBERED = 400_000
#: Longer segments are relaxed one by one with a heap.
_LONG = 200
_PER_WORD = 5  # characters packed into one 64-bit key, 12 bits each
_NONE = np.iinfo(np.int32).max


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i]`` for all i, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _suffix_order(keys: np.ndarray, n: int, depth: int) -> np.ndarray:
    """Positions below ``n`` in the order of their next ``depth`` characters, found by doubling.

    ``keys`` hold the first few characters of each suffix. Ranks of longer
    beginnings follow from pairs of ranks of shorter ones.
    """
    seen = _PER_WORD
    values = keys[:n]
    while True:
        order = np.argsort(values)
        if seen >= depth:
            return order
        ordered = values[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]])
        values = rank << 32
        values[:-seen] |= rank[seen:]
        seen *= 2


class _Codes(dict):
    """Numbers each new segment when it is first looked up."""

    def __missing__(self, segment: str) -> int:
        self[segment] = code = len(self)
        return code


class PieceEncoder:
    """Encodes and decodes with the byte-pair model in ``model`` (the bytes of its file)."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        plain.sort(key=lambda i: (-sp.get_score(i), i))
        self._byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        shown = [b"" if sp.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self._byte_ids):
            shown[i] = bytes([b])
        self._shown = np.frombuffer(b"".join(shown), dtype=np.uint8)
        self._shown_length = np.array([len(s) for s in shown])
        self._shown_start = np.cumsum(self._shown_length) - self._shown_length

        #: Pieces from best to worst rank, and their ids.
        pieces = [names[i] for i in plain]
        self._ids = np.array(plain, dtype=np.int32)
        alphabet = sorted(set("".join(pieces)))
        if len(alphabet) > 4093:
            raise ValueError("the vocabulary uses more than 4093 different characters")
        # Code 0 ends a segment, 1 is any character without a piece.
        self._code = np.ones(0x110000, dtype=np.uint16)
        self._code[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
        self._length = np.array([len(p) for p in pieces])
        self._longest = int(self._length.max())
        self._key_words = -(-self._longest // _PER_WORD)
        padded = np.zeros((len(pieces), self._key_words * _PER_WORD), dtype=np.uint64)
        padded[np.repeat(np.arange(len(pieces)), self._length), _gather(np.zeros_like(self._length), self._length)] = (
            self._code[[ord(c) for p in pieces for c in p]]
        )
        beyond = np.arange(padded.shape[1]) >= self._length[:, None]
        self._lowest = self._packed_rows(padded)
        self._highest = self._packed_rows(np.where(beyond, np.uint64(4095), padded))
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces)
        breaks = "" if "\n" in alphabet else "\n"
        self._segment = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")
        self._forget()

    def _packed_rows(self, codes: np.ndarray) -> np.ndarray:
        shifts = np.arange(_PER_WORD - 1, -1, -1, dtype=np.uint64) * np.uint64(12)
        return (codes.reshape(len(codes), self._key_words, _PER_WORD) << shifts).sum(axis=2, dtype=np.uint64)

    def _forget(self) -> None:
        self._known = _Codes()
        self._done = 0
        self._tokens = np.zeros(0, dtype=np.int32)
        self._counts = np.zeros(0, dtype=np.int64)

    # -- matching ------------------------------------------------------------

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """Rank of the piece at every start and length (column 0 is unused), or ``_NONE``."""
        n = len(codes)
        room = np.zeros(n + (self._key_words + 1) * _PER_WORD, dtype=np.uint64)
        room[:n] = codes
        keys = np.zeros(n + self._key_words * _PER_WORD, dtype=np.uint64)
        for i in range(_PER_WORD):
            keys |= room[i : i + len(keys)] << np.uint64(12 * (_PER_WORD - 1 - i))
        suffixes = _suffix_order(keys, n, self._longest)
        first = self._search(keys, suffixes, self._lowest, after_equal=False)
        last = self._search(keys, suffixes, self._highest, after_equal=True)
        found = last - first
        edges = np.full((n, self._longest + 1), _NONE, dtype=np.int32)
        edges[suffixes[_gather(first, found)], np.repeat(self._length, found)] = np.repeat(np.arange(len(found)), found)
        return edges

    def _search(self, keys: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray, after_equal: bool) -> np.ndarray:
        """Binary search of all ``wanted`` keys at once."""
        low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = suffixes[np.minimum(middle, len(suffixes) - 1)]
            less, equal = np.zeros(len(wanted), dtype=bool), np.ones(len(wanted), dtype=bool)
            for w in range(self._key_words):
                key = keys[at + w * _PER_WORD]
                less |= equal & (key < wanted[:, w])
                equal &= key == wanted[:, w]
            right = less | equal if after_equal else less
            low = np.where(open_ & right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    # -- relaxing ------------------------------------------------------------

    def _relaxed(self, edges: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Length of the final symbol that starts at each character, 0 inside a symbol."""
        size = np.zeros(len(edges), dtype=np.int64)
        for start, length in zip(starts[lengths > _LONG], lengths[lengths > _LONG]):
            self._relax_long(edges, size, int(start), int(length))
        short = np.flatnonzero(lengths <= _LONG)
        at = _gather(starts[short], lengths[short])
        span = np.ones(len(at), dtype=np.int64)
        group = np.repeat(np.arange(len(short)), lengths[short])
        while len(at):
            joined = span[:-1] + span[1:]
            usable = (group[:-1] == group[1:]) & (joined <= self._longest)
            rank = np.full(len(at), _NONE, dtype=np.int64)
            rank[:-1][usable] = edges[at[:-1][usable], joined[usable]]
            heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            best = np.minimum.reduceat(rank << 32 | np.arange(len(at)), heads)
            open_ = best >> 32 < _NONE
            merged = best[open_] & 0xFFFFFFFF
            span[merged] += span[merged + 1]
            alive = np.repeat(open_, np.diff(np.r_[heads, len(at)]))
            size[at[~alive]] = span[~alive]
            alive[merged + 1] = False
            at, span, group = at[alive], span[alive], group[alive]
        return size

    def _relax_long(self, edges: np.ndarray, size: np.ndarray, start: int, length: int) -> None:
        end = start + length
        span = [1] * length
        left = list(range(-1, length - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = i + span[i]
            if i >= 0 and j < length and (joined := span[i] + span[j]) <= self._longest:
                rank = int(edges[start + i, joined])
                if rank < _NONE:
                    heapq.heappush(queue, (rank, i, span[i], span[j]))

        for i in range(length - 1):
            offer(i)
        while queue:
            _, i, own, other = heapq.heappop(queue)
            j = i + own
            if span[i] != own or j >= length or span[j] != other:
                continue
            span[i], span[j] = own + other, 0
            if i + span[i] < length:
                left[i + span[i]] = i
            offer(i)
            if left[i] >= 0:
                offer(left[i])
        size[start:end] = span

    def _encode_new(self) -> None:
        """Encode the segments numbered since the last call."""
        names = list(self._known)[self._done :]
        while names:
            take, chars = 0, 0
            while take < len(names) and (not take or chars + len(names[take]) < INDEX_CHARS):
                chars += len(names[take]) + 1
                take += 1
            part, names = names[:take], names[take:]
            lengths = np.array([len(s) for s in part])
            starts = np.cumsum(lengths + 1) - lengths - 1
            points = np.frombuffer("\0".join([*part, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            codes = self._code[points]
            codes[starts + lengths] = 0
            edges = self._edges(codes)
            size = self._relaxed(edges, starts, lengths)
            at = np.flatnonzero(size)
            rank = edges[at, size[at]]
            known = rank < _NONE
            point = points[at]
            width = np.where(known, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
            ids = np.empty(int(width.sum()), dtype=np.int32)
            single = np.repeat(known, width)
            ids[single] = self._ids[rank[known]]
            raw = point[~known].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            ids[~single] = self._byte_ids[np.frombuffer(raw, dtype=np.uint8)]
            self._tokens = np.concatenate([self._tokens, ids])
            self._counts = np.concatenate([self._counts, np.add.reduceat(width, np.searchsorted(at, starts))])
        self._done = len(self._known)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text; NULL and empty texts have none."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        coded = []
        for text in texts:
            marked = SPACE + text.replace(" ", SPACE) if text else ""
            coded.append(np.fromiter(map(self._known.__getitem__, self._segment.findall(marked)), dtype=np.int64))
        self._encode_new()
        starts = np.cumsum(self._counts) - self._counts
        return [self._tokens[_gather(starts[c], self._counts[c])] for c in coded]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        ids = np.asarray(ids, dtype=np.int64)
        raw = self._shown[_gather(self._shown_start[ids], self._shown_length[ids])].tobytes()
        return raw.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _by_size(texts: list[str | None], most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` characters together, one row at least."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text or "") > most:
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every document, checked by decoding them.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``n_tokens``, ``token_ids`` and ``restored``: whether decoding
    the ids gives back exactly the text. NULL counts as the empty text, which
    has no ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            texts = batch.column("text")
            whole = texts.to_pylist()
            for start, end in _by_size(whole):
                part = whole[start:end]
                ids = encoder.encode(part)
                counts = np.array([len(i) for i in ids], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                        pa.array([encoder.decode(i) == (t or "") for i, t in zip(ids, part)]),
                    ],
                    names=["doc_id", "n_tokens", "token_ids", "restored"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, token_ids array<int>, restored boolean"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document in the 32,000-piece vocabulary."""
    return encode_texts(read_columns(spark, root, "documents", "doc_id", "text"), read_model())
