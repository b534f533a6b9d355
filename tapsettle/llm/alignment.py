"""Alignment of two tokenizers: which tokens of one stand where tokens of the other do.

Both tokenizers encode a text; wherever tokens of both end at the same byte,
the text is cut into groups, and tokens that share a group are linked. How
many documents link a pair of ids tells how firmly they belong together.

Every document is aligned once, and its pairs are kept beside its groups'
digest. They yield, per task, how many documents link each pair. The distinct
pairs get a minimal perfect hash, built in buckets, that numbers them without
gaps. Each bucket's counts are then plain vectors indexed by that number and
summed in a tree. Last, the kept pairs are looked up, comparing the stored
pair because the hash gives unknown pairs a number too.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.pieces import SPACE, _Codes, _gather, read_model
from tapsettle.llm.tables import read_columns, settled

#: Pairs in a bucket of the hash, and pairs looked up in one pass.
BUCKET_PAIRS = 1 << 17
LOOKUP_PAIRS = 1 << 23
#: Rows summed into one vector, and vectors summed into the next.
_SUMMED_ROWS = 1 << 21
_FAN_IN = 16
_REMEMBERED = 300_000
#: Stretches aligned at once, characters encoded in one call, and links of a group counted by distinct ids beyond.
_ALIGNED = 20_000
_RUN_CHARS = 4000
_MANY_LINKS = 4096
_GATHERED = 1 << 21
#: Characters of texts aligned together, and bytes of kept pairs handled at once.
_TEXT_CHARS = 1 << 20
_KEPT_BYTES = 1 << 22


class PerfectHash:
    """Numbers distinct keys from 0 without gaps.

    Each level hashes the keys left over into a bit array of twice their
    number. A key alone on its bit is numbered by the bits set before it; the
    others go to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            words = len(keys) // 32 + 1
            at = self._place(keys, len(self._levels), words)
            alone = np.bincount(at, minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self._levels.append((bits, placed + np.cumsum(counts) - counts))
            placed += int(counts.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(words * 64)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of every key; -1 or any number for keys that are not among those numbered."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, before) in enumerate(self._levels):
            at = self._place(keys[open_], level, len(bits))
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (before[at >> 6] + below)[hit]
            open_ = open_[~hit]
        return found


def _byte_values() -> dict[str, int]:
    """Which byte each character stands for in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Texts:
    """Strings numbered from 0, kept in one array."""

    def __init__(self, texts: list[bytes]):
        self.length = np.array([len(t) for t in texts], dtype=np.int64)
        self._start = np.cumsum(self.length) - self.length
        self._bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all strings in ``ids``, one after another."""
        return self._bytes[_gather(self._start[ids], self.length[ids])]


class Aligner:
    """Aligns texts by their stretches, which neither tokenizer's tokens cross; each is aligned once and remembered."""

    #: A stretch starts at a space behind another character and ahead of a word.
    _cut = re.compile(r"(?<=\S)(?= +\S)")

    def __init__(self, first: bytes, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._first = tokenizers.Tokenizer.from_str(first.decode())
        self._first.encode_special_tokens = True
        self._second = sentencepiece.SentencePieceProcessor(model_proto=second)
        values = _byte_values()
        names = {i: name for name, i in self._first.get_vocab().items()}
        self._first_bytes = _Texts([
            bytes(values[c] for c in names[i]) if all(c in values for c in names.get(i, " ")) else b""
            for i in range(max(names) + 1)
        ])
        self.size = self._second.get_piece_size()
        self._second_bytes = _Texts([
            bytes([int(name[3:5], 16)]) if self._second.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in ((i, self._second.id_to_piece(i)) for i in range(self.size))
        ])
        self._shown = _Texts([b"%d," % i for i in range(max(self.size, max(names) + 1))])
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Codes()
        #: Per stretch: tokens of both, groups, links, and whether both give back the text.
        self.counts = np.zeros((0, 5), dtype=np.int64)
        #: Per stretch its groups as text, each with a semicolon behind it.
        self.groups: list[bytes] = []
        #: Keys of the linked pairs of all stretches, how often each is linked, and where a stretch's pairs start.
        self.keys = np.zeros(0, dtype=np.int64)
        self.times = np.zeros(0, dtype=np.int64)
        self.starts = np.zeros(1, dtype=np.int64)

    def _encoded(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for all stretches, which are put together to be encoded in fewer calls."""
        runs, length, alone = [], 0, True
        for stretch in stretches:
            odd = stretch[-1].isspace() or SPACE in stretch
            if alone or odd or length > _RUN_CHARS:
                runs.append([])
                length = 0
            runs[-1].append(stretch)
            length += len(stretch)
            alone = odd
        texts = ["".join(run) for run in runs]
        first = chain.from_iterable(e.ids for e in self._first.encode_batch_fast(texts, add_special_tokens=False))
        # The second tokenizer puts the space before a text itself.
        second = chain.from_iterable(self._second.encode([text[1:] for text in texts], num_threads=1))
        return np.fromiter(first, dtype=np.int64), np.fromiter(second, dtype=np.int64)

    def _align(self, stretches: list[str]) -> None:
        """Align new stretches and remember what comes out."""
        raw = [s.encode("utf-8", "surrogatepass") for s in stretches]
        first, second = self._encoded(stretches)
        whole = np.frombuffer(b"".join(raw), dtype=np.uint8)
        ends = np.cumsum([len(r) for r in raw])
        first_ends, second_ends = np.cumsum(self._first_bytes.length[first]), np.cumsum(self._second_bytes.length[second])
        same = np.array_equal(self._first_bytes.joined(first), whole) and np.array_equal(self._second_bytes.joined(second), whole)
        if same:
            cut = np.zeros(len(whole) + 1, dtype=np.int8)
            cut[first_ends] += 1
            cut[second_ends] += 1
            same = bool((cut[ends] == 2).all())
        if not same and len(stretches) > 1:
            self._align(stretches[: len(stretches) // 2])
            self._align(stretches[len(stretches) // 2 :])
            return
        if not same:
            self.counts = np.concatenate([self.counts, np.zeros((1, 5), dtype=np.int64)])
            self.groups.append(b"")
            self.starts = np.append(self.starts, self.starts[-1])
            return

        # The group of every token, each group's tokens of both sides and where they start.
        last_first, last_second = cut[first_ends] == 2, cut[second_ends] == 2
        group_first, group_second = np.cumsum(last_first) - last_first, np.cumsum(last_second) - last_second
        n_first, n_second = np.bincount(group_first), np.bincount(group_second)
        from_first, from_second = np.cumsum(n_first) - n_first, np.cumsum(n_second) - n_second
        stretch = np.searchsorted(ends, first_ends[last_first])

        links = n_first * n_second
        few = np.where(links > _MANY_LINKS, 0, links)
        group = np.repeat(np.arange(len(few)), few)
        at = np.arange(len(group)) - np.repeat(np.cumsum(few) - few, few)
        keys = first[from_first[group] + at // n_second[group]] * self.size + second[from_second[group] + at % n_second[group]]
        times = np.ones(len(keys), dtype=np.int64)
        for g in np.flatnonzero(links > _MANY_LINKS):
            ours, n = np.unique(first[from_first[g] : from_first[g] + n_first[g]], return_counts=True)
            theirs, m = np.unique(second[from_second[g] : from_second[g] + n_second[g]], return_counts=True)
            place = np.searchsorted(group, g)
            keys = np.insert(keys, place, np.add.outer(ours * self.size, theirs).ravel())
            times = np.insert(times, place, np.outer(n, m).ravel())
            group = np.insert(group, place, np.full(len(ours) * len(theirs), g))

        # Groups as text: ids of the first side, a bar, ids of the second side, a semicolon.
        order = np.empty(len(first) + len(second), dtype=np.int64)
        place_first = np.arange(len(first)) + from_second[group_first]
        place_second = np.arange(len(second)) + (from_first + n_first)[group_second]
        order[place_first], order[place_second] = first, second
        text, text_ends = self._shown.joined(order), np.cumsum(self._shown.length[order])
        text[text_ends[place_first[last_first]] - 1] = ord("|")
        text[text_ends[place_second[last_second]] - 1] = ord(";")
        n = len(stretches)
        tokens = np.bincount(stretch, n_first, n).astype(np.int64), np.bincount(stretch, n_second, n).astype(np.int64)
        bounds = np.concatenate([[0], text_ends[np.cumsum(tokens[0] + tokens[1]) - 1]]).tolist()
        shown = text.tobytes()
        self.groups.extend(shown[start:end] for start, end in zip(bounds, bounds[1:]))
        counts = [*tokens, np.bincount(stretch, minlength=n), np.bincount(stretch, links, n).astype(np.int64), np.ones(n, np.int64)]
        self.counts = np.concatenate([self.counts, np.stack(counts, axis=1)])
        self.keys, self.times = np.concatenate([self.keys, keys]), np.concatenate([self.times, times])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(stretch[group], minlength=n))])

    def stretches(self, texts: list[str | None]) -> list[np.ndarray]:
        """Numbers of the stretches that make up each text, a space before it; NULL and empty texts have none."""
        if len(self.groups) > _REMEMBERED:
            self._forget()
        known, split = len(self.groups), []
        for text in texts:
            parts = self._cut.split(" " + text) if text else []
            split.append(np.fromiter(map(self.numbers.__getitem__, parts), dtype=np.int64, count=len(parts)))
        new = list(islice(self.numbers, known, None))
        for start in range(0, len(new), _ALIGNED):
            self._align(new[start : start + _ALIGNED])
        return [s if len(s) and self.counts[s, 4].all() else s[:0] for s in split]


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(first, second)


def read_vocabulary(path: str | None = None) -> bytes:
    """The byte-level tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def _parts(lengths: Iterable[int], most: int) -> Iterator[slice]:
    """Runs of rows whose ``lengths`` add up to about ``most``."""
    start, total, end = 0, 0, 0
    for end, length in enumerate(lengths, 1):
        total += length
        if total > most:
            yield slice(start, end)
            start, total = end, 0
    if end > start:
        yield slice(start, end)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, each in as few bytes as the largest takes."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpacked(rows: list[bytes], sizes: list[int]) -> np.ndarray:
    """The numbers of all ``rows``, which hold ``sizes`` numbers each."""
    parts = [np.frombuffer(row, dtype=f"u{len(row) // size}") for row, size in zip(rows, sizes) if size]
    return np.concatenate([np.zeros(0, np.uint8), *parts], dtype=np.int64, casting="unsafe")


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _linked(aligner: Aligner, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs linked in each text of the stretches ``found``, how often each is, and where a text's pairs start."""
    text = np.repeat(np.arange(len(found)), [len(s) for s in found])
    once, repeated = np.unique(text << 40 | np.concatenate(found), return_counts=True)
    text, stretch = once >> 40, once & (1 << 40) - 1
    length = np.diff(aligner.starts)[stretch]
    at = _gather(aligner.starts[stretch], length)
    pairs = np.repeat(text, length) << 40 | aligner.keys[at]
    order = np.argsort(pairs)
    pairs = pairs[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    times = np.add.reduceat((aligner.times[at] * np.repeat(repeated, length))[order], new)
    pairs = pairs[new]
    return pairs & (1 << 40) - 1, times, np.searchsorted(pairs, np.arange(len(found) + 1) << 40)


def linked_pairs(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Alignment of every document: its counts, its groups' digest and its ``pairs`` distinct pairs.

    ``keys`` holds the pairs in order (first id times the second vocabulary's
    size, plus the second id) and ``times`` how often each is linked.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "keys", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second)
        for batch in batches:
            every = batch.column("text").to_pylist()
            for part in _parts((len(text or "") for text in every), _TEXT_CHARS):
                found = aligner.stretches(every[part])
                keys, times, starts = _linked(aligner, found)
                rows = [
                    (*aligner.counts[s, :4].sum(axis=0).tolist(),
                     hashlib.sha256(b"".join(map(aligner.groups.__getitem__, s.tolist()))[:-1]).hexdigest() if len(s) else "",
                     end - start, _packed(keys[start:end]), _packed(times[start:end]))
                    for s, start, end in zip(found, starts.tolist(), starts[1:].tolist())
                ]
                ids = batch.column("doc_id").slice(part.start, len(found))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in zip(*rows))], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        align,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs long, keys binary, times binary",
    )


def pair_counts(linked: DataFrame) -> DataFrame:
    """Pairs of the aligned documents per task: ``key``, and in ``docs`` how many documents link it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        rows = 0

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a) for a in _added(keys, counts)], names=["key", "docs"])

        for batch in batches:
            kept, sizes = batch.column("keys").to_pylist(), batch.column("pairs").to_pylist()
            for part in _parts(map(len, kept), _KEPT_BYTES):
                key, docs = np.unique(_unpacked(kept[part], sizes[part]), return_counts=True)
                keys.append(key)
                counts.append(docs)
                rows += len(key)
                if rows > _GATHERED:
                    out = merged()
                    if len(out) > _GATHERED // 2:
                        yield out
                        keys, counts, rows = [], [], 0
                    else:
                        keys, counts, rows = [out["key"].to_numpy()], [out["docs"].to_numpy()], len(out)
        if keys:
            yield merged()

    return linked.select("pairs", "keys").mapInArrow(count, "key long, docs long")


def summed_counts(pairs: DataFrame) -> DataFrame:
    """``pairs`` (``key``, ``docs``) summed: per bucket the hash, its keys and their counts in the order of their numbers.

    ``bucket`` is the key's remainder by the number of buckets.
    """
    pairs = settled(pairs.withColumn("part", F.spark_partition_id()))
    keys = settled(pairs.select("key").distinct())
    # An odd number of buckets deals keys evenly whatever the size of the vocabularies.
    buckets = keys.count() // BUCKET_PAIRS | 1
    spread = max(1, -(-pairs.count() // (buckets * _SUMMED_ROWS)))
    bucket = (F.col("key") % buckets).alias("bucket")

    def number(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(part["key"].to_numpy())
        hash_ = PerfectHash(keys)
        ordered = np.empty_like(keys)
        ordered[hash_(keys)] = keys
        return pd.DataFrame({"bucket": [part["bucket"].iloc[0]], "hash": [pickle.dumps(hash_)], "keys": [ordered.tobytes()]})

    def count(rows: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"bucket": [], "branch": [], "counts": []})
        hash_ = pickle.loads(hashes["hash"].iloc[0])
        total = np.bincount(hash_(rows["key"].to_numpy()), rows["docs"].to_numpy(), hash_.size).astype(np.int64)
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "branch": [rows["branch"].iloc[0]], "counts": [total.tobytes()]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, dtype=np.int64) for counts in part["counts"])
        return pd.DataFrame({"bucket": [part["bucket"].iloc[0]], "branch": [part["branch"].iloc[0]], "counts": [total.tobytes()]})

    vector = "bucket long, branch long, counts binary"
    hashes = settled(keys.select("key", bucket).groupBy("bucket").applyInPandas(number, "bucket long, hash binary, keys binary"))
    branches = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("branch")
    vectors = (
        pairs.select("key", "docs", bucket, (F.col("part") % spread).cast("long").alias("branch"))
        .groupBy("bucket", "branch")
        .cogroup(hashes.select("bucket", "hash", branches).groupBy("bucket", "branch"))
        .applyInPandas(count, vector)
    )
    while spread > 1:
        spread = -(-spread // _FAN_IN)
        vectors = vectors.withColumn("branch", F.col("branch") % spread).groupBy("bucket", "branch").applyInPandas(add, vector)
    return settled(hashes.join(vectors.drop("branch"), "bucket").withColumn("pairs", F.lit(buckets)))


class PairTable:
    """Document counts of the pairs in some buckets, and whether a pair is the best of its first id."""

    def __init__(self, rows: list, best: np.ndarray, size: int):
        self._buckets = int(rows[0]["pairs"]) if rows else 1
        self._tables = {}
        for row in rows:
            keys, counts = np.frombuffer(row["keys"], dtype=np.int64), np.frombuffer(row["counts"], dtype=np.int64)
            self._tables[row["bucket"]] = pickle.loads(row["hash"]), keys.astype(np.uint32 if keys.max() >> 32 == 0 else np.int64), counts
        self._best, self._size = best, size

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of every key (0 where the table has none) and whether it is the highest of its first id."""
        counts = np.zeros(len(keys), dtype=np.int64)
        order = np.argsort(keys % self._buckets, kind="stable")
        bounds = np.searchsorted((keys % self._buckets)[order], np.arange(self._buckets + 1))
        for bucket, (hash_, known, docs) in self._tables.items():
            at = order[bounds[bucket] : bounds[bucket + 1]]
            number = hash_(keys[at])
            hit = (number >= 0) & (known[number] == keys[at])
            counts[at[hit]] = docs[number[hit]]
        # A document also has pairs of other tables, which this one lacks.
        best = counts > 0
        best[best] = counts[best] == self._best[keys[best] // self._size]
        return counts, best


def _looked_up(linked: DataFrame, table) -> DataFrame:
    """Aligned documents with the counts that ``table`` (a broadcast pair table) holds for their pairs."""
    same = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, often, sizes = (batch.column(name).to_pylist() for name in ("keys", "times", "pairs"))
            for part in _parts(map(len, kept), _KEPT_BYTES):
                counts, best = table.value(_unpacked(kept[part], sizes[part]))
                times = _unpacked(often[part], sizes[part])
                ends = np.cumsum([0, *sizes[part]])
                sums = [np.diff(np.cumsum(np.append(0, times * of))[ends]) for of in (best, counts)]
                rows = batch.slice(part.start, part.stop - part.start)
                columns = [*(rows.column(name) for name in same), *map(pa.array, sums), rows.column("groups_sha256")]
                yield pa.RecordBatch.from_arrays(columns, names=[*same, "n_best", "count_sum", "groups_sha256"])

    kind = linked.schema["doc_id"].dataType.simpleString()
    return linked.mapInArrow(
        look_up,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def aligned(docs: DataFrame, first: bytes, second: bytes, lookup_pairs: int = LOOKUP_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual their links are.

    Takes ``doc_id`` and ``text``; ``first`` is a byte-level tokenizer file and
    ``second`` a SentencePiece model. A space is put before each text. Returns
    per row the tokens ``n_a`` and ``n_b`` of both, ``n_groups``, ``n_links``
    (pairs of token places that share a group), ``n_best`` (links whose pair is
    in the most documents of all pairs with the same first id, ties included),
    ``count_sum`` (documents that hold the pair, summed over the links) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and texts that the tokens do not give back byte for
    byte, have zeros and an empty digest. Repeated rows count as documents of
    their own. An empty table gives an empty result.

    Texts are read and aligned once; what comes out is kept in the shared
    checkpoint folder. The tables of counts are sent to the tasks, at most
    ``lookup_pairs`` pairs at a time; more pairs take more passes over what is
    kept.
    """
    spark = docs.sparkSession
    linked = settled(linked_pairs(docs, first, second))
    tables = summed_counts(pair_counts(linked))
    size = sentencepiece.SentencePieceProcessor(model_proto=second).get_piece_size()

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                ids = np.frombuffer(keys, dtype=np.int64) // size
                docs = np.frombuffer(counts, dtype=np.int64)
                order = np.lexsort((docs, ids))
                last = order[np.append(np.diff(ids[order]) > 0, True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[last]), pa.array(docs[last])], names=["id", "docs"])

    # One row per id of the first vocabulary.
    best_of = tables.select("keys", "counts").mapInArrow(highest, "id long, docs long").groupBy("id").agg(F.max("docs")).collect()
    best = np.zeros(max([row[0] for row in best_of], default=0) + 1, dtype=np.int64)
    for row in best_of:
        best[row[0]] = row[1]

    buckets = sorted(row["bucket"] for row in tables.select("bucket").collect())
    together = max(1, lookup_pairs // BUCKET_PAIRS)
    slices = [buckets[i : i + together] for i in range(0, len(buckets), together)] or [[]]
    passes = []
    for some in slices:
        rows = tables.where(F.col("bucket").between(some[0], some[-1])).collect() if some else []
        passes.append(_looked_up(linked, spark.sparkContext.broadcast(PairTable(rows, best, size))))
    if len(passes) == 1:
        return passes[0]
    every = passes[0]
    for one in passes[1:]:
        every = every.unionAll(one)
    # Rows with one id and equal groups have equal sums, so each gets its share of them.
    copies = F.expr(f"count(1) div {len(passes)}")
    together_ = every.groupBy("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").agg(
        copies.alias("copies"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return together_.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.expr("n_best div copies").alias("n_best"), F.expr("count_sum div copies").alias("count_sum"),
        "groups_sha256", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over all documents."""
    return aligned(read_columns(spark, root, "documents", "doc_id", "text"), read_vocabulary(), read_model())
