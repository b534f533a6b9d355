"""Token alignment against a plain count over whole texts, and the perfect hash."""

from __future__ import annotations

import hashlib
import os
import pickle
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tapsettle.llm import alignment
from tapsettle.llm.pieces import read_model
from tests.llm.rows import no_docs, odd_docs

FIRST, SECOND = alignment.read_vocabulary(), read_model()
A = tokenizers.Tokenizer.from_str(FIRST.decode())
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_proto=SECOND)
PARTS = st.sampled_from(["the ", " ", "  ", "\n", "a", "'r", "12", "...", "ü", " x", "日本", "▁", "\t", "ing", "<s>", "<|endoftext|>", " ", "😀"])
TEXTS = st.lists(PARTS, max_size=30).map("".join) | st.text(max_size=30)


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, found by comparing the bytes of all prefixes."""
    if not text:
        return []
    whole = (" " + text).encode()
    ids = A.encode(" " + text, add_special_tokens=False)
    ours = []
    for i, name in zip(ids.ids, ids.tokens):
        ours.append((i, len(name)))  # one character of a byte-level name is one byte
    theirs = []
    for i in B.encode(text):
        name = B.id_to_piece(i)
        theirs.append((i, bytes([int(name[3:5], 16)]) if B.is_byte(i) else name.replace("▁", " ").encode()))
    if sum(n for _, n in ours) != len(whole) or b"".join(raw for _, raw in theirs) != whole:
        return []
    groups, a, b, left, right = [], [], [], 0, 0
    theirs = iter(theirs)
    for i, n in ours:
        a.append(i)
        left += n
        while right < left:
            j, raw = next(theirs)
            b.append(j)
            right += len(raw)
        if left == right:
            groups.append((a, b))
            a, b = [], []
    return groups


def brute_force(texts: list[str | None]) -> list[tuple]:
    groups = [groups_of(text) for text in texts]
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    rows = []
    for g, links in zip(groups, linked):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links.values()),
            sum(n for pair, n in links.items() if docs[pair] == best[pair[0]]),
            sum(n * docs[pair] for pair, n in links.items()), hashlib.sha256(shown.encode()).hexdigest() if g else "",
        ))
    return rows


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_groups_equal_those_of_whole_texts(texts):
    aligner = alignment._aligner(FIRST, SECOND)
    for text, found in zip(texts, aligner.stretches(texts)):
        shown = b"".join(aligner.groups[s] for s in found).decode().removesuffix(";")
        assert shown == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups_of(text))


@pytest.mark.parametrize("bucket, lookup, summed", [(1 << 17, 1 << 23, 1 << 21), (16, 48, 4)])
def test_counts_equal_a_plain_count(spark, monkeypatch, bucket, lookup, summed):
    monkeypatch.setattr(alignment, "BUCKET_PAIRS", bucket)
    monkeypatch.setattr(alignment, "_SUMMED_ROWS", summed)
    texts = [
        None, "", "the thing and the other thing", "the thing", "the thing", "therhean esndha 12 12", "▁ marks", "über 日本 😀\n\n  x ",
        "<|endoftext|> is plain <s> text", "a" * 3000, "  two  spaces ",
    ]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = [tuple(r) for r in alignment.aligned(docs, FIRST, SECOND, lookup_pairs=lookup).collect()]
    expected = [(i // 2, *row) for i, row in enumerate(brute_force(texts))]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("lookup", [1 << 23, 48])
def test_texts_are_read_and_aligned_once(spark, monkeypatch, lookup):
    monkeypatch.setattr(alignment, "BUCKET_PAIRS", 16)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = ["the thing and the other thing", "over there, 12 more things", None, "the thing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = alignment.aligned(docs.mapInArrow(counted, docs.schema), FIRST, SECOND, lookup_pairs=lookup).collect()
    assert len(found) == read.value == len(texts)


def test_pairs_of_other_tables_are_no_hindrance():
    keys = np.array([5, 70, 71])
    row = {"bucket": 0, "pairs": 1, "hash": pickle.dumps(alignment.PerfectHash(keys)), "counts": np.array([2, 2, 2]).tobytes()}
    ordered = np.empty_like(keys)
    ordered[alignment.PerfectHash(keys)(keys)] = keys
    table = alignment.PairTable([row | {"keys": ordered.tobytes()}], np.array([2, 0, 0, 0, 0, 0, 0, 3]), 10)
    counts, best = table(np.array([5, 6, 70, 99_999, 71]))
    assert counts.tolist() == [2, 0, 2, 0, 2] and best.tolist() == [True, False, False, False, False]


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.random.default_rng(n).choice(1 << 31, size=n, replace=False)
    hash_ = alignment.PerfectHash(keys)
    assert np.array_equal(np.sort(hash_(keys)), np.arange(n))
    strangers = hash_(np.arange(1 << 32, (1 << 32) + 100))
    assert ((strangers >= -1) & (strangers < max(n, 1))).all()


def test_groups_with_many_links_are_counted_by_distinct_ids(monkeypatch):
    text = "日本語の文字 " + "a" * 50 + " ünïcödé" * 3
    few = alignment.Aligner(FIRST, SECOND)
    few.stretches([text])
    monkeypatch.setattr(alignment, "_MANY_LINKS", 1)
    many = alignment.Aligner(FIRST, SECOND)
    many.stretches([text])
    assert many.counts.tolist() == few.counts.tolist()
    for one in (few, many):
        assert one.starts[-1] == len(one.keys) == len(one.times)
    for start, end, other_start, other_end in zip(few.starts, few.starts[1:], many.starts, many.starts[1:]):
        total = Counter()
        for key, n in zip(many.keys[other_start:other_end], many.times[other_start:other_end]):
            total[key] += n
        assert total == Counter(few.keys[start:end].tolist())


def test_odd_rows(spark):
    rows = alignment.aligned(odd_docs(spark), FIRST, SECOND).collect()
    assert len(rows) == 9
    assert [r["n_a"] for r in rows if r["doc_id"] in (3, 4)] == [0, 0]
    assert alignment.aligned(no_docs(spark), FIRST, SECOND).collect() == []


def test_vocabularies_are_found_in_the_named_folder():
    assert alignment.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) == FIRST
