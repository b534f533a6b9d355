"""Piece encoding and edit-aware counts against the reference tokenizers."""

from __future__ import annotations

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tapsettle.llm.pieces import PieceEncoder, encode_texts, read_model
from tapsettle.llm.token_counts import Lexicon, TokenTree, count_edited, masking_edits, read_ranks
from tests.llm.rows import no_docs, odd_docs

MODEL = read_model()
ENCODER = PieceEncoder(MODEL)
REFERENCE = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
LEXICON = Lexicon(read_ranks())
PARTS = st.sampled_from(["the ", " ", "  ", "\n", "a", "'r", "e", "'", "12", "...", "ü", "ll", " x", "日", "▁", "\t", "ing"])
TEXTS = st.lists(PARTS, max_size=40).map("".join)


@settings(deadline=None)
@given(st.lists(TEXTS | st.text(), min_size=1, max_size=5))
def test_ids_equal_the_reference_and_decode_to_the_text(texts):
    for text, ids in zip(texts, ENCODER.encode(texts)):
        assert ids.tolist() == REFERENCE.encode(text)
        assert ENCODER.decode(ids) == text.replace("▁", " ")


def test_long_text_without_spaces():
    text = "thethingandotherness" * 400
    assert ENCODER.encode([text])[0].tolist() == REFERENCE.encode(text)


@settings(deadline=None)
@given(TEXTS, st.lists(st.tuples(st.integers(0, 200), st.integers(0, 8), TEXTS), max_size=5))
def test_counts_after_edits_equal_a_full_count(text, edits):
    tree = TokenTree(text, LEXICON)
    for at, length, new in edits:
        start = min(at, len(text))
        end = min(start + length, len(text))
        tree.replace(start, end, new)
        text = text[:start] + new + text[end:]
        assert tree.text == text
        assert tree.tokens == sum(map(LEXICON.__getitem__, LEXICON.split(text)))


def test_an_edit_leaves_most_of_a_text_alone():
    tree = TokenTree("some words and more " * 2000, LEXICON)
    before = tree.encoded
    tree.replace(20_000, 20_004, "other")
    assert tree.encoded - before < 20


def test_masks_cover_made_up_personal_data():
    text = "Write to ann@example.org or 10.0.0.1, call +49 30 1234567."
    assert [text[s:e] for s, e, _ in masking_edits(text)] == ["ann@example.org", "10.0.0.1", "+49 30 1234567"]


def test_odd_rows(spark):
    rows = encode_texts(odd_docs(spark), MODEL).collect()
    assert len(rows) == 9 and all(r["restored"] for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (3, 4)} == {0}
    assert encode_texts(no_docs(spark), MODEL).count() == 0
    assert count_edited(odd_docs(spark), read_ranks()).count() == 9
    assert count_edited(no_docs(spark), read_ranks()).count() == 0
