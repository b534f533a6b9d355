"""Token counts that follow edits without counting whole texts again.

A text falls into pre-tokens, each encoded on its own. Their lengths and token
counts are the leaves of a segment tree. An edit finds its place by descending
the lengths, and only the pre-tokens it touches, with a few characters of
context, are split and encoded again; then the sums above them are updated.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.tables import read_columns

#: How the vocabulary splits text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split with words first: a word starts with no other form's first character, and most pre-tokens are words.
_SPLIT = regex.compile(r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A pre-token's end depends on at most this many characters after it.
LOOKAHEAD = 2
_REMEMBERED = 1 << 19


class Lexicon(dict):
    """Token count of every pre-token met so far; new ones are encoded with the ranks in ``data``."""

    def __init__(self, data: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}
        self._encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = _SPLIT.findall

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[pretoken] = count = len(self._encoding.encode_ordinary(pretoken))
        return count


class TokenTree:
    """Segment tree over the pre-tokens of one text; ``tokens`` is its token count.

    ``encoded`` tells how many pre-tokens were encoded so far, edits included.
    """

    def __init__(self, text: str, lexicon: Lexicon):
        self._lexicon = lexicon
        self.leaves = lexicon.split(text) or [""]
        self.encoded = len(self.leaves)
        self._size = 1 << (len(self.leaves) - 1).bit_length()
        # Row 0 holds characters, row 1 tokens; node i has the children 2i and 2i + 1.
        self._sums = np.zeros((2, 2 * self._size), dtype=np.int64)
        self._update(0, list(map(lexicon.__getitem__, self.leaves)))

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _update(self, first: int, counts: list[int]) -> None:
        """Set the sums of the leaves from ``first`` on and of everything above them."""
        low, high = self._size + first, self._size + first + len(counts)
        self._sums[0, low:high] = list(map(len, self.leaves[first : first + len(counts)]))
        self._sums[1, low:high] = counts
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self._sums[:, low:high] = self._sums[:, 2 * low : 2 * high : 2] + self._sums[:, 2 * low + 1 : 2 * high : 2]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where it starts."""
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if position >= start + self._sums[0, node]:
                start += int(self._sums[0, node])
                node += 1
        return node - self._size, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        length = int(self._sums[0, 1])
        if not 0 <= start <= end <= length:
            raise IndexError(f"no range {start} to {end} in a text of {length} characters")
        first, begin = self._leaf_at(max(0, min(start - LOOKAHEAD, length - 1))) if length else (0, 0)
        last = self._leaf_at(min(end, length - 1))[0] if length else 0
        context = 4
        while True:
            stop = min(last + context, len(self.leaves))
            old = "".join(self.leaves[first:stop])
            text = old[: start - begin] + new + old[end - begin :]
            split = self._lexicon.split(text)
            if stop == len(self.leaves):
                break
            meeting = self._meeting(first, stop, end - begin, len(text) - len(old), split, len(text))
            if meeting:
                split, stop = split[: meeting[0]], meeting[1]
                break
            context *= 4
        self.encoded += len(split)
        counts = list(map(self._lexicon.__getitem__, split))
        # Pre-tokens beyond the leaves they replace share the last of these.
        places = stop - first
        leaves = [*split[: places - 1], "".join(split[places - 1 :])]
        self.leaves[first:stop] = leaves + [""] * (places - len(leaves))
        sums = [*counts[: places - 1], sum(counts[places - 1 :])]
        self._update(first, sums + [0] * (places - len(sums)))

    def _meeting(self, first: int, stop: int, edited: int, shift: int, split: list[str], length: int):
        """Where splitting goes on as before the edit: the first end that old and new pre-tokens share behind it."""
        ends, at = {}, 0
        for leaf in range(first, stop):
            at += len(self.leaves[leaf])
            if at >= edited:
                ends[at + shift] = leaf + 1
        at = 0
        for count, pretoken in enumerate(split, 1):
            at += len(pretoken)
            if at + LOOKAHEAD > length:
                return None
            if at in ends:
                return count, ends[at]
        return None


#: Personal data to mask: what a text must hold, the pattern, and what stands in its place. A pattern's group must take part:
#: words are passed as a whole, so that a long one without "@" is read once.
MASKS = [
    ("@", re.compile(r"[\w.+-]++(?:(@)[\w-]+(?:\.[\w-]+)+)?"), "<EMAIL>"),
    (".", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.])"), "<IP>"),
    ("", re.compile(r"(?<![\w+])\+?\d[\d ()-]{7,}\d(?!\w)"), "<PHONE>"),
]


def masking_edits(text: str) -> list[tuple[int, int, str]]:
    """Edits that put placeholders over e-mail addresses, IP addresses and phone numbers."""
    found = sorted(
        (*m.span(), mask) for mark, pattern, mask in MASKS if mark in text
        for m in pattern.finditer(text) if m.lastindex or not pattern.groups
    )
    edits: list[tuple[int, int, str]] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits


@lru_cache(maxsize=1)
def _lexicon(data: bytes) -> Lexicon:
    return Lexicon(data)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def count_edited(docs: DataFrame, ranks: bytes, edits=masking_edits) -> DataFrame:
    """Token counts of every document before and after its edits.

    Takes ``doc_id`` and ``text``; ``edits`` gives a text's edits as start,
    end and new text, in order and without overlap. Returns per row
    ``n_tokens``, ``n_edits``, ``edited_tokens`` and ``recoded``, the
    pre-tokens that were encoded again for the edits. NULL counts as the
    empty text, which has no tokens.
    """
    fields = ("n_tokens", "n_edits", "edited_tokens", "recoded")

    @F.pandas_udf(", ".join(f"{f} long" for f in fields))
    def count(texts: pd.Series) -> pd.DataFrame:
        lexicon, rows = _lexicon(ranks), []
        for text in texts:
            tree, changes = TokenTree(text, lexicon), edits(text)
            tokens, encoded = tree.tokens, tree.encoded
            for start, end, new in reversed(changes):
                tree.replace(start, end, new)
            rows.append((tokens, len(changes), tree.tokens, tree.encoded - encoded))
        return pd.DataFrame(rows, columns=fields)

    return docs.select("doc_id", count(F.coalesce("text", F.lit(""))).alias("counts")).select("doc_id", "counts.*")


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document as it is and with personal data masked."""
    return count_edited(read_columns(spark, root, "documents", "doc_id", "text"), read_ranks())
