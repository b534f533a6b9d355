"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, fingerprint string"

#: NULLs, blanks, repeated rows, ties and a long text; the last columns clash with result names.
ODD = [
    (1, "One two three four five.", "en", "b", 24, "x", "x", "x"),
    (2, "One  two three\nfour five.", "en", "a", 25, None, None, None),
    (2, "One  two three\nfour five.", "en", "a", 25, None, None, None),
    (3, None, None, None, None, None, None, None),
    (4, "", "en", None, 0, "x", "x", "x"),
    (5, " \t\r\n", "en", "a", 4, "x", "x", "x"),
    (6, "word " * 30_000, "en", "a", 150_000, "x", "x", "x"),
    (None, "One two three four five.", "en", "c", 24, "x", "x", "x"),
    (8, "Übergröße 日本語 😀 naïve", "de", "b", 20, "x", "x", "x"),
]


def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def no_docs(spark):
    return spark.createDataFrame([], DOCS)
