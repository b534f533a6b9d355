"""Quality measures against SQL, exact binomial bounds, and cutoffs that spare good documents."""

from __future__ import annotations

import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tapsettle.llm.quality_rules import LEVELS, TEXT_MEASURES_SQL, binomial_at_most, judged, text_measures
from tests.llm.rows import no_docs, odd_docs

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measures_equal_the_sql(spark):
    pick = random.Random(5)
    parts = ["a", "b", "c", "dd", " ", " ", " ", "\n", "\n", "\t", "\r", "#", "|x", "É", " ", "日"]
    texts = [None, "", " \n ", "a b c d a b c d a b c d", *("".join(pick.choices(parts, k=pick.randrange(200))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ours = {r["doc_id"]: [r[c] for c in COUNTS] for r in text_measures(docs).collect()}
    documents = docs.toPandas()
    theirs = duckdb.connect()
    theirs.register("documents", documents)
    rows = theirs.execute(f"SELECT doc_id, {', '.join(COUNTS)} FROM ({TEXT_MEASURES_SQL})").fetchall()
    assert ours == {row[0]: list(row[1:]) for row in rows}


def test_repeated_words_are_counted_once(spark):
    # Windows overlap: "a b c d e f" stands twice, twelve words in all.
    docs = spark.createDataFrame([(1, "a b c d e f x a b c d e f")], "doc_id long, text string")
    assert text_measures(docs).first()["n_repeat_words"] == 12


@pytest.mark.parametrize("n, share", [(30, 0.1), (900, 0.01), (4000, 0.02)])
def test_binomial_probability_is_exact(spark, n, share):
    found = spark.range(int(n * share)).select("id", binomial_at_most(F.col("id"), F.lit(n), share).alias("p")).collect()
    for row in found:
        exact = math.fsum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(row["id"] + 1))
        assert row["p"] == pytest.approx(exact, rel=1e-9)


def labelled(spark, good: int, bad: int, lang: str = "en"):
    """Made-up documents: good ones of plain words, bad ones strewn with symbols."""
    pick = random.Random(3)
    words = ["river", "stone", "under", "a", "walking", "of", "light", "over"]
    rows = []
    for i in range(good + bad):
        text = [pick.choice(words) + (str(pick.randrange(10_000))) for _ in range(30)]
        rows.append((i, " ".join(text if i < good else [f"{w}###" for w in text]), lang, 1 if i < good else 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    return table.select("doc_id", "text", "lang"), table.select("doc_id", "quality")


def test_proven_cutoffs_reject_the_bad_and_spare_the_good(spark):
    docs, labels = labelled(spark, 2500, 60)
    rows = judged(docs, labels).join(labels, "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    assert 0 < rows[0]["levels_proven"] <= len(LEVELS)
    assert good.count(False) <= 0.01 * len(good)
    assert not any(r["kept"] for r in rows if r["quality"] == 0)


def test_too_few_labels_prove_nothing(spark):
    docs, labels = labelled(spark, 100, 10)
    assert all(r["kept"] and r["levels_proven"] == 0 for r in judged(docs, labels).collect())


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = judged(odd_docs(spark), labels).collect()
    assert len(rows) == 9
    assert {r["doc_id"]: r["base_failed"] for r in rows}[6]  # one word, 30,000 times
    assert judged(no_docs(spark), labels).collect() == []
