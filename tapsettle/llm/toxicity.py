"""Toxicity of documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences; it is toxic if at least one sentence is.
Every sentence gets a probability from its words, and the document's score is
their noisy-or: one minus the chance that no sentence is toxic. Training
adjusts the word weights until that score fits the document labels, which
also teaches the model which sentences are to blame.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.tables import read_columns

THRESHOLD = 0.3
#: Most labelled documents the model is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 6_000
BUCKETS = 1 << 18
_SENTENCE = re.compile(r"[^.!?\n。！？]+")
_WORD = re.compile(r"\w+")
#: Words remembered with their weights while a task scores its texts.
_REMEMBERED = 1 << 20
#: Standard deviations above chance at which a feature starts with a weight.
SURPRISE = 6.0


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Start and end of every sentence that has a word; line breaks end sentences too."""
    return [m.span() for m in _SENTENCE.finditer(text or "") if _WORD.search(m.group())]


def word_features(word: str) -> list[int]:
    """Buckets of the word itself and its beginnings, so that new forms of a known stem count."""
    stems = [f"{word[:n]}*" for n in (3, 4, 5, 6) if len(word) > n]
    return [zlib.crc32(s.encode("utf-8", "surrogatepass")) % BUCKETS for s in [word, *stems]]


class _WordWeights(dict):
    """Summed feature weights of every word met so far."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = float(self._weights[word_features(word)].sum())
        return value


class ToxicityModel:
    """Weights of word features and the score a sentence starts from."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self._words = _WordWeights(weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def sentence_scores(self, text: str | None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Spans of the sentences and the probability that each is toxic."""
        text = text or ""
        spans, sums = [], []
        lowered = text.lower()
        same = len(lowered) == len(text)  # a few capitals take more room in lower case
        for m in _SENTENCE.finditer(lowered if same else text):
            words = _WORD.findall(m.group() if same else m.group().lower())
            if words:
                spans.append(m.span())
                sums.append(sum(map(self._words.__getitem__, set(words))))
        return spans, 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -30, 30)))

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences; a text without words scores 0."""
        chances = self.sentence_scores(text)[1]
        return float(1 - np.exp(np.log1p(-np.minimum(chances, 1 - 1e-12)).sum()))


def fit(texts: list[str | None], labels: list[int], passes: int = 120, evidence: float = 0.5) -> ToxicityModel:
    """Fit the word weights to document labels by gradient steps on the noisy-or likelihood.

    ``evidence`` is how strongly documents must speak for a feature before it
    gets any weight (an L1 penalty), which keeps chance words out. Features far
    more frequent in toxic documents than chance allows are free of it.
    """
    known: dict[str, int] = {}
    words, sentence_of, doc_of = [], [], []
    for doc, text in enumerate(texts):
        for start, end in sentences(text):
            found = set(_WORD.findall(text[start:end].lower()))
            words.extend(known.setdefault(w, len(known)) for w in found)
            sentence_of.extend([len(doc_of)] * len(found))
            doc_of.append(doc)
    if not doc_of or len(set(labels)) < 2:
        share = min(max(float(np.mean(labels)) if len(labels) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    words, sentence_of, doc_of = (np.array(x, dtype=np.int64) for x in (words, sentence_of, doc_of))
    features = [word_features(w) for w in known]
    feature_of = np.fromiter((f for fs in features for f in fs), dtype=np.int64)
    word_of = np.repeat(np.arange(len(features)), [len(fs) for fs in features])
    y = np.array(labels, dtype=float)
    n_docs, n_sentences, n_words = len(y), len(doc_of), len(features)

    # Start from the features that toxic documents hold far more often than chance.
    pairs = np.unique(doc_of[sentence_of] * n_words + words)
    in_doc, word = pairs // n_words, pairs % n_words
    starts = np.cumsum([0] + [len(fs) for fs in features])
    per_word = np.diff(starts)[word]
    places = np.repeat(starts[word] - np.cumsum(per_word) + per_word, per_word) + np.arange(per_word.sum())
    held = np.unique(np.repeat(in_doc, per_word) * BUCKETS + feature_of[places])
    in_all = np.bincount(held % BUCKETS, minlength=BUCKETS)
    in_toxic = np.bincount(held % BUCKETS, y[held // BUCKETS], BUCKETS)
    chance = in_all * y.mean()
    telling = (in_toxic - chance) / np.sqrt(chance + 1) > SURPRISE
    weights = np.where(telling, 3.0, 0.0)
    # Other words of the same documents can explain their labels, so a telling feature bears no penalty.
    penalty = np.where(telling, 0.0, evidence)
    bias = -6.0
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, passes + 1):
        word_sum = np.bincount(word_of, weights[feature_of], n_words)
        z = np.clip(np.bincount(sentence_of, word_sum[words], n_sentences) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(doc_of, -np.logaddexp(0, z), n_docs))
        toxic = np.maximum(1 - clean, 1e-9)
        # Slope of the log-likelihood in each sentence's score.
        pull = np.where(y == 1, clean / toxic, -1.0)[doc_of] * p
        by_word = np.bincount(words, pull[sentence_of], n_words)
        slope = np.append(np.bincount(feature_of, by_word[word_of], BUCKETS), pull.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1.0)
        moved = np.append(weights, bias) + rate * mean / (1 - 0.9**step)
        weights = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate[:-1] * penalty, 0)
        bias = float(moved[-1])
    return ToxicityModel(weights, bias)


def train(labelled: DataFrame, most: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit a model on at most ``most`` documents of ``doc_id``, ``text`` and ``toxic``, in one task.

    Rows without a label are left out, and rows repeated under one id count
    once, with the first of their texts in code-point order. The documents are
    chosen by a hash of their id, so the same table gives the same model.
    """
    known = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    order = F.xxhash64("doc_id")
    chosen = known.select("doc_id", order.alias("order")).distinct().orderBy("order").limit(most)
    edge = chosen.agg(F.max("order")).first()[0]
    sample = (
        known.where(order <= (edge if edge is not None else 0))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    )

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"doc_id": [], "text": [], "toxic": []})])
        rows = rows.sort_values("doc_id")
        model = fit(rows["text"].tolist(), rows["toxic"].astype(int).tolist())
        yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})

    row = sample.repartition(1).mapInPandas(fitted, "weights binary, bias double").first()
    if row is None:
        return fit([], [])
    return ToxicityModel(np.frombuffer(row["weights"], "<f4").astype(float), row["bias"])


def toxicity_of(model: ToxicityModel):
    """A column function that scores texts with ``model``."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row (0 to 1); NULL and blank texts score 0."""
    return docs.select("doc_id", toxicity_of(model)(F.coalesce("text", F.lit(""))).alias("score"))


def toxic_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The sentences to blame: ``doc_id``, ``start``, ``end`` (code points), ``score`` and ``sentence``."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (doc, start, end, float(p), text[start:end].strip())
                for doc, text in zip(batch["doc_id"], batch["text"])
                for (start, end), p in zip(*model.sentence_scores(text))
                if p >= threshold
            ]
            yield pd.DataFrame(found, columns=["doc_id", "start", "end", "score", "sentence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        locate, f"doc_id {kind}, start long, end long, score double, sentence string"
    )


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labels of the documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return train(docs.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, whether its label was held out, and the verdict at 0.3."""
    docs = read_columns(spark, root, "documents", "doc_id", "text")
    model = trained_on(docs, read_columns(spark, root, "labels", "doc_id", "toxic"))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
