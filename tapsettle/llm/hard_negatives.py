"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Vectors are compared by the inner product of their whole-number forms. To
score few of all pairs, every vector is rotated and stored as one-bit codes:
the signs of its coordinates, then the signs of what the codes before leave
over, each with its alignment, which is how far the vector reaches along the
code. A query is cut into bit planes, so that counting common bits gives its
product with a code. What the codes do not cover is bounded by the
Cauchy-Schwarz inequality. That gives an interval that surely holds the
score, and only pairs whose interval reaches the wanted range are scored.

The anchors meet all vectors in tiles: blocks of anchors by shards of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapsettle.llm.tables import read_columns, settled

#: Every so many ids is an anchor.
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 5
#: Whole-number components are floor(SCALE * x).
SCALE = 256
#: One-bit codes of a vector, and bit planes of a query.
CODES = 4
PLANES = 6
#: Vectors in a tile: at least, and at most.
SHARD_ROWS = (2048, 65_536)
BLOCK_ROWS = 32_768
_PAIRS = 1 << 21  # pairs estimated at once
_ROUNDING = 1e-9
#: Longer whole-number vectors could have scores beyond 64 bits.
LONGEST = 1 << 28


@lru_cache(maxsize=2)
def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    rows, width = bits.shape
    room = np.zeros((rows, -(-width // 64) * 64), dtype=bool)
    room[:, :width] = bits
    return np.packbits(room, axis=1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, word), alignments (row, code) and the length of the rest that no code covers."""
    rest = vectors @ _rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        positive = rest >= 0
        alignment = np.abs(rest).mean(axis=1)
        rest = rest - np.where(positive, alignment[:, None], -alignment[:, None])
        codes.append(_packed(positive))
        alignments.append(alignment)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class Tile:
    """One shard's vectors, ready to be searched: ids, labels, whole-number vectors and their codes."""

    def __init__(self, ids, labels, vectors, codes, alignments, rests):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.codes, self.alignments, self.rests = codes, alignments, rests
        self.reach = np.linalg.norm(vectors, axis=1) + rests
        self.balance = 2 * np.bitwise_count(codes).sum(axis=2, dtype=np.int64) - vectors.shape[1]

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated score of every query (row) with every vector, and how far the true one can be from it."""
        turned = queries @ _rotation(queries.shape[1])
        low = turned.min(axis=1)
        step = np.maximum((turned.max(axis=1) - low) / (2**PLANES - 1), 1e-300)
        steps = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
        missed = np.linalg.norm(turned - low[:, None] - step[:, None] * steps, axis=1)
        planes = [_packed(steps >> plane & 1 == 1) for plane in range(PLANES)]
        estimate = np.zeros((len(queries), len(self.ids)))
        for code in range(CODES):
            common = np.zeros(estimate.shape, dtype=np.int64)
            for plane, words in enumerate(planes):
                for word in range(words.shape[1]):
                    common += np.bitwise_count(words[:, word, None] & self.codes[None, :, code, word]).astype(np.int64) << plane
            product = step[:, None] * (2 * common - steps.sum(axis=1)[:, None]) + low[:, None] * self.balance[:, code]
            estimate += self.alignments[:, code] * product
        length = np.linalg.norm(queries, axis=1)
        return estimate, np.outer(length, self.rests) + np.outer(missed + _ROUNDING * length, self.reach)

    def scored(self, queries: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector row and exact score of the ``wanted`` pairs."""
        at, other = np.nonzero(wanted)
        scores = np.empty(len(at), dtype=np.int64)
        for start in range(0, len(at), 1 << 18):
            part = slice(start, start + (1 << 18))
            scores[part] = np.einsum("ij,ij->i", queries[at[part]], self.vectors[other[part]])
        return at, other, scores

    def firsts(self, at: np.ndarray, other: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Which of the scored pairs are their query's first ``most``: highest scores, ties by smaller id."""
        order = np.lexsort((self.ids[other], -scores, at))
        starts = np.searchsorted(at[order], at[order])
        return order[np.arange(len(order)) - starts < most]


def _matrix(column: pa.ChunkedArray, kind) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _tile(rows: pa.Table) -> Tile:
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), dtype=np.uint64).reshape(len(rows), CODES, -1)
    return Tile(
        rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], np.int64),
        codes, _matrix(rows["alignments"], np.float64), rows["rest"].to_numpy(),
    )


def _chunks(anchors: pa.Table, tile: Tile) -> Iterator[pa.Table]:
    step = max(1, _PAIRS // len(tile.ids))
    for start in range(0, len(anchors), step):
        yield anchors.slice(start, step)


def find_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """A shard's best vectors with the label of each anchor."""
    found = {"anchor_id": [], "positive_id": [], "score": []}
    tile = _tile(rows) if len(rows) and len(anchors) else None
    for part in _chunks(anchors, tile) if tile else ():
        ids, queries = part["vec_id"].to_numpy(), _matrix(part["vector"], np.int64)
        allowed = (part["label"].to_numpy()[:, None] == tile.labels) & (ids[:, None] != tile.ids)
        estimate, margin = tile.intervals(queries)
        # The exact scores of the best estimates are a floor for the rest.
        most = min(POSITIVES, len(tile.ids))
        likely = np.argpartition(np.where(allowed, -estimate, np.inf), most - 1, axis=1)[:, :most]
        floor = np.einsum("qd,qkd->qk", queries, tile.vectors[likely]).min(axis=1).astype(float)
        enough = np.take_along_axis(allowed, likely, axis=1).all(axis=1) & (most == POSITIVES)
        floor = np.where(enough, floor, -np.inf)
        at, other, scores = tile.scored(queries, allowed & (estimate + margin >= floor[:, None]))
        best = tile.firsts(at, other, scores, POSITIVES)
        for name, values in zip(found, (ids[at[best]], tile.ids[other[best]], scores[best])):
            found[name].append(values)
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})


def find_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """A shard's first vectors of another label that score between 80 % and all of each positive's score."""
    found = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
    tile = _tile(rows) if len(rows) and len(anchors) else None
    for part in _chunks(anchors, tile) if tile else ():
        ids, queries = part["vec_id"].to_numpy(), _matrix(part["vector"], np.int64)
        positives = part["positives"].to_pylist()
        lowest = np.array([min(p["score"] for p in ps) for ps in positives])
        highest = np.array([max(p["score"] for p in ps) for ps in positives])
        estimate, margin = tile.intervals(queries)
        wanted = part["label"].to_numpy()[:, None] != tile.labels
        wanted &= (estimate + margin >= 0.8 * lowest[:, None]) & (estimate - margin <= highest[:, None])
        at, other, scores = tile.scored(queries, wanted)
        for place in range(POSITIVES):
            has = np.array([len(ps) > place for ps in positives])
            positive = np.array([ps[place]["positive_id"] if len(ps) > place else 0 for ps in positives])
            limit = np.array([ps[place]["score"] if len(ps) > place else 0 for ps in positives])
            inside = np.flatnonzero(has[at] & (80 * limit[at] <= 100 * scores) & (scores <= limit[at]))
            best = inside[tile.firsts(at[inside], other[inside], scores[inside], NEGATIVES)]
            one = at[best]
            for name, values in zip(found, (ids[one], positive[one], limit[one], tile.ids[other[best]], scores[best])):
                found[name].append(values)
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})


def coded_vectors(vectors: DataFrame, label: Column) -> DataFrame:
    """One row per usable ``vec_id``: label, whole-number vector, codes, alignments and uncovered length."""
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    usable = (
        vectors.select("vec_id", label.cast("long").alias("label"), doubles.alias("vector"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)) < LONGEST / SCALE - 1)
        .groupBy("vec_id")
        .agg(F.min(F.struct("vector", "label")).alias("first"))
        .select("vec_id", "first.label", F.transform("first.vector", lambda x: F.floor(x * SCALE).cast("int")).alias("vector"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for width in np.unique(lengths):
                part = rows.filter(pa.array(lengths == width))
                codes, alignments, rests = one_bit_codes(_matrix(part["vector"], np.float64))
                part = part.append_column("codes", pa.array([c.tobytes() for c in codes], pa.binary()))
                part = part.append_column("alignments", pa.array(list(alignments), pa.list_(pa.float64())))
                yield from part.append_column("rest", pa.array(rests)).combine_chunks().to_batches()

    return usable.mapInArrow(
        encode, "vec_id long, label long, vector array<int>, codes binary, alignments array<double>, rest double"
    )


def hard_negatives(vectors: DataFrame, anchor_step: int = ANCHOR_STEP, label: Column | None = None) -> DataFrame:
    """First negatives of every positive of the anchors, the rows whose ``vec_id`` is divisible by ``anchor_step``.

    Takes ``vec_id``, ``label`` and ``embedding``. Components become
    ``floor(256 * x)`` and a score is the inner product of these. Higher
    scores come first, ties by smaller ``vec_id``. An anchor's positives are
    its first five other rows of the same label. For each of them, the first
    five rows of another label that score at least 80 % and at most all of the
    positive's score are returned, with ``rank`` from 1.

    Rows without id or label, and with a missing, empty or not finite vector,
    take no part, nor do vectors longer than about a million. An id given
    several times keeps the smallest of its vectors in array order. Vectors of
    different widths never meet. An empty table gives an empty result.
    """
    rows = settled(coded_vectors(vectors, F.col("label") if label is None else label).withColumn("width", F.size("vector")))
    is_anchor = F.col("vec_id") % anchor_step == 0
    known = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    least, most = SHARD_ROWS
    shards = max(1, -(-known["rows"] // most), min(64, -(-known["rows"] // least)))
    blocks = max(1, -(-known["anchors"] // BLOCK_ROWS))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def copied(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    tile = ["width", "shard", "block"]
    sharded = rows.select("*", dealt(shards).alias("shard"), copied(blocks).alias("block")).groupBy(*tile)
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector", "width", dealt(blocks).alias("block"))

    def met(anchors: DataFrame, find, schema: str) -> DataFrame:
        # The anchors come from the same rows; without names of their own, Spark drops their columns when results are only counted.
        own = anchors.select(*(F.col(name).alias(name) for name in anchors.columns), copied(shards).alias("shard"))
        return sharded.cogroup(own.groupBy(*tile)).applyInArrow(find, schema)

    def ranked(found: DataFrame, by: list[str], score: str, other: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    positives = ranked(
        met(anchors, find_positives, "anchor_id long, positive_id long, score long"),
        ["anchor_id"], "score", "positive_id", POSITIVES,
    )
    of_anchor = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    paired = settled(anchors.join(of_anchor, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    negatives = met(
        paired, find_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return ranked(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives among all vectors; every seventh id takes the label after its own, so that labels are partly wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_columns(spark, root, "embeddings", "vec_id", "label", "embedding"), label=label)


MINED_NEGATIVES_SQL = """
WITH v AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS q
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT a.vec_id AS anchor_id, b.vec_id AS other, a.label = b.label AS same,
         list_inner_product(a.q, b.q)::BIGINT AS score
  FROM v a JOIN v b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id AND len(a.q) = len(b.q)),
p AS (
  SELECT anchor_id, other AS positive_id, score AS positive_score FROM s WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other) <= 5)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, other)::INT AS rank,
       other AS negative_id, positive_score, score AS negative_score
FROM p JOIN s USING (anchor_id)
WHERE NOT same AND 80 * positive_score <= 100 * score AND score <= positive_score
QUALIFY rank <= 5
"""
