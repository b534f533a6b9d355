"""Mined negatives against a brute-force join, and intervals that hold every score."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapsettle.llm import hard_negatives as mining

VECTORS = "vec_id long, label int, embedding array<float>, score string, rank string, width string"


def clustered(n: int, width: int, seed: int) -> np.ndarray:
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, width))
    return centres[random.integers(0, 4, n)] + 0.7 * random.normal(size=(n, width))


@pytest.mark.parametrize("width", [1, 3, 64, 100])
def test_intervals_hold_every_score(width):
    vectors = np.floor(256 * clustered(200, width, width)).astype(np.int64)
    vectors[:3] = 0
    codes = mining.one_bit_codes(vectors.astype(float))
    tile = mining.Tile(np.arange(200), np.zeros(200), vectors, *codes)
    estimate, margin = tile.intervals(vectors[:50])
    exact = vectors[:50] @ vectors.T
    assert (np.abs(estimate - exact) <= margin + 1e-6).all()


def test_intervals_rule_out_most_distant_pairs():
    vectors = np.floor(256 * clustered(2000, 64, 1)).astype(np.int64)
    tile = mining.Tile(np.arange(2000), np.zeros(2000), vectors, *mining.one_bit_codes(vectors.astype(float)))
    estimate, margin = tile.intervals(vectors[:20])
    highest = (vectors[:20] @ vectors.T).max(axis=1)
    assert (estimate + margin >= 0.8 * highest[:, None]).mean() < 0.3


def brute_force(vectors: pd.DataFrame) -> list:
    con = duckdb.connect()
    con.register("embeddings", vectors)
    return con.execute(f"SELECT * FROM ({mining.MINED_NEGATIVES_SQL}) ORDER BY 1, 5 DESC, 2, 3").fetchall()


def mined(spark, folder, vectors: pd.DataFrame) -> list:
    spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    found = mining.mined_negatives(spark, folder).orderBy("anchor_id", F.desc("positive_score"), "positive_id", "rank")
    return [tuple(row) for row in found.collect()]


@pytest.mark.parametrize("shard_rows", [(2048, 65_536), (40, 100)])
def test_equals_brute_force_with_ties_and_copies(spark, scratch, monkeypatch, shard_rows):
    monkeypatch.setattr(mining, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(mining, "BLOCK_ROWS", 3)
    vectors = clustered(900, 8, 2).astype(np.float32)
    vectors[100:300] = vectors[100]  # one very common vector
    table = pd.DataFrame({"vec_id": np.arange(900), "label": np.arange(900) // 3 % 4, "embedding": vectors.tolist()})
    assert mined(spark, scratch, table) == brute_force(table)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, 1, [1.0, 0.0], "x", "x", "x"), (1, 1, [1.0, 0.5], None, None, None), (2, 2, [0.9, 0.0], "x", "x", "x"),
        (2, 2, [0.9, 0.0], "x", "x", "x"), (3, None, [1.0, 0.0], "x", "x", "x"), (4, 2, None, "x", "x", "x"),
        (5, 2, [], "x", "x", "x"), (6, 2, [nan, 1.0], "x", "x", "x"), (7, 2, [inf, 1.0], "x", "x", "x"),
        (8, 2, [None, 1.0], "x", "x", "x"), (None, 2, [1.0, 0.0], "x", "x", "x"), (9, 2, [1.0], "x", "x", "x"),
        (10, 2, [3e38, 0.0], "x", "x", "x"), (11, 2, [0.5, 0.0], "x", "x", "x"),
    ]
    found = mining.hard_negatives(spark.createDataFrame(rows, VECTORS)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)]
    assert mining.hard_negatives(spark.createDataFrame([], VECTORS)).collect() == []


def test_results_can_be_counted_without_reading_them(spark):
    rows = [(i, i % 2, [1.0, i / 1000]) for i in range(0, 300, 10)]
    found = mining.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    assert found.count() == len(found.collect())
