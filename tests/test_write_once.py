"""Write-once batch outputs: a replayed batch that already completed is skipped."""

from __future__ import annotations

import os

from tapsettle.sources.once import completed, exists, write_batch_once


def test_replayed_batch_is_written_once(spark, scratch):
    folder = os.path.join(scratch, "versions")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    replay = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch_once(first, folder, 7)
    write_batch_once(replay, folder, 7)
    target = os.path.join(folder, "batch=000000000007")
    assert completed(spark, target)
    assert len([d for d in os.listdir(target) if d.startswith("attempt=")]) == 1
    assert sorted(tuple(r) for r in spark.read.parquet(folder).select("k", "v").collect()) == [(1, "a")]


def test_unfinished_write_is_not_taken_as_complete(spark, scratch):
    folder = os.path.join(scratch, "versions", "batch=000000000003", "attempt=x", "_temporary")
    os.makedirs(folder)
    assert exists(spark, os.path.dirname(folder))
    assert not completed(spark, os.path.join(scratch, "versions", "batch=000000000003"))
    write_batch_once(spark.createDataFrame([(5,)], "k int"), os.path.join(scratch, "versions"), 3)
    assert completed(spark, os.path.join(scratch, "versions", "batch=000000000003"))
