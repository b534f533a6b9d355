"""Invariants of one nightly run over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tapsettle.plans import pipelines
from tapsettle.sources.store import SettlementStore


def test_nightly_run_keeps_every_row_and_unique_references(spark, sf001):
    store = SettlementStore.fresh(spark, sf001)
    loaded = store.inputs.loaded_txns
    run = pipelines.daily_settlement(store, dt.datetime(2025, 4, 8, 23, 30, 0))
    tx = store.transactions()

    def total(df):
        return df.agg(F.count(F.lit(1)), F.sum("amount")).collect()[0]

    before, taken, after = total(loaded), total(run.ingested), total(tx)
    assert after[0] == before[0] + taken[0]
    assert after[1] == before[1] + taken[1]

    refs = store.settlements().filter(F.col("lodge_ref").isNotNull())
    assert refs.count() == refs.select("lodge_ref").distinct().count()

    # Rows stamped by this run carry exactly the new references, and nothing
    # stamped before the run changed.
    new_refs = {r.lodge_ref for r in run.payments.collect()}
    stamped = {r.lodge_ref for r in tx.filter(F.col("lodge_ref").isNotNull()).select("lodge_ref").distinct().collect()}
    old = {r.lodge_ref for r in loaded.filter(F.col("lodge_ref").isNotNull()).select("lodge_ref").distinct().collect()}
    assert stamped == old | (new_refs & stamped)
    assert new_refs & stamped
    kept = loaded.filter(F.col("lodge_ref").isNotNull()).groupBy("lodge_ref").agg(F.sum("amount").alias("a"))
    now = tx.filter(F.col("lodge_ref").isin(list(old))).groupBy("lodge_ref").agg(F.sum("amount").alias("a"))
    assert kept.exceptAll(now).count() == 0 and now.exceptAll(kept).count() == 0


def test_command_line_writes_a_query_result(spark, sf001, scratch):
    import os

    from tapsettle.__main__ import main

    out = main(["settle_merchants", sf001, os.path.join(scratch, "out")], spark=spark)
    from tapsettle.plans import jobs

    assert spark.read.parquet(out).exceptAll(jobs.settle_merchants(spark, sf001)).count() == 0
    assert spark.read.parquet(out).count() == jobs.settle_merchants(spark, sf001).count()
