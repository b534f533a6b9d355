"""Streaming ingest: keep the transactions table current from the feed stream.

Each micro-batch appends its rows whose number is NULL or not loaded yet.
Which download day of a number counts is only decided when the rows are read:
of all rows streamed so far, those of the number's earliest day. The result is
that of taking in one download day after another, whatever files the days are
spread over and in whatever order these arrive. Rows are never dropped for
being late.

A micro-batch is published through the store's commit log under an id
derived from the batch id, and a batch already published is skipped, so a
restart from the checkpoint never appends a batch twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.operators.ingest import first_download_day
from tapsettle.session import configure
from tapsettle.sources.schemas import FEED_COLUMNS, TRANSACTION_COLUMNS
from tapsettle.sources.store import STREAM_KIND, Attempt, SettlementStore
from tapsettle.streaming.sources import read_stream, run_to_end

def new_stream_rows(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of a micro-batch whose number is NULL or missing from ``loaded``."""
    numbers = loaded.select("transaction_nr").filter(F.col("transaction_nr").isNotNull()).distinct()
    fresh = batch.filter(F.col("transaction_nr").isNotNull()).join(numbers, "transaction_nr", "left_anti")
    rows = fresh.unionByName(batch.filter(F.col("transaction_nr").isNull())).select(*FEED_COLUMNS)
    return rows.withColumn("lodge_ref", F.lit(None).cast("string")).select(*TRANSACTION_COLUMNS)


def _batch_prefix(batch_id: int) -> str:
    return f"stream-{batch_id:012d}-"


def _attempt(store: SettlementStore, attempt_id: str) -> Attempt:
    return Attempt(attempt_id, os.path.join(store.work_root, "attempts", attempt_id), STREAM_KIND)


def ingest_batches(store: SettlementStore):
    """A ``foreachBatch`` function appending each micro-batch to ``store``.

    Every execution of a batch writes into a new attempt folder; a batch whose
    commit row already exists is skipped.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        prefix = _batch_prefix(batch_id)
        if any(r["attempt_id"].startswith(prefix) for r in store.commit_log()):
            return
        attempt = _attempt(store, prefix + uuid.uuid4().hex)
        rows = new_stream_rows(batch, store.transactions(streamed=False))
        store.write_stage(attempt, "ingested", rows)
        store.publish(attempt, writes_open=False)

    return process


def streamed_rows(store: SettlementStore) -> DataFrame:
    """Every row the stream has appended so far."""
    attempts = [_attempt(store, r["attempt_id"]) for r in store.commit_log() if r["kind"] == STREAM_KIND]
    return first_download_day(store.read_ingested(*attempts))


def streaming_feed_ingest(spark: SparkSession, root: str, store: SettlementStore | None = None) -> DataFrame:
    """Stream the feed into a store over ``root`` and return the rows appended."""
    configure(spark)
    store = store or SettlementStore.fresh(spark, root)
    writer = read_stream(spark, root, "txn_feed").writeStream.foreachBatch(ingest_batches(store))
    run_to_end(writer, os.path.join(store.work_root, "checkpoints", "feed_ingest"))
    return streamed_rows(store)


STREAMING_FEED_INGEST_SQL = """
SELECT *, NULL::VARCHAR AS lodge_ref FROM txn_feed
WHERE transaction_nr IS NULL
   OR transaction_nr NOT IN (SELECT transaction_nr FROM loaded_txns WHERE transaction_nr IS NOT NULL)
   AND coalesce(download_ts::DATE, DATE '9999-12-31') =
       (SELECT min(coalesce(f2.download_ts::DATE, DATE '9999-12-31')) FROM txn_feed f2
        WHERE f2.transaction_nr = txn_feed.transaction_nr)
"""

