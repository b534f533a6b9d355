"""Live takings per terminal-hour and per merchant-day from the feed stream.

A streaming aggregation without a watermark keeps every group in the state
store, so a late row updates its window whenever it arrives. In update mode
each micro-batch emits only the groups it changed; they are written as that
batch's version, and the current result is the latest version of each group.
The output grows with the groups changed per batch, not with the feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.operators.attribution import settlement_owners
from tapsettle.session import configure, new_work_folder
from tapsettle.sources.once import write_batch_once
from tapsettle.sources.schemas import MONEY
from tapsettle.sources.tables import Tables
from tapsettle.streaming.sources import read_stream, run_to_end


def _versioned_sink(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("_version", F.lit(batch_id).cast("long")), folder, batch_id)

    return write


def latest_versions(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest emitted value of each group across all written batches."""
    rows = spark.read.parquet(folder).drop("batch", "attempt")
    newest = F.max_by(F.struct(*values), F.col("_version"))
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def hourly_takings_stream(feed: DataFrame) -> DataFrame:
    """Rows and amount per terminal and whole clock hour of the tap."""
    return (
        feed.filter(F.col("transaction_ts").isNotNull())
        .groupBy("terminal_id", F.date_trunc("hour", F.col("transaction_ts")).cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(MONEY).alias("amount_total"))
    )


def daily_takings_stream(feed: DataFrame) -> DataFrame:
    """Rows and amount per terminal and tap date."""
    return (
        feed.where("transaction_ts IS NOT NULL AND terminal_id IS NOT NULL")
        .groupBy("terminal_id", F.to_date("transaction_ts").alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(MONEY).alias("amount_total"))
    )


def _run(spark: SparkSession, aggregated: DataFrame, work: str) -> str:
    out = os.path.join(work, "versions")
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_versioned_sink(out))
    run_to_end(writer, os.path.join(work, "checkpoint"))
    return out


def streaming_hourly_takings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    configure(spark)
    work = work or new_work_folder(spark, "hourly-takings")
    out = _run(spark, hourly_takings_stream(read_stream(spark, root, "txn_feed")), work)
    return latest_versions(spark, out, ["terminal_id", "window_start"], ["rows", "amount_total"])


STREAMING_HOURLY_TAKINGS_SQL = """
SELECT terminal_id, date_trunc('hour', transaction_ts) AS window_start, count(*) AS rows,
       sum(amount)::DECIMAL(18,2) AS amount_total
FROM txn_feed WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
"""


def streaming_merchant_takings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Takings per merchant and tap date.

    The stream sums by terminal, so a busy one costs a row per task; terminals
    meet their owners when the sums are read, by the master data of that time.
    """
    configure(spark)
    t = Tables(spark, root)
    work = work or new_work_folder(spark, "merchant-takings")
    out = _run(spark, daily_takings_stream(read_stream(spark, root, "txn_feed")), work)
    owners = settlement_owners(t.terminals, t.merchants).select("terminal_id", "merchant_id")
    summed = latest_versions(spark, out, ["terminal_id", "tx_date"], ["rows", "amount_total"])
    return summed.join(owners, "terminal_id").groupBy("merchant_id", "tx_date").agg(
        F.sum("rows").alias("rows"), F.sum("amount_total").cast(MONEY).alias("amount_total")
    )


STREAMING_MERCHANT_TAKINGS_SQL = """
SELECT o.merchant_id, x.transaction_ts::DATE AS tx_date, count(*) AS rows, sum(x.amount)::DECIMAL(18,2) AS amount_total
FROM txn_feed x JOIN terminals t ON x.terminal_id = t.terminal_id JOIN merchants o ON t.merchant_id = o.merchant_id
WHERE x.transaction_ts IS NOT NULL GROUP BY 1, 2
"""
