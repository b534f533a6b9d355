"""The card balance audit as a stream over the transactions table.

Rows arrive in download order, so a late row can land anywhere in its card's
history and change the finding of the row after it. The state holds one entry
for each card and day of the tap: the day's rows in history order. A late row
therefore reads and rewrites its own day and nothing else of the card, and a
busy card's days spread over all tasks.

A day that received rows is emitted anew with the findings inside it, its first
row and its last balance. The current findings are those of every day's
latest version, plus the checks of each day's first row against the last
balance of the card's day before, made when reading: a window over one row for
each card and day. All of it is column expressions; no Python runs on the rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapsettle.operators.audit import NO_BALANCE
from tapsettle.session import configure, new_work_folder
from tapsettle.sources.once import write_batch_once
from tapsettle.streaming.sources import read_stream, run_to_end

#: Columns that order a card's history, NULLs last in each; True for falling values.
_ORDER = {
    "transaction_ts": False,
    "transaction_nr": False,
    "card_old_value": True,
    "card_new_value": True,
    "amount": False,
    "terminal_id": False,
    "download_ts": False,
}
_DETAILS = ["transaction_nr", "transaction_ts", "card_old_value", "amount", "card_new_value"]


def _entry() -> Column:
    """A row as a struct that sorts in history order."""
    keys = []
    for name, falling in _ORDER.items():
        keys += [F.col(name).isNull().alias(f"no_{name}"), (-F.col(name) if falling else F.col(name)).alias(f"by_{name}")]
    return F.struct(*keys, *[F.col(c) for c in _DETAILS])


def _breaks(row: Column, prev: Column) -> list[Column]:
    """Names of the checks that ``row`` fails after the balance ``prev``, NULL for those it passes."""
    old, amount, new = row["card_old_value"], row["amount"], row["card_new_value"]
    checked = F.coalesce(prev != F.lit(NO_BALANCE), F.lit(False))
    return [
        F.when(checked & (old != prev), F.lit("continuity")),
        F.when(checked & (old - amount != new), F.lit("arithmetic")),
    ]


def _finding(kind: Column, row: Column) -> Column:
    return F.when(kind.isNotNull(), F.struct(kind.alias("finding"), *[row[c].alias(c) for c in _DETAILS]))


def audit_stream(transactions: DataFrame) -> DataFrame:
    """For each card and tap day that received rows: its first row, last balance and inner findings."""
    days = (
        transactions.where("card_id IS NOT NULL")
        .groupBy("card_id", F.to_date("transaction_ts").alias("day"))
        .agg(F.sort_array(F.collect_list(_entry())).alias("history"))
    )
    inner = F.zip_with(
        F.slice("history", F.lit(1), F.size("history") - 1), F.slice("history", F.lit(2), F.size("history")),
        lambda before, row: F.array(*[_finding(kind, row) for kind in _breaks(row, before["card_new_value"])]),
    )
    first, last = F.element_at("history", 1), F.element_at("history", -1)
    return days.select(
        "card_id", "day", F.struct(*[first[c].alias(c) for c in _DETAILS]).alias("first"),
        last["card_new_value"].alias("last_new_value"), F.array_compact(F.flatten(inner)).alias("findings"),
    )


def current_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the latest version of every day, plus the checks between days."""
    rows = spark.read.parquet(folder)
    latest = F.max_by(F.struct("first", "last_new_value", "findings"), "batch").alias("latest")
    days = rows.groupBy("card_id", "day").agg(latest).select("card_id", "day", "latest.*")
    # Rows without a tap time come last in a card's history.
    before = F.lag("last_new_value").over(Window.partitionBy("card_id").orderBy(F.asc_nulls_last("day")))
    linked = days.withColumn("before", before)
    between = F.array(*[_finding(kind, F.col("first")) for kind in _breaks(F.col("first"), F.col("before"))])
    found = linked.select("card_id", F.explode(F.concat("findings", F.array_compact(between))).alias("found"))
    return found.select(
        "found.finding", "found.transaction_nr", "card_id",
        *[f"found.{c}" for c in ("transaction_ts", "card_old_value", "amount", "card_new_value")],
    )


def streaming_balance_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Audit ``loaded_txns`` as a stream; returns the findings over the whole stream.

    Called again with the same ``work`` folder, it goes on from its checkpoint.
    """
    configure(spark)
    work = work or new_work_folder(spark, "balance-audit")
    out = os.path.join(work, "versions")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out, batch_id)

    writer = audit_stream(read_stream(spark, root, "loaded_txns")).writeStream.outputMode("update").foreachBatch(write)
    run_to_end(writer, os.path.join(work, "checkpoint"))
    return current_findings(spark, out)
