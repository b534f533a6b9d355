"""The run ledger: the guard against a second run, run entries and views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date, on_day

SUCCESS = "SUCCESS"
FAIL = "FAIL"
SETTLED_REMARK = "Successfully Settled"
BLOCKED_REMARK = "Already settled earlier today"


def _calendar(spark, first: dt.date | str, last: dt.date | str, name: str) -> DataFrame:
    return spark.sql(
        f"SELECT explode(sequence(DATE'{as_date(first)}', DATE'{as_date(last)}', INTERVAL 1 DAY)) AS {name}"
    )


def successes_on(runs: DataFrame, run_date: dt.date | str) -> int:
    """Successful runs that *ended* on ``run_date``; one blocks settlement that day."""
    return runs.filter(
        (F.col("outcome") == SUCCESS) & on_day(F.col("run_end"), run_date)
    ).count()


def run_guard(runs: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Per calendar date, the successful runs that ended that day and whether they block."""
    ended = (
        runs.filter((F.col("outcome") == SUCCESS) & F.col("run_end").isNotNull())
        .groupBy(F.to_date("run_end").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("successes"))
    )
    days = _calendar(runs.sparkSession, first, last, "run_date")
    return (
        days.join(ended, "run_date", "left")
        .select("run_date", F.coalesce("successes", F.lit(0)).cast("long").alias("successes"))
        .withColumn("blocked", F.col("successes") >= 1)
    )


def guard_and_next_id(runs: DataFrame, run_date: dt.date | str) -> tuple[int, int]:
    """Successful runs that ended on ``run_date`` and the next run id, in one pass."""
    row = runs.agg(
        F.count(F.when((F.col("outcome") == SUCCESS) & on_day(F.col("run_end"), run_date), 1)).alias("ok"),
        F.max("run_id").alias("last"),
    ).collect()[0]
    return int(row["ok"]), int(row["last"] or 0) + 1


def ledger_entry(
    run_id: int, now: dt.datetime, finished: dt.datetime | None, blocked: bool
) -> dict:
    """The row a settlement attempt leaves in the ledger once it has finished."""
    if blocked:
        return {"run_id": run_id, "run_start": now, "run_end": now, "outcome": FAIL, "remarks": BLOCKED_REMARK}
    return {
        "run_id": run_id,
        "run_start": now,
        "run_end": max(finished or now, now),
        "outcome": SUCCESS,
        "remarks": SETTLED_REMARK,
    }


def last_run_end(runs: DataFrame) -> DataFrame:
    """Latest end time of any run, whatever its outcome; NULL when none."""
    return runs.agg(F.max("run_end").alias("last_end"))


def open_runs(runs: DataFrame) -> DataFrame:
    """Runs that started and never finished."""
    return runs.filter(F.col("run_end").isNull()).select("run_id", "run_start", "outcome", "remarks")


def run_history_by_day(runs: DataFrame) -> DataFrame:
    """Attempts, successes, failures and open runs per day of run start."""
    return runs.groupBy(F.to_date("run_start").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("outcome") == SUCCESS, 1)).alias("successes"),
        F.count(F.when(F.col("outcome") == FAIL, 1)).alias("failures"),
        F.count(F.when(F.col("run_end").isNull(), 1)).alias("open_runs"),
        F.min("run_start").alias("first_start"),
        F.max("run_end").alias("last_end"),
    )


def missed_settlement_days(runs: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Days with no successful run ending on them, and the attempts started that day."""
    ok_days = (
        runs.filter((F.col("outcome") == SUCCESS) & F.col("run_end").isNotNull())
        .select(F.to_date("run_end").alias("missed_day"))
        .distinct()
    )
    attempts = runs.groupBy(F.to_date("run_start").alias("missed_day")).agg(
        F.count(F.lit(1)).alias("attempts")
    )
    days = _calendar(runs.sparkSession, first, last, "missed_day")
    return (
        days.join(ok_days, "missed_day", "left_anti")
        .join(attempts, "missed_day", "left")
        .select("missed_day", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )
