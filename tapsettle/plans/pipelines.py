"""The settlement jobs that change state: ingest, daily settlement and variants.

Each job works on a :class:`~tapsettle.sources.store.SettlementStore`. Every
stage is written to the attempt's folder and read back before the next stage
(an anti join re-evaluated after its own append would otherwise see its own
output), and the attempt is published by one commit row at the very end.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date, month_start, ntz
from tapsettle.operators import ledger
from tapsettle.operators.ingest import new_feed_rows, new_feed_rows_for_date
from tapsettle.operators.settle import (
    COUNTER_WIDTH,
    SettlementConfigError,
    assign_lodge_refs,
    highest_counter,
    merchant_totals,
    run_minimum,
    settle_merchants,
    stamp_map,
    stamp_transactions,
)
from tapsettle.session import shared_work_dir
from tapsettle.sources.schemas import MONEY, SETTLEMENTS
from tapsettle.sources.store import Attempt, SettlementStore, whole_seconds

#: Fixed minimum and counter width of the month-to-date settlement variant.
MONTH_TO_DATE_MINIMUM = "7.75"
MONTH_TO_DATE_COUNTER_WIDTH = 10

#: Called with a stage name after each stage; raising there stops the run.
StageHook = Callable[[str], None]


class RunStopped(RuntimeError):
    """A settlement attempt was stopped before it was published."""


@dataclass(frozen=True)
class RunResult:
    """What a settlement attempt published."""

    ledger_entry: dict | None
    payments: DataFrame
    ingested: DataFrame


def _noop(stage: str) -> None:
    return None


def ingest(store: SettlementStore, attempt: Attempt, day: dt.date | str | None = None) -> DataFrame:
    """Write the feed rows not yet loaded to the attempt, and read them back."""
    feed = store.inputs.strict("txn_feed")
    loaded = store.loaded_numbers()
    rows = new_feed_rows(feed, loaded) if day is None else new_feed_rows_for_date(feed, loaded, day)
    store.write_stage(attempt, "ingested", rows)
    return store.read_ingested(attempt)


def feed_ingest(store: SettlementStore, day: dt.date | str | None = None) -> DataFrame:
    """Append new feed rows (optionally of one tap date) and publish them."""
    attempt = store.new_attempt("ingest")
    rows = ingest(store, attempt, day)
    store.publish(attempt, writes_open=False)
    return rows


def _settle_open_rows(
    store: SettlementStore,
    attempt: Attempt,
    open_rows: DataFrame,
    payments: DataFrame,
    eligible: Column | None,
) -> None:
    """Stamp paid merchants' open rows and write the new settled/open split."""
    inputs = store.inputs
    stamps = stamp_map(payments, inputs.terminals, inputs.merchants)
    stamped = stamp_transactions(open_rows, stamps, eligible)
    split = stamped.withColumn(
        "row_state", F.when(F.col("lodge_ref").isNull(), "open").otherwise("settled")
    )
    store.write_stage(attempt, "rows", split, partition_by="row_state")


def daily_settlement(
    store: SettlementStore,
    now: dt.datetime,
    on_stage: StageHook = _noop,
    minimum: Decimal | None = None,
) -> RunResult:
    """Once-a-day settlement.

    ``minimum`` replaces the configured payout minimum of the day.

    Always takes in new feed rows first. If a successful run already ended
    on ``now``'s date the attempt is published as a blocked ``FAIL`` entry.
    Otherwise every merchant whose unsettled total is strictly above the
    minimum (0 on a month's last day, else ``DMIN``) is paid, payments are
    numbered after the highest counter in use, the merchant's unsettled rows
    are stamped with its lowest new reference, and the ``SUCCESS`` entry is
    appended last, publishing everything at once.
    """
    started = time.monotonic()
    now = whole_seconds(now)
    run_date = now.date()
    attempt = store.new_attempt("daily_settlement")
    ingested = ingest(store, attempt)
    on_stage("ingested")

    successes, run_id = ledger.guard_and_next_id(store.run_ledger(), run_date)
    if successes >= 1:
        entry = ledger.ledger_entry(run_id, now, None, blocked=True)
        store.publish(attempt, writes_open=False, ledger=entry)
        empty = store.spark.createDataFrame([], SETTLEMENTS)
        return RunResult(entry, empty, ingested)

    inputs = store.inputs
    try:
        minimum = run_minimum(inputs.settle_params, run_date) if minimum is None else minimum
    except SettlementConfigError:
        # The rows taken in stay taken in, as when a run stops on its settings.
        store.publish(attempt, writes_open=False)
        raise
    open_rows = store.open_transactions().unionByName(ingested)
    due = settle_merchants(open_rows, inputs.terminals, inputs.merchants, minimum)
    payments = assign_lodge_refs(due, run_date, highest_counter(store.settlements(ever=True)))
    store.write_stage(attempt, "settlements", payments)
    payments = store.read_settlements(attempt)
    on_stage("settlements")

    _settle_open_rows(store, attempt, open_rows, payments, None)
    on_stage("stamped")

    finished = now + dt.timedelta(seconds=int(time.monotonic() - started) + 1)
    entry = ledger.ledger_entry(run_id, now, finished, blocked=False)
    store.publish(attempt, writes_open=True, ledger=entry)
    store.merge_runs()
    return RunResult(entry, payments, ingested)


def month_to_date_settlement(store: SettlementStore, run_date: dt.date | str) -> RunResult:
    """Variant settlement: unsettled current-month takings above a fixed 7.75.

    Takes in new feed rows, then counts (and stamps) only unsettled rows
    dated on or after the first of the run's month; older rows stay open.
    References carry a ten-digit counter continuing the seven-digit series.
    The run ledger is neither consulted nor written.
    """
    from decimal import Decimal

    d = as_date(run_date)
    attempt = store.new_attempt("month_to_date_settlement")
    ingested = ingest(store, attempt)
    inputs = store.inputs
    open_rows = store.open_transactions().unionByName(ingested)
    in_month = F.col("transaction_ts") >= ntz(month_start(d))
    due = settle_merchants(
        open_rows.filter(in_month), inputs.terminals, inputs.merchants, Decimal(MONTH_TO_DATE_MINIMUM)
    )
    last = highest_counter(store.settlements(ever=True), last_digits=COUNTER_WIDTH)
    payments = assign_lodge_refs(due, d, last, width=MONTH_TO_DATE_COUNTER_WIDTH)
    store.write_stage(attempt, "settlements", payments)
    payments = store.read_settlements(attempt)
    _settle_open_rows(store, attempt, open_rows, payments, F.coalesce(in_month, F.lit(False)))
    store.publish(attempt, writes_open=True)
    return RunResult(None, payments, ingested)


def published_payments(store: SettlementStore, settle_date: dt.date | str) -> DataFrame:
    """Payments visible in the store for one settlement date."""
    return store.settlements().filter(F.col("settle_date") == F.lit(as_date(settle_date)))


def settle_with_restart(
    store: SettlementStore, now: dt.datetime, stop_after: str = "settlements"
) -> DataFrame:
    """Run the daily settlement, stopping it after ``stop_after``, restart it, run it again.

    The stopped attempt is never published, so the restart pays exactly what
    one uninterrupted run pays, and the third run is blocked.
    """

    def stop(stage: str) -> None:
        if stage == stop_after:
            raise RunStopped(f"stopped after {stage}")

    try:
        daily_settlement(store, now, on_stage=stop)
    except RunStopped:
        pass
    daily_settlement(store, now)
    daily_settlement(store, now)
    return published_payments(store, now.date())


def resettle_rejected(
    store: SettlementStore, rejected: dt.date | str, now: dt.datetime, on_stage: StageHook = _noop
) -> DataFrame:
    """Withdraw a day's payments, which the bank rejected, and pay their transactions in ``now``'s settlement.

    Returns the payments of the run with ``repaid_amount``, the part that comes
    from freed transactions. The withdrawal is published before the run: if the
    run stops, or is blocked, the transactions stay open, and calling this again
    goes on from there.
    """
    store.withdraw_payments(as_date(rejected))
    on_stage("withdrawn")
    freed = store.freed_transactions().withColumn("lodge_ref", F.lit(None).cast("string"))
    payments = daily_settlement(store, now, on_stage).payments
    repaid = merchant_totals(freed, store.inputs.terminals, store.inputs.merchants).select(
        F.col("merchant_id").alias("owner"), F.col("merchant_name").alias("owner_name"), F.col("total_amount").alias("repaid")
    )
    same = (F.col("merchant_id") == F.col("owner")) & F.col("merchant_name").eqNullSafe(F.col("owner_name"))
    return payments.join(repaid, same, "left").select(
        *payments.columns, F.coalesce("repaid", F.lit(0)).cast(MONEY).alias("repaid_amount")
    )


def banking_files(
    store: SettlementStore,
    out_dir: str,
    day: dt.date | str,
    dispatch: dt.date | str | None = None,
    compat: bool = True,
) -> dict[str, str]:
    """Write the bank payment file and the printed summary for one settlement date.

    Reads the store's published payments and changes no table. The joined
    payments are materialised once and shared by both files. Returns the
    paths written.
    """
    from tapsettle.operators import reports
    from tapsettle.sources.files import write_text_file

    d = as_date(day)
    shared_work_dir(store.spark)
    payments = reports.settlements_for_date(store.settlements(), store.inputs.merchants, d).checkpoint(eager=True)
    names = reports.report_file_names(d)
    bank = reports.ordered_lines(reports.deskbank_file_lines(payments, d, compat))
    report = reports.ordered_lines(
        reports.summary_report_lines(payments, store.inputs.payer_org, d, as_date(dispatch or d), compat)
    )
    return {
        "bank_file": write_text_file(bank, f"{out_dir}/{names['bank_file']}"),
        "report": write_text_file(report, f"{out_dir}/{names['report']}"),
    }
