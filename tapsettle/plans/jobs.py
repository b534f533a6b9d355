"""The named queries: each reads the tables under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)``; keyword parameters pin the report
date, run clock, card or merchant a query is about. Where a query's result
can be stated in plain SQL, the SQL (DuckDB dialect, over views named like
the tables) sits right after the function as ``<NAME>_SQL`` and the tests
compare the two.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date, ntz
from tapsettle.operators import approx as approx_ops
from tapsettle.operators import accounts, attribution, audit, inspect, ledger, monitoring, quality, reconcile, reports
from tapsettle.operators import ingest as ingest_ops
from tapsettle.operators import replay as replay_ops
from tapsettle.operators import settle as settle_ops
from tapsettle.plans import pipelines
from tapsettle.session import configure, new_work_folder
from tapsettle.sources.files import write_text_file
from tapsettle.sources.once import publish, published
from tapsettle.sources.schemas import SETTLEMENTS
from tapsettle.sources.store import SettlementStore
from tapsettle.sources.tables import Tables

log = logging.getLogger(__name__)

#: Report day of the statement queries and files.
REPORT_DAY = dt.date(2025, 3, 14)
#: Clock of the nightly settlement run.
RUN_CLOCK = dt.datetime(2025, 4, 8, 23, 30, 0)


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def _dmin_or_none(t: Tables):
    try:
        return settle_ops.daily_minimum(t.settle_params)
    except settle_ops.SettlementConfigError:
        return None


# Shared SQL fragments: settlement attribution and card-history order.
_OWNERS = "(SELECT t.terminal_id, m.merchant_id, m.last_name FROM terminals t JOIN merchants m ON t.merchant_id = m.merchant_id)"
_CARD_ORDER = (
    "transaction_ts NULLS LAST, transaction_nr NULLS LAST, card_old_value DESC NULLS LAST, "
    "card_new_value DESC NULLS LAST, amount NULLS LAST, terminal_id NULLS LAST, download_ts NULLS LAST"
)
_DMIN = "(SELECT CASE WHEN count(*) = 1 THEN max(value) END FROM settle_params WHERE parameter_id = 'DMIN')"


# -- transactions and attribution -------------------------------------------


def unsettled_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored transaction no payment has stamped yet, of any age or status."""
    return settle_ops.unsettled(_tables(spark, root).loaded_txns)


UNSETTLED_TRANSACTIONS_SQL = "SELECT * FROM loaded_txns WHERE lodge_ref IS NULL"


def month_to_date_transactions(spark: SparkSession, root: str, run_date: dt.date = dt.date(2025, 3, 20)) -> DataFrame:
    """Transactions tapped on or after the first day of the run date's month (no upper bound)."""
    return inspect.month_to_date_transactions(_tables(spark, root).loaded_txns, run_date)


MONTH_TO_DATE_TRANSACTIONS_SQL = "SELECT * FROM loaded_txns WHERE transaction_ts >= TIMESTAMP '2025-03-01 00:00:00'"


def pending_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Payments that were totalled but never given a lodgement reference."""
    return inspect.pending_settlements(_tables(spark, root).settlement_history)


PENDING_SETTLEMENTS_SQL = "SELECT * FROM settlement_history WHERE lodge_ref IS NULL"


def attribute_to_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction joined to every merchant that owns its terminal, as settlement counts it."""
    t = _tables(spark, root)
    return attribution.attribute_to_merchant(t.loaded_txns, t.terminals, t.merchants)


ATTRIBUTE_TO_MERCHANT_SQL = f"""
SELECT x.transaction_nr, x.terminal_id, x.card_id, x.transaction_ts, x.amount, x.lodge_ref,
       o.merchant_id, o.last_name AS merchant_name
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
"""


def merchant_transactions(spark: SparkSession, root: str, merchant_ids: tuple[int, ...] = (900001,)) -> DataFrame:
    """Transactions taken on any terminal of the given merchants, each listed once."""
    t = _tables(spark, root)
    return attribution.merchant_transactions(t.loaded_txns, t.terminals, t.merchants, list(merchant_ids))


MERCHANT_TRANSACTIONS_SQL = """
SELECT * FROM loaded_txns WHERE terminal_id IN (
  SELECT t.terminal_id FROM terminals t WHERE t.merchant_id IN (900001)
    AND t.merchant_id IN (SELECT merchant_id FROM merchants))
"""


def card_history(spark: SparkSession, root: str, card_id: str = "30000000008800321") -> DataFrame:
    """One card's transactions, numbered oldest first."""
    return inspect.card_history(_tables(spark, root).loaded_txns, card_id)


CARD_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY {_CARD_ORDER}) AS seq, *
FROM loaded_txns WHERE card_id = '30000000008800321'
"""


def transactions_by_card(spark: SparkSession, root: str) -> DataFrame:
    """The whole transactions table numbered by card, then history order, for audit listings."""
    return inspect.transactions_by_card(_tables(spark, root).loaded_txns)


TRANSACTIONS_BY_CARD_SQL = f"""
SELECT row_number() OVER (ORDER BY card_id NULLS LAST, {_CARD_ORDER}) AS seq,
       card_id, transaction_ts, transaction_nr, amount, lodge_ref
FROM loaded_txns
"""


def distinct_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every card id in the transactions table once (NULL included)."""
    return inspect.distinct_cards(_tables(spark, root).loaded_txns)


DISTINCT_CARDS_SQL = "SELECT DISTINCT card_id FROM loaded_txns"


def distinct_card_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of different card ids used."""
    return inspect.distinct_card_count(_tables(spark, root).loaded_txns)


DISTINCT_CARD_COUNT_SQL = "SELECT count(DISTINCT card_id) AS cards FROM loaded_txns"


def card_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per card: transactions, spend, refunds, first and last tap, terminals used and the latest balance."""
    return inspect.card_summary(_tables(spark, root).loaded_txns)


CARD_SUMMARY_SQL = f"""
SELECT card_id, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DECIMAL(18,2) AS spent,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(18,2) AS refunded,
       min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts,
       count(DISTINCT terminal_id) AS terminals,
       last(card_new_value ORDER BY {_CARD_ORDER}) AS last_new_value
FROM loaded_txns WHERE card_id IS NOT NULL GROUP BY card_id
"""


def lodgement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Amount and number of transactions stamped with each lodgement reference."""
    return inspect.lodgement_totals(_tables(spark, root).loaded_txns)


LODGEMENT_TOTALS_SQL = """
SELECT lodge_ref, sum(amount)::DECIMAL(18,2) AS lodged_total, count(*) AS transactions
FROM loaded_txns WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref
"""


def merchant_daily_total(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Each merchant's takings on one tap date, settled or not."""
    t = _tables(spark, root)
    return inspect.merchant_daily_total(t.loaded_txns, t.terminals, t.merchants, day)


MERCHANT_DAILY_TOTAL_SQL = f"""
SELECT o.merchant_id, sum(x.amount)::DECIMAL(18,2) AS day_total, count(*) AS transactions
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
WHERE x.transaction_ts >= TIMESTAMP '2025-03-14' AND x.transaction_ts < TIMESTAMP '2025-03-15'
GROUP BY o.merchant_id
"""


def active_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants (id and account title) with at least one row in the source feed."""
    t = _tables(spark, root)
    return inspect.active_merchants(t.txn_feed, t.terminals, t.merchants)


ACTIVE_MERCHANTS_SQL = """
SELECT DISTINCT m.merchant_id, m.account_title FROM merchants m
WHERE m.merchant_id IN (SELECT t.merchant_id FROM terminals t
                        WHERE t.terminal_id IN (SELECT terminal_id FROM txn_feed))
"""


# -- settlement previews -------------------------------------------------------


def settlement_minimum(
    spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 2), last: dt.date = dt.date(2025, 4, 30)
) -> DataFrame:
    """The payout threshold a run applies on each date: 0 on a month's last day, else the daily minimum."""
    return settle_ops.settlement_minimum(_tables(spark, root).settle_params, first, last)


SETTLEMENT_MINIMUM_SQL = f"""
SELECT d::DATE AS run_date,
       CASE WHEN d::DATE = last_day(d::DATE) THEN 0.00 ELSE {_DMIN} END::DECIMAL(18,2) AS minimum
FROM range(DATE '2025-02-02', DATE '2025-05-01', INTERVAL 1 DAY) r(d)
WHERE (SELECT count(*) FROM settle_params WHERE parameter_id = 'DMIN') = 1
"""


def settle_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Preview of a run's payouts: unsettled totals per merchant strictly above the daily minimum."""
    t = _tables(spark, root)
    return settle_ops.settle_merchants(t.loaded_txns, t.terminals, t.merchants, _dmin_or_none(t))


SETTLE_MERCHANTS_SQL = f"""
SELECT o.merchant_id, o.last_name AS merchant_name, sum(x.amount)::DECIMAL(18,2) AS total_amount
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
WHERE x.lodge_ref IS NULL
GROUP BY o.merchant_id, o.last_name
HAVING sum(x.amount) > {_DMIN}
"""


def held_back_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose unsettled total stays at or below the minimum and carries forward."""
    t = _tables(spark, root)
    return settle_ops.held_back_merchants(t.loaded_txns, t.terminals, t.merchants, _dmin_or_none(t))


HELD_BACK_MERCHANTS_SQL = f"""
SELECT o.merchant_id, o.last_name AS merchant_name, sum(x.amount)::DECIMAL(18,2) AS total_amount,
       count(*) AS unsettled_rows, min(x.transaction_ts) AS oldest_ts
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
WHERE x.lodge_ref IS NULL
GROUP BY o.merchant_id, o.last_name
HAVING sum(x.amount) <= {_DMIN}
"""


def settle_month_end(spark: SparkSession, root: str, run_date: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Month-end sweep: every merchant with a positive unsettled total is paid."""
    t = _tables(spark, root)
    minimum = settle_ops.minimum_for(run_date, _dmin_or_none(t))
    due = settle_ops.settle_merchants(t.loaded_txns, t.terminals, t.merchants, minimum)
    return due.select(F.lit(as_date(run_date)).alias("settle_date"), "merchant_id", "merchant_name", "total_amount")


SETTLE_MONTH_END_SQL = f"""
SELECT DATE '2025-03-31' AS settle_date, o.merchant_id, o.last_name AS merchant_name,
       sum(x.amount)::DECIMAL(18,2) AS total_amount
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
WHERE x.lodge_ref IS NULL
GROUP BY o.merchant_id, o.last_name HAVING sum(x.amount) > 0
"""


def settle_by_download_date(spark: SparkSession, root: str) -> DataFrame:
    """Unsettled totals per merchant and download day, above the daily minimum."""
    t = _tables(spark, root)
    return settle_ops.settle_by_download_date(t.loaded_txns, t.terminals, t.merchants, _dmin_or_none(t))


SETTLE_BY_DOWNLOAD_DATE_SQL = f"""
SELECT o.merchant_id, o.last_name AS merchant_name, x.download_ts::DATE AS download_date,
       sum(x.amount)::DECIMAL(18,2) AS total_amount
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
WHERE x.lodge_ref IS NULL
GROUP BY o.merchant_id, o.last_name, x.download_ts::DATE
HAVING sum(x.amount) > {_DMIN}
"""


def settle_prior_months(spark: SparkSession, root: str, run_date: dt.date = RUN_CLOCK.date()) -> DataFrame:
    """Sweep of unsettled rows tapped before the run's month, paying every positive total."""
    t = _tables(spark, root)
    return settle_ops.settle_prior_months(t.loaded_txns, t.terminals, t.merchants, run_date)


SETTLE_PRIOR_MONTHS_SQL = f"""
SELECT o.merchant_id, o.last_name AS merchant_name, sum(x.amount)::DECIMAL(18,2) AS total_amount
FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
WHERE x.lodge_ref IS NULL AND x.transaction_ts < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY o.merchant_id, o.last_name HAVING sum(x.amount) > 0
"""


def replay_settlements(
    spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 2), last: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    """Backfill: the payments one daily run per day over a date range makes, balances carrying forward."""
    t = _tables(spark, root)
    dmin = _dmin_or_none(t)
    return replay_ops.replay_settlements(t.loaded_txns, t.terminals, t.merchants, dmin, first, last)


# -- run ledger ----------------------------------------------------------------


def run_guard(
    spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 1), last: dt.date = RUN_CLOCK.date()
) -> DataFrame:
    """Per date, the successful runs that ended that day and whether settlement is blocked."""
    return ledger.run_guard(_tables(spark, root).run_ledger, first, last)


RUN_GUARD_SQL = """
SELECT d::DATE AS run_date, count(r.run_id) AS successes, count(r.run_id) >= 1 AS blocked
FROM range(DATE '2025-02-01', DATE '2025-04-09', INTERVAL 1 DAY) c(d)
LEFT JOIN run_ledger r ON r.outcome = 'SUCCESS' AND r.run_end::DATE = d::DATE
GROUP BY d
"""


def last_run_end(spark: SparkSession, root: str) -> DataFrame:
    """Latest end time of any run."""
    return ledger.last_run_end(_tables(spark, root).run_ledger)


LAST_RUN_END_SQL = "SELECT max(run_end) AS last_end FROM run_ledger"


def open_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that started and never finished."""
    return ledger.open_runs(_tables(spark, root).run_ledger)


OPEN_RUNS_SQL = "SELECT run_id, run_start, outcome, remarks FROM run_ledger WHERE run_end IS NULL"


def run_history_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day of run start: attempts, successes, failures, open runs, first start and last end."""
    return ledger.run_history_by_day(_tables(spark, root).run_ledger)


RUN_HISTORY_BY_DAY_SQL = """
SELECT run_start::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (WHERE outcome = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE outcome = 'FAIL') AS failures,
       count(*) FILTER (WHERE run_end IS NULL) AS open_runs,
       min(run_start) AS first_start, max(run_end) AS last_end
FROM run_ledger GROUP BY run_start::DATE
"""


def missed_settlement_days(
    spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 2), last: dt.date = RUN_CLOCK.date()
) -> DataFrame:
    """Days on which no run succeeded, with the attempts started that day."""
    return ledger.missed_settlement_days(_tables(spark, root).run_ledger, first, last)


MISSED_SETTLEMENT_DAYS_SQL = """
SELECT d::DATE AS missed_day,
       (SELECT count(*) FROM run_ledger r WHERE r.run_start::DATE = d::DATE) AS attempts
FROM range(DATE '2025-02-02', DATE '2025-04-09', INTERVAL 1 DAY) c(d)
WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.outcome = 'SUCCESS' AND r.run_end::DATE = d::DATE)
"""


# -- settlement history and reconciliation ---------------------------------------


def lodgement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each referenced payment against the transactions stamped with it, plus orphan references."""
    t = _tables(spark, root)
    return reconcile.lodgement_reconciliation(t.settlement_history, t.loaded_txns)


LODGEMENT_RECONCILIATION_SQL = """
WITH lodged AS (
  SELECT lodge_ref, sum(amount)::DECIMAL(18,2) AS lodged_total, count(*) AS lodged_rows
  FROM loaded_txns WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref)
SELECT s.lodge_ref, s.merchant_id, s.settle_date, s.total_amount, l.lodged_total,
       coalesce(l.lodged_rows, 0) AS lodged_rows,
       CASE WHEN l.lodged_rows IS NULL THEN 'no_transactions'
            WHEN l.lodged_total = s.total_amount THEN 'match' ELSE 'mismatch' END AS status
FROM settlement_history s LEFT JOIN lodged l ON s.lodge_ref = l.lodge_ref
WHERE s.lodge_ref IS NOT NULL
UNION ALL
SELECT l.lodge_ref, NULL, NULL, NULL, l.lodged_total, l.lodged_rows, 'no_settlement'
FROM lodged l WHERE l.lodge_ref NOT IN (SELECT lodge_ref FROM settlement_history WHERE lodge_ref IS NOT NULL)
"""


def merchant_position(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: paid, pending, stamped and still unsettled amounts."""
    t = _tables(spark, root)
    return reconcile.merchant_position(t.settlement_history, t.loaded_txns, t.terminals)


MERCHANT_POSITION_SQL = """
WITH owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL),
paid AS (SELECT merchant_id,
                sum(total_amount) FILTER (WHERE lodge_ref IS NOT NULL) AS paid_total,
                sum(total_amount) FILTER (WHERE lodge_ref IS NULL) AS pending_total
         FROM settlement_history WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
owned AS (SELECT o.merchant_id,
                 sum(x.amount) FILTER (WHERE x.lodge_ref IS NOT NULL) AS stamped_total,
                 sum(x.amount) FILTER (WHERE x.lodge_ref IS NULL) AS unsettled_total
          FROM loaded_txns x JOIN owners o ON x.terminal_id = o.terminal_id GROUP BY o.merchant_id)
SELECT coalesce(p.merchant_id, w.merchant_id) AS merchant_id,
       coalesce(p.paid_total, 0)::DECIMAL(18,2) AS paid_total,
       coalesce(p.pending_total, 0)::DECIMAL(18,2) AS pending_total,
       coalesce(w.stamped_total, 0)::DECIMAL(18,2) AS stamped_total,
       coalesce(w.unsettled_total, 0)::DECIMAL(18,2) AS unsettled_total
FROM paid p FULL JOIN owned w ON p.merchant_id = w.merchant_id
"""


def double_payment_check(spark: SparkSession, root: str) -> DataFrame:
    """Merchants paid more than once on one settlement date, with the references used."""
    return reconcile.double_payment_check(_tables(spark, root).settlement_history)


DOUBLE_PAYMENT_CHECK_SQL = """
SELECT merchant_id, settle_date, count(*) AS payments, sum(total_amount)::DECIMAL(18,2) AS paid_total,
       coalesce(list_sort(list(lodge_ref) FILTER (WHERE lodge_ref IS NOT NULL)), []) AS lodge_refs
FROM settlement_history WHERE settle_date IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY merchant_id, settle_date HAVING count(*) >= 2
"""


def lodge_ref_collisions(spark: SparkSession, root: str) -> DataFrame:
    """References given to more than one payment."""
    return reconcile.lodge_ref_collisions(_tables(spark, root).settlement_history)


LODGE_REF_COLLISIONS_SQL = """
SELECT lodge_ref, count(*) AS payments, count(DISTINCT merchant_id) AS merchants
FROM settlement_history WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref HAVING count(*) >= 2
"""


def next_lodge_counter(spark: SparkSession, root: str) -> DataFrame:
    """Highest lodgement counter in use, the next one and the headroom before seven digits overflow."""
    return reconcile.next_lodge_counter(_tables(spark, root).settlement_history)


NEXT_LODGE_COUNTER_SQL = """
WITH c AS (SELECT coalesce(max(substr(lodge_ref, 9)::BIGINT), 0) AS highest FROM settlement_history
           WHERE regexp_full_match(substr(lodge_ref, 9), '[0-9]+'))
SELECT highest, highest + 1 AS next_counter, 9999999 - highest AS headroom FROM c
"""


def daily_payout_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per settlement date: payments, merchants paid and amount."""
    return reconcile.daily_payout_totals(_tables(spark, root).settlement_history)


DAILY_PAYOUT_TOTALS_SQL = """
SELECT settle_date, count(*) AS payments, count(DISTINCT merchant_id) AS merchants,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS paid_total
FROM settlement_history WHERE settle_date IS NOT NULL GROUP BY settle_date
"""


def top_merchants_by_paid_amount(spark: SparkSession, root: str) -> DataFrame:
    """The ten merchants paid the most under issued references."""
    return reconcile.top_merchants_by_paid_amount(_tables(spark, root).settlement_history)


TOP_MERCHANTS_BY_PAID_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY paid_total DESC NULLS LAST, merchant_id)::INTEGER AS rank, *
FROM (SELECT merchant_id, sum(total_amount)::DECIMAL(18,2) AS paid_total, count(*) AS payments
      FROM settlement_history WHERE lodge_ref IS NOT NULL AND merchant_id IS NOT NULL GROUP BY merchant_id)
ORDER BY rank LIMIT 10
"""


def daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per settlement date: amount paid against the amount its references stamped."""
    t = _tables(spark, root)
    return reconcile.daily_reconciliation(t.settlement_history, t.loaded_txns)


DAILY_RECONCILIATION_SQL = """
WITH stamped AS (
  SELECT lodge_ref, sum(amount) AS lodged_total, count(*) AS n
  FROM loaded_txns WHERE lodge_ref IS NOT NULL GROUP BY lodge_ref)
SELECT s.settle_date, sum(s.payments)::BIGINT AS payments, coalesce(sum(s.total_amount), 0)::DECIMAL(18,2) AS paid_total,
       coalesce(sum(st.n), 0)::BIGINT AS stamped_rows, coalesce(sum(st.lodged_total), 0)::DECIMAL(18,2) AS stamped_total,
       (coalesce(sum(s.total_amount), 0) - coalesce(sum(st.lodged_total), 0))::DECIMAL(18,2) AS difference
FROM (SELECT settle_date, lodge_ref, count(*) AS payments, sum(total_amount) AS total_amount
      FROM settlement_history GROUP BY ALL) s LEFT JOIN stamped st ON s.lodge_ref = st.lodge_ref
WHERE s.settle_date IS NOT NULL GROUP BY s.settle_date
"""


def settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: stamped transactions paid and the average and longest days from tap to payment."""
    t = _tables(spark, root)
    return reconcile.settlement_lag(t.settlement_history, t.loaded_txns, t.terminals)


SETTLEMENT_LAG_SQL = """
WITH paid_on AS (
  SELECT lodge_ref, min(settle_date) AS settle_date FROM settlement_history
  WHERE lodge_ref IS NOT NULL AND settle_date IS NOT NULL GROUP BY lodge_ref),
owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL),
lag AS (
  SELECT o.merchant_id, p.settle_date - x.transaction_ts::DATE AS days
  FROM loaded_txns x JOIN paid_on p ON x.lodge_ref = p.lodge_ref JOIN owners o ON x.terminal_id = o.terminal_id
  WHERE x.transaction_ts IS NOT NULL)
SELECT merchant_id, count(*) AS paid_rows, round(sum(days) / count(*), 2)::DOUBLE AS avg_days, max(days)::INTEGER AS max_days
FROM lag GROUP BY merchant_id
"""


def held_back_runs(spark: SparkSession, root: str) -> DataFrame:
    """Merchants with money waiting: unsettled amount, last payment date and successful runs since."""
    t = _tables(spark, root)
    return reconcile.held_back_runs(t.loaded_txns, t.terminals, t.merchants, t.settlement_history, t.run_ledger)


HELD_BACK_RUNS_SQL = """
WITH owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals
                WHERE merchant_id IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)),
waiting AS (SELECT o.merchant_id, sum(x.amount)::DECIMAL(18,2) AS unsettled_total, count(*) AS unsettled_rows,
                   min(x.transaction_ts) AS oldest_ts
            FROM loaded_txns x JOIN owners o ON x.terminal_id = o.terminal_id
            WHERE x.lodge_ref IS NULL GROUP BY o.merchant_id),
last AS (SELECT merchant_id, max(settle_date) AS last_paid FROM settlement_history
         WHERE settle_date IS NOT NULL AND lodge_ref IS NOT NULL GROUP BY merchant_id),
runs AS (SELECT DISTINCT run_end::DATE AS d FROM run_ledger WHERE outcome = 'SUCCESS' AND run_end IS NOT NULL)
SELECT w.merchant_id, w.unsettled_total, w.unsettled_rows, w.oldest_ts, l.last_paid,
       (SELECT count(*) FROM runs WHERE l.last_paid IS NULL OR runs.d > l.last_paid) AS runs_since_payment
FROM waiting w LEFT JOIN last l ON w.merchant_id = l.merchant_id
"""


# -- statements and files --------------------------------------------------------


def _day_payments(t: Tables, day: dt.date) -> DataFrame:
    return reports.settlements_for_date(t.settlement_history, t.merchants, day)


def settlements_for_date(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """One day's payments with each merchant's current name and bank details."""
    return _day_payments(_tables(spark, root), day)


SETTLEMENTS_FOR_DATE_SQL = """
SELECT s.merchant_id, s.lodge_ref, s.total_amount, m.last_name, m.account_title, m.bank_bsb, m.bank_account
FROM settlement_history s JOIN merchants m ON s.merchant_id = m.merchant_id
WHERE s.settle_date = DATE '2025-03-14'
"""


def control_totals(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Count and sum of one day's payments, the control figures of both files."""
    return reports.control_totals(_day_payments(_tables(spark, root), day))


CONTROL_TOTALS_SQL = """
SELECT count(*) AS payments, coalesce(sum(s.total_amount), 0)::DECIMAL(18,2) AS total
FROM settlement_history s JOIN merchants m ON s.merchant_id = m.merchant_id
WHERE s.settle_date = DATE '2025-03-14'
"""


def deskbank_details(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, compat: bool = True) -> DataFrame:
    """The payment records of one day's bank file, one fixed-width line per payment."""
    return reports.deskbank_details(_day_payments(_tables(spark, root), day), compat)


# Number text as printed: no trailing fractional zeros, no leading zero.
_DAY_PAYMENTS = """(SELECT s.merchant_id, s.lodge_ref, s.total_amount, m.last_name, m.account_title, m.bank_bsb, m.bank_account
   FROM settlement_history s JOIN merchants m ON s.merchant_id = m.merchant_id
   WHERE s.settle_date = DATE '2025-03-14')"""

DESKBANK_DETAILS_SQL = f"""
SELECT merchant_id, lodge_ref,
       concat('1', substr(bank_bsb, 1, 3), '-', substr(bank_bsb, 3, 3), bank_account, ' 13',
              lpad(regexp_replace(regexp_replace((total_amount * 100)::VARCHAR, '\\.?0+$', ''), '^(-?)0\\.', '\\1.'), 10, '0'),
              rpad(account_title, 32, ' '), rpad('F', 3, ' '), rpad(lodge_ref, 15, ' '),
              '032-797', '   ', '001005SMARTCARD TRANS', '   ', '00000000') AS line
FROM {_DAY_PAYMENTS}
"""


def deskbank_header_footer(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, compat: bool = True) -> DataFrame:
    """The header and control footer records of one day's bank file."""
    return reports.deskbank_header_footer(_day_payments(_tables(spark, root), day), day, compat)


DESKBANK_HEADER_FOOTER_SQL = f"""
SELECT 'header' AS record,
       '0' || repeat(' ', 17) || '01WBC' || repeat(' ', 7) || rpad('S/CARD BUS PAYMENTS', 26, ' ') || '038759'
       || rpad('INVOICES', 12, ' ') || '140325' AS line
UNION ALL
SELECT 'footer', '7999-999' || repeat(' ', 12) || repeat('0', 10)
       || lpad(regexp_replace(regexp_replace((coalesce(sum(total_amount), 0))::VARCHAR, '\\.?0+$', ''), '^(-?)0\\.', '\\1.'), 10, '0') || lpad(regexp_replace(regexp_replace((coalesce(sum(total_amount), 0))::VARCHAR, '\\.?0+$', ''), '^(-?)0\\.', '\\1.'), 10, '0')
       || repeat(' ', 24) || lpad(count(*)::VARCHAR, 6, '0')
FROM {_DAY_PAYMENTS}
"""


def summary_details(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, compat: bool = True) -> DataFrame:
    """The merchant lines of one day's printed summary."""
    return reports.summary_details(_day_payments(_tables(spark, root), day), compat)


SUMMARY_DETAILS_SQL = f"""
SELECT merchant_id, lodge_ref,
       concat(rpad(merchant_id::VARCHAR, 13, ' '), ' ', rpad(last_name, 31, ' '), ' ',
              rpad(concat(substr(bank_bsb, 1, 3), '-', substr(bank_bsb, 3, 3), bank_account), 16, ' '),
              repeat(' ', 11), lpad(regexp_replace(regexp_replace((total_amount)::VARCHAR, '\\.?0+$', ''), '^(-?)0\\.', '\\1.'), 10, ' ')) AS line
FROM {_DAY_PAYMENTS}
"""


def deskbank_file(
    spark: SparkSession, root: str, day: dt.date = REPORT_DAY, out_dir: str | None = None, compat: bool = True
) -> DataFrame:
    """Write the day's bank payment file; returns ``(line_no, line)`` of what was written.

    ``compat=False`` writes the corrected layout a bank can process.
    """
    t = _tables(spark, root)
    lines = reports.ordered_lines(reports.deskbank_file_lines(_day_payments(t, day), day, compat))
    name = reports.report_file_names(day)["bank_file"]
    folder = out_dir or new_work_folder(spark, "files")
    write_text_file(lines, f"{folder}/{name}")
    return lines


def summary_report(
    spark: SparkSession,
    root: str,
    day: dt.date = REPORT_DAY,
    dispatch: dt.date | None = None,
    out_dir: str | None = None,
    compat: bool = True,
) -> DataFrame:
    """Write the day's printed summary; returns ``(line_no, line)`` of what was written."""
    t = _tables(spark, root)
    lines = reports.ordered_lines(
        reports.summary_report_lines(_day_payments(t, day), t.payer_org, day, dispatch or day, compat)
    )
    name = reports.report_file_names(day)["report"]
    folder = out_dir or new_work_folder(spark, "files")
    write_text_file(lines, f"{folder}/{name}")
    return lines


def daily_banking_summary(
    spark: SparkSession,
    root: str,
    day: dt.date = REPORT_DAY,
    dispatch: dt.date | None = None,
    out_dir: str | None = None,
    compat: bool = True,
) -> DataFrame:
    """Write both files for one settlement date, changing no table.

    The joined day's payments are computed once and reused by both files.
    Returns ``(file_name, line_no, line)``.
    """
    t = _tables(spark, root)
    payments = _day_payments(t, day).persist()
    try:
        names = reports.report_file_names(day)
        folder = out_dir or new_work_folder(spark, "files")
        # Numbered lines are already materialised once; the files and the
        # returned rows are read from that, not recomputed from the tables.
        bank = reports.ordered_lines(reports.deskbank_file_lines(payments, day, compat))
        report = reports.ordered_lines(reports.summary_report_lines(payments, t.payer_org, day, dispatch or day, compat))
        write_text_file(bank, f"{folder}/{names['bank_file']}")
        write_text_file(report, f"{folder}/{names['report']}")
    finally:
        payments.unpersist()
    return bank.select(F.lit(names["bank_file"]).alias("file_name"), "line_no", "line").unionByName(
        report.select(F.lit(names["report"]).alias("file_name"), "line_no", "line")
    )


# -- audit -----------------------------------------------------------------------


def previous_card_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each card transaction with the new balance of the card's previous transaction."""
    return audit.previous_card_balance(_tables(spark, root).loaded_txns)


PREVIOUS_CARD_BALANCE_SQL = f"""
SELECT transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value,
       lag(card_new_value) OVER (PARTITION BY card_id ORDER BY {_CARD_ORDER}) AS prev_new_value
FROM loaded_txns WHERE card_id IS NOT NULL
"""


def balance_continuity_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose old balance differs from the card's previous new balance."""
    return audit.balance_continuity_breaks(_tables(spark, root).loaded_txns)


BALANCE_CONTINUITY_BREAKS_SQL = f"""
SELECT transaction_nr, card_id, transaction_ts, card_old_value, prev_new_value,
       (card_old_value - prev_new_value)::DECIMAL(18,2) AS gap
FROM ({PREVIOUS_CARD_BALANCE_SQL})
WHERE prev_new_value IS NOT NULL AND prev_new_value <> -1.00
  AND card_old_value IS NOT NULL AND card_old_value <> prev_new_value
"""


def balance_arithmetic_errors(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose old balance minus amount is not the new balance."""
    return audit.balance_arithmetic_errors(_tables(spark, root).loaded_txns)


BALANCE_ARITHMETIC_ERRORS_SQL = f"""
SELECT transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value,
       (card_old_value - amount - card_new_value)::DECIMAL(18,2) AS error
FROM ({PREVIOUS_CARD_BALANCE_SQL})
WHERE prev_new_value IS NOT NULL AND prev_new_value <> -1.00
  AND card_old_value - amount <> card_new_value
"""


def card_topups(spark: SparkSession, root: str) -> DataFrame:
    """Per card: balance rises (top-ups) and falls (missing money) between taps."""
    return audit.card_topups(_tables(spark, root).loaded_txns)


CARD_TOPUPS_SQL = f"""
WITH h AS ({PREVIOUS_CARD_BALANCE_SQL}),
g AS (SELECT card_id, card_old_value - prev_new_value AS gap FROM h
      WHERE prev_new_value IS NOT NULL AND prev_new_value <> -1.00 AND card_old_value IS NOT NULL
        AND card_old_value <> prev_new_value)
SELECT card_id, count(*) FILTER (WHERE gap > 0) AS topups,
       coalesce(sum(gap) FILTER (WHERE gap > 0), 0)::DECIMAL(18,2) AS topped_up,
       count(*) FILTER (WHERE gap < 0) AS shortfalls,
       coalesce(sum(-gap) FILTER (WHERE gap < 0), 0)::DECIMAL(18,2) AS short_amount
FROM g GROUP BY card_id
"""


def _write_abnormal(spark: SparkSession, findings: DataFrame, folder: str | None) -> None:
    accounts, transactions = audit.abnormal_tables(findings)
    out = folder or new_work_folder(spark, "audit")
    publish(accounts, f"{out}/abnormal_accounts")
    publish(transactions, f"{out}/abnormal_transactions")


def fraud_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Both balance checks; each audit publishes new findings tables.

    ``tapsettle.sources.once.published`` reads the tables of the latest audit in ``out_dir``.
    """
    t = _tables(spark, root)
    findings = audit.fraud_report(t.loaded_txns, compat=True).checkpoint(eager=True)
    _write_abnormal(spark, findings, out_dir)
    return findings


FRAUD_REPORT_SQL = f"""
SELECT 'continuity' AS finding, transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value
FROM ({PREVIOUS_CARD_BALANCE_SQL})
WHERE prev_new_value IS NOT NULL AND prev_new_value <> -1.00 AND card_old_value <> prev_new_value
UNION ALL
SELECT 'arithmetic', transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value
FROM ({PREVIOUS_CARD_BALANCE_SQL})
WHERE prev_new_value IS NOT NULL AND prev_new_value <> -1.00 AND card_old_value - amount <> card_new_value
"""


def enrich_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Card, time and balances of the transactions that the feed reports as errors, looked up by number."""
    t = _tables(spark, root)
    return audit.flagged_details(t.txn_feed.where("status = 'E'"), t.loaded_txns)


ENRICH_FLAGGED_SQL = """
SELECT transaction_nr, count(x.found) AS matches,
       CASE WHEN count(x.found) = 1 THEN any_value(card_id) END AS card_id,
       CASE WHEN count(x.found) = 1 THEN any_value(transaction_ts) END AS transaction_ts,
       CASE WHEN count(x.found) = 1 THEN any_value(card_old_value) END AS card_old_value,
       CASE WHEN count(x.found) = 1 THEN any_value(amount) END AS amount,
       CASE WHEN count(x.found) = 1 THEN any_value(card_new_value) END AS card_new_value
FROM (SELECT DISTINCT transaction_nr FROM txn_feed WHERE status = 'E' AND transaction_nr IS NOT NULL)
LEFT JOIN (SELECT *, 1 AS found FROM loaded_txns) x USING (transaction_nr)
GROUP BY transaction_nr
"""


def audit_changes(
    spark: SparkSession, root: str, before: dt.datetime = dt.datetime(2025, 3, 1), out_dir: str | None = None
) -> DataFrame:
    """Findings that a repeated audit adds or clears, late transactions having arrived.

    The first audit covers what was downloaded ``before`` a time and the
    second everything. The second reads the tables the first one left and
    then publishes its own.
    """
    t = _tables(spark, root)
    out = out_dir or new_work_folder(spark, "audit")
    first = audit.fraud_report(t.loaded_txns.filter(F.col("download_ts") < ntz(before)))
    _write_abnormal(spark, first.checkpoint(eager=True), out)
    earlier = [published(spark, f"{out}/{name}") for name in ("abnormal_accounts", "abnormal_transactions")]
    found = audit.fraud_report(t.loaded_txns).checkpoint(eager=True)
    _write_abnormal(spark, found, out)
    return audit.finding_changes(*earlier, found)


_EARLIER_FINDINGS = FRAUD_REPORT_SQL.replace(
    "FROM loaded_txns", "FROM (SELECT * FROM loaded_txns WHERE download_ts < TIMESTAMP '2025-03-01')"
)
AUDIT_CHANGES_SQL = f"""
SELECT CASE WHEN sum(w) > 0 THEN 'new' ELSE 'cleared' END AS change, abs(sum(w))::BIGINT AS copies,
       finding, transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value
FROM (SELECT *, 1 AS w FROM ({FRAUD_REPORT_SQL}) UNION ALL SELECT *, -1 FROM ({_EARLIER_FINDINGS}))
GROUP BY ALL HAVING sum(w) <> 0
"""


def fraud_findings_strict(spark: SparkSession, root: str) -> DataFrame:
    """The corrected audit: no -1.00 marker, arithmetic checked on every row."""
    return audit.fraud_report(_tables(spark, root).loaded_txns, compat=False)


FRAUD_FINDINGS_STRICT_SQL = f"""
SELECT 'continuity' AS finding, transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value
FROM ({PREVIOUS_CARD_BALANCE_SQL})
WHERE prev_new_value IS NOT NULL AND card_old_value IS NOT NULL AND card_old_value <> prev_new_value
UNION ALL
SELECT 'arithmetic', transaction_nr, card_id, transaction_ts, card_old_value, amount, card_new_value
FROM loaded_txns WHERE card_old_value - amount <> card_new_value
"""


def fraud_findings_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Audit findings counted per merchant of the terminal that took the payment."""
    t = _tables(spark, root)
    return audit.fraud_findings_by_merchant(t.loaded_txns, t.terminals)


FRAUD_FINDINGS_BY_MERCHANT_SQL = f"""
WITH h AS (
  SELECT terminal_id, card_old_value, amount, card_new_value,
         lag(card_new_value) OVER (PARTITION BY card_id ORDER BY {_CARD_ORDER}) AS prev
  FROM loaded_txns WHERE card_id IS NOT NULL),
f AS (
  SELECT terminal_id, 'continuity' AS finding FROM h WHERE prev IS NOT NULL AND prev <> -1.00 AND card_old_value <> prev
  UNION ALL
  SELECT terminal_id, 'arithmetic' FROM h WHERE prev IS NOT NULL AND prev <> -1.00 AND card_old_value - amount <> card_new_value),
owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL)
SELECT o.merchant_id,
       count(*) FILTER (WHERE finding = 'continuity') AS continuity_findings,
       count(*) FILTER (WHERE finding = 'arithmetic') AS arithmetic_findings,
       count(*) AS findings
FROM f LEFT JOIN owners o ON f.terminal_id = o.terminal_id
GROUP BY o.merchant_id
"""


def cloned_card_taps(spark: SparkSession, root: str) -> DataFrame:
    """Cards tapped at two different merchants within a minute, a sign of a cloned card."""
    t = _tables(spark, root)
    return audit.cloned_card_taps(t.loaded_txns, t.terminals)


CLONED_CARD_TAPS_SQL = """
WITH t AS (
  SELECT card_id, x.terminal_id, transaction_ts, list(DISTINCT merchant_id) AS owners
  FROM (SELECT DISTINCT card_id, terminal_id, transaction_ts FROM loaded_txns WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL) x
  JOIN terminals m ON x.terminal_id = m.terminal_id AND m.merchant_id IS NOT NULL
  GROUP BY ALL)
SELECT a.card_id, a.terminal_id AS first_terminal_id, a.transaction_ts AS first_ts,
       b.terminal_id AS second_terminal_id, b.transaction_ts AS second_ts,
       date_diff('second', a.transaction_ts, b.transaction_ts)::INT AS seconds_apart
FROM t a JOIN t b ON a.card_id = b.card_id
 AND b.transaction_ts BETWEEN a.transaction_ts AND a.transaction_ts + INTERVAL 60 SECOND
 AND (a.transaction_ts < b.transaction_ts OR a.terminal_id < b.terminal_id)
WHERE NOT list_has_any(a.owners, b.owners)
"""


# -- feed ingest (writes to a store) -------------------------------------------------


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append every feed row whose number is not stored yet; returns the rows appended."""
    configure(spark)
    return pipelines.feed_ingest(SettlementStore.fresh(spark, root))


FEED_INGEST_SQL = """
SELECT *, NULL::VARCHAR AS lodge_ref FROM txn_feed
WHERE transaction_nr IS NULL
   OR transaction_nr NOT IN (SELECT transaction_nr FROM loaded_txns WHERE transaction_nr IS NOT NULL)
"""


def ingest_for_date(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 4, 3)) -> DataFrame:
    """As feed_ingest, for rows tapped on one date only."""
    configure(spark)
    return pipelines.feed_ingest(SettlementStore.fresh(spark, root), day)


INGEST_FOR_DATE_SQL = f"""
SELECT * FROM ({FEED_INGEST_SQL})
WHERE transaction_ts >= TIMESTAMP '2025-04-03' AND transaction_ts < TIMESTAMP '2025-04-04'
"""


def number_new_rows(spark: SparkSession, root: str, loaded_at: dt.datetime = RUN_CLOCK) -> DataFrame:
    """New feed rows numbered after the rows already stored, with their load time."""
    t = _tables(spark, root)
    stored = t.loaded_txns
    new = ingest_ops.new_feed_rows(t.txn_feed, stored)
    return ingest_ops.number_new_rows(new, stored.count(), loaded_at)


NUMBER_NEW_ROWS_SQL = f"""
SELECT (SELECT count(*) FROM loaded_txns)
       + row_number() OVER (ORDER BY download_ts NULLS LAST, transaction_nr NULLS LAST, terminal_id NULLS LAST,
                                     card_id NULLS LAST, transaction_ts NULLS LAST, amount NULLS LAST) AS row_id,
       TIMESTAMP '2025-04-08 23:30:00' AS loaded_ts,
       transaction_nr, download_ts, terminal_id, card_id, transaction_ts, card_old_value, amount,
       card_new_value, status, error_code
FROM ({FEED_INGEST_SQL})
"""


def changed_resends(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows re-sent under a stored number but with different content."""
    t = _tables(spark, root)
    return ingest_ops.changed_resends(t.txn_feed, t.loaded_txns)


CHANGED_RESENDS_SQL = """
SELECT f.* FROM txn_feed f
WHERE f.transaction_nr IN (SELECT transaction_nr FROM loaded_txns)
  AND NOT EXISTS (
    SELECT 1 FROM loaded_txns l
    WHERE l.transaction_nr = f.transaction_nr
      AND l.download_ts IS NOT DISTINCT FROM f.download_ts AND l.terminal_id IS NOT DISTINCT FROM f.terminal_id
      AND l.card_id IS NOT DISTINCT FROM f.card_id AND l.transaction_ts IS NOT DISTINCT FROM f.transaction_ts
      AND l.card_old_value IS NOT DISTINCT FROM f.card_old_value AND l.amount IS NOT DISTINCT FROM f.amount
      AND l.card_new_value IS NOT DISTINCT FROM f.card_new_value AND l.status IS NOT DISTINCT FROM f.status
      AND l.error_code IS NOT DISTINCT FROM f.error_code)
"""


def ingest_gap_by_download_day(spark: SparkSession, root: str) -> DataFrame:
    """Per download day: feed rows, rows already loaded and rows still waiting."""
    t = _tables(spark, root)
    return ingest_ops.ingest_gap_by_download_day(t.txn_feed, t.loaded_txns)


INGEST_GAP_BY_DOWNLOAD_DAY_SQL = """
WITH f AS (
  SELECT download_ts::DATE AS download_day, amount,
         transaction_nr IS NULL OR transaction_nr NOT IN
           (SELECT transaction_nr FROM loaded_txns WHERE transaction_nr IS NOT NULL) AS waiting
  FROM txn_feed)
SELECT download_day, count(*) AS feed_rows, count(*) FILTER (WHERE waiting) AS waiting_rows,
       count(*) - count(*) FILTER (WHERE waiting) AS loaded_rows,
       coalesce(sum(amount) FILTER (WHERE waiting), 0)::DECIMAL(18,2) AS waiting_amount
FROM f GROUP BY download_day
"""


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows downloaded more than a week after the tap, and whether they cross a month."""
    return ingest_ops.late_transactions(_tables(spark, root).txn_feed)


LATE_TRANSACTIONS_SQL = """
SELECT transaction_nr, terminal_id, transaction_ts, download_ts,
       (download_ts::DATE - transaction_ts::DATE)::INTEGER AS late_days,
       (year(transaction_ts) <> year(download_ts) OR month(transaction_ts) <> month(download_ts)) AS crosses_month
FROM txn_feed
WHERE transaction_ts IS NOT NULL AND download_ts IS NOT NULL AND download_ts::DATE - transaction_ts::DATE > 7
"""


# -- settlement runs (write to a store) -------------------------------------------------


def daily_settlement(spark: SparkSession, root: str, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """The payments of one nightly run; none when the run fails on its settings."""
    configure(spark)
    try:
        return pipelines.daily_settlement(SettlementStore.fresh(spark, root), now).payments
    except settle_ops.SettlementConfigError as error:
        log.error("nobody was paid: %s", error)
        return spark.createDataFrame([], SETTLEMENTS)


def settle_from_scratch(spark: SparkSession, root: str, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Empty the transactions, payments and runs, take the whole feed in again and settle it in one run.

    References continue after the highest ever issued, as the bank has seen those.
    """
    configure(spark)
    store = SettlementStore.fresh(spark, root)
    store.empty_tables()
    try:
        return pipelines.daily_settlement(store, now).payments
    except settle_ops.SettlementConfigError as error:
        log.error("nobody was paid: %s", error)
        return spark.createDataFrame([], SETTLEMENTS)


def record_run(
    spark: SparkSession, root: str, now: dt.datetime = RUN_CLOCK, minimum: Decimal = Decimal("50.00")
) -> DataFrame:
    """The ledger entry a settlement attempt leaves, read back from the store.

    The payout minimum is given, so the entry does not depend on the settings table.
    """
    configure(spark)
    store = SettlementStore.fresh(spark, root)
    entry = pipelines.daily_settlement(store, now, minimum=minimum).ledger_entry
    return store.run_ledger().filter(F.col("run_id") == F.lit(entry["run_id"]))


def settlement_rerun_after_stop(spark: SparkSession, root: str, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """A run stopped part way, restarted and run again: what is published for the day."""
    configure(spark)
    try:
        return pipelines.settle_with_restart(SettlementStore.fresh(spark, root), now)
    except settle_ops.SettlementConfigError:
        return spark.createDataFrame([], SETTLEMENTS)


def month_to_date_settlement(spark: SparkSession, root: str, run_date: dt.date = RUN_CLOCK.date()) -> DataFrame:
    """Variant run paying current-month unsettled takings above 7.75 with ten-digit counters."""
    configure(spark)
    return pipelines.month_to_date_settlement(SettlementStore.fresh(spark, root), run_date).payments


def merchant_day_summary(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Take in new feed rows first, then each active merchant's takings on ``day``."""
    configure(spark)
    store = SettlementStore.fresh(spark, root)
    pipelines.feed_ingest(store)
    t = store.inputs
    return inspect.merchant_day_summary(store.transactions(), t.txn_feed, t.terminals, t.merchants, day)


# -- checks and monitoring ------------------------------------------------------------


def feed_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flag feed rows; the flagged rows are written to a quarantine table and read back."""
    t = _tables(spark, root)
    flagged = quality.feed_validation(t.strict("txn_feed"), t.terminals)
    path = f"{out_dir or new_work_folder(spark, 'quarantine')}/feed_quarantine"
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merchant_master_issues(spark: SparkSession, root: str) -> DataFrame:
    """Merchant rows that would break settlement, the bank file or the report."""
    return quality.merchant_master_issues(_tables(spark, root).merchants)


def terminal_master_issues(spark: SparkSession, root: str) -> DataFrame:
    """Terminals that make attribution ambiguous or impossible."""
    t = _tables(spark, root)
    return quality.terminal_master_issues(t.terminals, t.merchants)


def duplicate_transaction_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers stored more than once, and whether the copies agree."""
    return quality.duplicate_transaction_numbers(_tables(spark, root).loaded_txns)


DUPLICATE_TRANSACTION_NUMBERS_SQL = """
SELECT transaction_nr, count(*) AS copies,
       count(DISTINCT (transaction_nr, download_ts, terminal_id, card_id, transaction_ts, card_old_value,
                       amount, card_new_value, status, error_code, lodge_ref)) AS versions,
       count(DISTINCT lodge_ref) AS lodge_refs, sum(amount)::DECIMAL(18,2) AS amount_total
FROM loaded_txns WHERE transaction_nr IS NOT NULL GROUP BY transaction_nr HAVING count(*) >= 2
"""


def unknown_terminal_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Takings on terminals that lead to no known merchant, per terminal."""
    t = _tables(spark, root)
    return monitoring.unknown_terminal_transactions(t.loaded_txns, t.terminals, t.merchants)


UNKNOWN_TERMINAL_TRANSACTIONS_SQL = f"""
SELECT x.terminal_id, count(*) AS rows, sum(x.amount)::DECIMAL(18,2) AS amount_total,
       count(*) FILTER (WHERE x.lodge_ref IS NULL) AS unsettled_rows,
       min(x.transaction_ts) AS first_ts, max(x.transaction_ts) AS last_ts,
       upper(trim(x.terminal_id)) IN (SELECT upper(trim(terminal_id)) FROM terminals WHERE terminal_id IS NOT NULL)
         IS TRUE AS case_variant
FROM loaded_txns x
WHERE x.terminal_id IS NULL
   OR x.terminal_id NOT IN (SELECT terminal_id FROM {_OWNERS} WHERE terminal_id IS NOT NULL)
GROUP BY x.terminal_id
"""


def error_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Money per status and error code, and how much of it was paid anyway."""
    return monitoring.error_status_summary(_tables(spark, root).loaded_txns)


ERROR_STATUS_SUMMARY_SQL = """
SELECT status, error_code, count(*) AS rows, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_total,
       count(*) FILTER (WHERE lodge_ref IS NOT NULL) AS settled_rows,
       coalesce(sum(amount) FILTER (WHERE lodge_ref IS NOT NULL), 0)::DECIMAL(18,2) AS settled_amount
FROM loaded_txns GROUP BY status, error_code
"""


def unsettled_aging(spark: SparkSession, root: str, as_of: dt.date = RUN_CLOCK.date()) -> DataFrame:
    """Unsettled rows and amounts per merchant and age bucket since download."""
    t = _tables(spark, root)
    return monitoring.unsettled_aging(t.loaded_txns, t.terminals, as_of)


UNSETTLED_AGING_SQL = """
WITH owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL),
r AS (SELECT x.terminal_id, x.amount, DATE '2025-04-08' - x.download_ts::DATE AS age
      FROM loaded_txns x WHERE x.lodge_ref IS NULL AND x.download_ts IS NOT NULL)
SELECT o.merchant_id,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rows, sum(amount)::DECIMAL(18,2) AS amount_total
FROM r LEFT JOIN owners o ON r.terminal_id = o.terminal_id
GROUP BY 1, 2
"""


def terminal_daily_takings(spark: SparkSession, root: str) -> DataFrame:
    """Rows, amount and distinct cards per terminal and tap date."""
    return monitoring.terminal_daily_takings(_tables(spark, root).loaded_txns)


TERMINAL_DAILY_TAKINGS_SQL = """
SELECT terminal_id, transaction_ts::DATE AS tx_date, count(*) AS rows,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_total, count(DISTINCT card_id) AS cards
FROM loaded_txns GROUP BY terminal_id, transaction_ts::DATE
"""


def top_terminals_by_takings(spark: SparkSession, root: str) -> DataFrame:
    """The ten terminals taking the most money."""
    return monitoring.top_terminals_by_takings(_tables(spark, root).loaded_txns)


TOP_TERMINALS_BY_TAKINGS_SQL = """
SELECT row_number() OVER (ORDER BY amount_total DESC NULLS LAST, terminal_id)::INTEGER AS rank, *
FROM (SELECT terminal_id, sum(amount)::DECIMAL(18,2) AS amount_total, count(*) AS rows
      FROM loaded_txns WHERE terminal_id IS NOT NULL GROUP BY terminal_id)
ORDER BY rank LIMIT 10
"""


def merchant_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and tap month: takings, the part stamped as paid and the part still open."""
    t = _tables(spark, root)
    return monitoring.merchant_monthly_statement(t.loaded_txns, t.terminals)


MERCHANT_MONTHLY_STATEMENT_SQL = """
WITH owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL)
SELECT o.merchant_id, date_trunc('month', x.transaction_ts)::DATE AS month, count(*) AS rows,
       coalesce(sum(x.amount), 0)::DECIMAL(18,2) AS takings,
       coalesce(sum(x.amount) FILTER (WHERE x.lodge_ref IS NOT NULL), 0)::DECIMAL(18,2) AS stamped,
       coalesce(sum(x.amount) FILTER (WHERE x.lodge_ref IS NULL), 0)::DECIMAL(18,2) AS open
FROM loaded_txns x JOIN owners o ON x.terminal_id = o.terminal_id
WHERE x.transaction_ts IS NOT NULL
GROUP BY 1, 2
"""


def terminal_activity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches without downloads from a terminal while its merchant was still paid."""
    t = _tables(spark, root)
    return monitoring.terminal_activity_gaps(t.txn_feed, t.terminals, t.settlement_history)


TERMINAL_ACTIVITY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT terminal_id, download_ts::DATE AS day FROM txn_feed
           WHERE terminal_id IS NOT NULL AND download_ts IS NOT NULL),
g AS (SELECT terminal_id, lag(day) OVER (PARTITION BY terminal_id ORDER BY day) AS gap_start, day AS gap_end FROM d),
gaps AS (SELECT terminal_id, gap_start, gap_end, (gap_end - gap_start)::INTEGER AS gap_days, gap_end AS before FROM g
         WHERE gap_end - gap_start > 3
         UNION ALL
         SELECT terminal_id, max(day), last, (last - max(day))::INTEGER, last + 1
         FROM d, (SELECT max(day) AS last FROM d) GROUP BY terminal_id, last HAVING last - max(day) > 3),
owners AS (SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL)
SELECT x.terminal_id, o.merchant_id, x.gap_start, x.gap_end, x.gap_days, count(*) AS payments_during_gap
FROM gaps x JOIN owners o ON x.terminal_id = o.terminal_id
JOIN settlement_history s ON s.merchant_id = o.merchant_id AND s.settle_date > x.gap_start AND s.settle_date < x.before
GROUP BY 1, 2, 3, 4, 5
"""


# -- approximate ------------------------------------------------------------------------


def approx_daily_active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cards per tap date across the network."""
    return approx_ops.approx_daily_active_cards(_tables(spark, root).txn_feed)


def approx_distinct_cards_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cards per merchant and tap date."""
    t = _tables(spark, root)
    return approx_ops.approx_distinct_cards_per_merchant(t.loaded_txns, t.terminals)


def approx_amount_quantiles_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile payment amount per merchant."""
    t = _tables(spark, root)
    return approx_ops.approx_amount_quantiles_per_merchant(t.loaded_txns, t.terminals)


# -- SQL of the runs that write: the rows each run must produce -------------------

_NEW_ROWS = f"({FEED_INGEST_SQL})"
_RUN_TX = f"(SELECT * FROM loaded_txns UNION ALL SELECT * FROM {_NEW_ROWS})"
_HIGHEST = """(SELECT coalesce(max(substr(lodge_ref, 9)::BIGINT), 0) FROM settlement_history
   WHERE regexp_full_match(substr(lodge_ref, 9), '[0-9]+'))"""

DAILY_SETTLEMENT_SQL = f"""
WITH due AS (
  SELECT o.merchant_id, o.last_name, sum(x.amount) AS total
  FROM {_RUN_TX} x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
  WHERE x.lodge_ref IS NULL
  GROUP BY o.merchant_id, o.last_name
  HAVING sum(x.amount) > {_DMIN})
SELECT DATE '2025-04-08' AS settle_date, merchant_id, last_name AS merchant_name,
       '04082025' || lpad(({_HIGHEST} + row_number() OVER (ORDER BY merchant_id NULLS LAST, last_name NULLS LAST))::VARCHAR, 7, '0')
         AS lodge_ref,
       total::DECIMAL(18,2) AS total_amount
FROM due
WHERE NOT EXISTS (SELECT 1 FROM run_ledger WHERE outcome = 'SUCCESS' AND run_end::DATE = DATE '2025-04-08')
"""

SETTLE_FROM_SCRATCH_SQL = f"""
SELECT DATE '2025-04-08' AS settle_date, merchant_id, last_name AS merchant_name,
       '04082025' || lpad(({_HIGHEST} + row_number() OVER (ORDER BY merchant_id NULLS LAST, last_name NULLS LAST))::VARCHAR, 7, '0')
         AS lodge_ref,
       total::DECIMAL(18,2) AS total_amount
FROM (SELECT o.merchant_id, o.last_name, sum(x.amount) AS total
      FROM txn_feed x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
      GROUP BY o.merchant_id, o.last_name HAVING sum(x.amount) > {_DMIN})
"""

MONTH_TO_DATE_SETTLEMENT_SQL = f"""
WITH due AS (
  SELECT o.merchant_id, o.last_name, sum(x.amount) AS total
  FROM {_RUN_TX} x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
  WHERE x.lodge_ref IS NULL AND x.transaction_ts >= TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY o.merchant_id, o.last_name
  HAVING sum(x.amount) > 7.75)
SELECT DATE '2025-04-08' AS settle_date, merchant_id, last_name AS merchant_name,
       '04082025' || lpad(((SELECT coalesce(max(substr(lodge_ref, 9)::BIGINT % 10000000), 0) FROM settlement_history
                             WHERE regexp_full_match(substr(lodge_ref, 9), '[0-9]+'))
                           + row_number() OVER (ORDER BY merchant_id NULLS LAST, last_name NULLS LAST))::VARCHAR, 10, '0')
         AS lodge_ref,
       total::DECIMAL(18,2) AS total_amount
FROM due
"""

MERCHANT_DAY_SUMMARY_SQL = f"""
WITH totals AS (
  SELECT o.merchant_id, sum(x.amount) AS day_total
  FROM {_RUN_TX} x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
  WHERE x.transaction_ts >= TIMESTAMP '2025-03-14' AND x.transaction_ts < TIMESTAMP '2025-03-15'
  GROUP BY o.merchant_id)
SELECT a.merchant_id, a.account_title, t.day_total::DECIMAL(18,2) AS day_total
FROM ({ACTIVE_MERCHANTS_SQL}) a LEFT JOIN totals t ON a.merchant_id = t.merchant_id
"""

FEED_VALIDATION_SQL = """
WITH f AS (
  SELECT *, CASE WHEN transaction_nr IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY transaction_nr) END AS copies
  FROM txn_feed)
SELECT * EXCLUDE (copies) FROM (
  SELECT transaction_nr, download_ts, terminal_id, card_id, transaction_ts, card_old_value, amount, card_new_value,
         status, error_code, copies,
         list_sort(list_filter([
           CASE WHEN transaction_nr IS NULL THEN 'null_number' END,
           CASE WHEN copies >= 2 THEN 'repeated_number' END,
           CASE WHEN terminal_id IS NULL OR terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL)
                THEN 'unknown_terminal' END,
           CASE WHEN card_id IS NULL OR NOT regexp_full_match(card_id, '[0-9]{17}') THEN 'bad_card' END,
           CASE WHEN transaction_ts IS NULL OR download_ts IS NULL THEN 'null_time' END,
           CASE WHEN card_old_value IS NULL OR amount IS NULL OR card_new_value IS NULL THEN 'null_money' END,
           CASE WHEN status IS NULL OR status NOT IN ('C', 'E') THEN 'bad_status' END
         ], lambda r: r IS NOT NULL)) AS reasons
  FROM f)
WHERE len(reasons) > 0
"""

MERCHANT_MASTER_ISSUES_SQL = """
SELECT merchant_id, last_name, reasons AS issues FROM (
  SELECT merchant_id, last_name,
         list_sort(list_filter([
           CASE WHEN merchant_id IS NOT NULL AND count(*) OVER (PARTITION BY merchant_id) >= 2 THEN 'repeated_id' END,
           CASE WHEN merchant_id IS NULL THEN 'null_id' END,
           CASE WHEN last_name IS NULL THEN 'null_name' END,
           CASE WHEN regexp_matches(last_name, '^\\s|\\s$') THEN 'untrimmed_name' END,
           CASE WHEN length(last_name) > 31 THEN 'long_name' END,
           CASE WHEN account_title IS NULL OR length(account_title) > 32 THEN 'long_title' END,
           CASE WHEN bank_bsb IS NULL OR NOT regexp_full_match(bank_bsb, '[0-9]{6}') THEN 'bad_bsb' END,
           CASE WHEN bank_account IS NULL OR NOT regexp_full_match(bank_account, '[0-9]{1,9}') THEN 'bad_account' END
         ], lambda r: r IS NOT NULL)) AS reasons
  FROM merchants)
WHERE len(reasons) > 0
"""

TERMINAL_MASTER_ISSUES_SQL = """
SELECT terminal_id, rows, issues FROM (
  SELECT terminal_id, count(*) AS rows,
         list_sort(list_filter([
           CASE WHEN count(*) >= 2 THEN 'repeated' END,
           CASE WHEN count(*) FILTER (WHERE merchant_id IS NULL) > 0 THEN 'null_merchant' END,
           CASE WHEN count(*) FILTER (WHERE merchant_id IS NOT NULL
                    AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)) > 0
                THEN 'unknown_merchant' END,
           CASE WHEN count(DISTINCT merchant_id) >= 2 THEN 'conflicting_merchants' END
         ], lambda r: r IS NOT NULL)) AS issues
  FROM terminals GROUP BY terminal_id)
WHERE len(issues) > 0
"""

REPLAY_SETTLEMENTS_SQL = f"""
WITH RECURSIVE
days AS (
  SELECT d::DATE AS d, row_number() OVER (ORDER BY d) AS i,
         CASE WHEN d::DATE = last_day(d::DATE) THEN 0.00 ELSE {_DMIN} END AS m
  FROM range(DATE '2025-02-02', DATE '2025-04-01', INTERVAL 1 DAY) r(d)),
daily AS (
  SELECT o.merchant_id, o.last_name, x.download_ts::DATE AS d, coalesce(sum(x.amount), 0) AS t
  FROM loaded_txns x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id
  WHERE x.download_ts::DATE BETWEEN DATE '2025-02-02' AND DATE '2025-03-31'
  GROUP BY 1, 2, 3),
grp AS (SELECT DISTINCT merchant_id, last_name FROM daily),
walk(merchant_id, last_name, i, bal, paid) AS (
  SELECT merchant_id, last_name, 0::BIGINT, 0::DECIMAL(28,2), NULL::DECIMAL(28,2) FROM grp
  UNION ALL
  SELECT w.merchant_id, w.last_name, w.i + 1,
         CASE WHEN w.bal + coalesce(dl.t, 0) > dy.m THEN 0 ELSE w.bal + coalesce(dl.t, 0) END,
         CASE WHEN w.bal + coalesce(dl.t, 0) > dy.m THEN w.bal + coalesce(dl.t, 0) END
  FROM walk w JOIN days dy ON dy.i = w.i + 1
  LEFT JOIN daily dl ON dl.merchant_id = w.merchant_id AND dl.last_name IS NOT DISTINCT FROM w.last_name AND dl.d = dy.d)
SELECT dy.d AS settle_date, w.merchant_id, w.last_name AS merchant_name,
       strftime(dy.d, '%m%d%Y') || lpad(row_number() OVER (ORDER BY dy.d, w.merchant_id NULLS LAST, w.last_name NULLS LAST)::VARCHAR, 7, '0')
         AS lodge_ref,
       w.paid::DECIMAL(18,2) AS total_amount
FROM walk w JOIN days dy ON dy.i = w.i
WHERE w.paid IS NOT NULL
"""


# -- running accounts ------------------------------------------------------------------

_DISTINCT_OWNERS = "(SELECT DISTINCT terminal_id, merchant_id FROM terminals WHERE merchant_id IS NOT NULL)"


def merchant_account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's running account: opening balance, takings, payments and closing balance per day."""
    t = _tables(spark, root)
    return accounts.merchant_account_ledger(t.loaded_txns, t.terminals, t.settlement_history)


MERCHANT_ACCOUNT_LEDGER_SQL = f"""
WITH moves AS (
  SELECT o.merchant_id, x.download_ts::DATE AS d, coalesce(x.amount, 0) AS came, 0 AS went
  FROM loaded_txns x JOIN {_DISTINCT_OWNERS} o ON x.terminal_id = o.terminal_id WHERE x.download_ts IS NOT NULL
  UNION ALL
  SELECT merchant_id, settle_date, 0, coalesce(total_amount, 0) FROM settlement_history
  WHERE merchant_id IS NOT NULL AND settle_date IS NOT NULL AND lodge_ref IS NOT NULL),
days AS (SELECT merchant_id, d, sum(came) AS came, sum(went) AS went FROM moves GROUP BY merchant_id, d),
balances AS (SELECT *, sum(came - went) OVER (PARTITION BY merchant_id ORDER BY d) AS closing FROM days)
SELECT merchant_id, d AS account_date,
       coalesce(lag(closing) OVER (PARTITION BY merchant_id ORDER BY d), 0)::DECIMAL(18,2) AS opening_balance,
       came::DECIMAL(18,2) AS takings, went::DECIMAL(18,2) AS paid, closing::DECIMAL(18,2) AS closing_balance
FROM balances
"""


def merchant_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: paid for repeated or later corrected transactions, their true worth, and the difference."""
    t = _tables(spark, root)
    return accounts.merchant_corrections(t.txn_feed, t.loaded_txns, t.terminals)


MERCHANT_CORRECTIONS_SQL = f"""
WITH versions AS (
  SELECT *, CASE WHEN transaction_nr IS NULL
                 THEN (download_ts, terminal_id, card_id, transaction_ts, card_old_value, amount, card_new_value, status, error_code)::VARCHAR
            END AS content
  FROM (SELECT * FROM loaded_txns UNION ALL SELECT *, NULL FROM txn_feed)),
ranked AS (
  SELECT *, bool_or(lodge_ref IS NOT NULL) OVER (PARTITION BY transaction_nr, content) AS was_paid,
         row_number() OVER (PARTITION BY transaction_nr, content
           ORDER BY download_ts DESC NULLS LAST, amount DESC NULLS LAST, terminal_id DESC NULLS LAST) AS place
  FROM versions),
sums AS (
  SELECT terminal_id, 0 AS paid, coalesce(amount, 0) AS due FROM ranked WHERE was_paid AND place = 1
  UNION ALL
  SELECT terminal_id, coalesce(amount, 0), 0 FROM loaded_txns WHERE lodge_ref IS NOT NULL)
SELECT o.merchant_id, sum(paid)::DECIMAL(18,2) AS paid, sum(due)::DECIMAL(18,2) AS due,
       (sum(due) - sum(paid))::DECIMAL(18,2) AS correction
FROM sums s JOIN {_DISTINCT_OWNERS} o ON s.terminal_id = o.terminal_id GROUP BY o.merchant_id
"""


def merchant_payout_forecast(spark: SparkSession, root: str, today: dt.date = RUN_CLOCK.date()) -> DataFrame:
    """Per merchant, when its carried balance plus average daily takings would next pass the payout minimum."""
    t = _tables(spark, root)
    tx = t.loaded_txns.unionByName(ingest_ops.new_feed_rows(t.txn_feed, t.loaded_txns))
    return accounts.merchant_payout_forecast(tx, t.terminals, t.merchants, _dmin_or_none(t), today)


MERCHANT_PAYOUT_FORECAST_SQL = f"""
WITH sums AS (
  SELECT o.merchant_id, o.last_name, coalesce(sum(x.amount), 0) AS takings,
         coalesce(sum(x.amount) FILTER (WHERE x.lodge_ref IS NULL), 0) AS unsettled
  FROM {_RUN_TX} x JOIN {_OWNERS} o ON x.terminal_id = o.terminal_id GROUP BY o.merchant_id, o.last_name),
days AS (SELECT count(DISTINCT download_ts::DATE)::HUGEINT AS n FROM {_RUN_TX}),
base AS (
  SELECT merchant_id, last_name, CASE WHEN unsettled > {_DMIN} THEN 0 ELSE unsettled END::DECIMAL(18,2) AS carried,
         (sign(takings) * ((2 * abs(takings * 100)::HUGEINT + n) // (2 * n)) / 100)::DECIMAL(18,2) AS daily
  FROM sums, days WHERE {_DMIN} IS NOT NULL),
paid AS (
  SELECT merchant_id, last_name, min(k) AS k
  FROM base, range(1, 366) r(k)
  WHERE carried + daily * k::INTEGER > CASE WHEN DATE '2025-04-08' + k::INTEGER = last_day(DATE '2025-04-08' + k::INTEGER)
                                            THEN 0 ELSE {_DMIN} END
  GROUP BY merchant_id, last_name)
SELECT b.merchant_id, b.last_name AS merchant_name, carried, daily AS daily_takings,
       DATE '2025-04-08' + k::INTEGER AS payout_date, (carried + daily * k::INTEGER)::DECIMAL(18,2) AS expected_amount
FROM base b LEFT JOIN paid p ON b.merchant_id = p.merchant_id AND b.last_name IS NOT DISTINCT FROM p.last_name
"""


def uncovered_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds that exceed what the card had spent at the merchant until then."""
    t = _tables(spark, root)
    return accounts.uncovered_refunds(t.loaded_txns, t.terminals)


UNCOVERED_REFUNDS_SQL = f"""
SELECT * FROM (
  SELECT o.merchant_id, x.card_id, x.transaction_nr, x.transaction_ts, x.amount,
         sum(x.amount) OVER (PARTITION BY x.card_id, o.merchant_id
           ORDER BY x.transaction_ts NULLS LAST, x.transaction_nr NULLS LAST, x.amount DESC
           ROWS UNBOUNDED PRECEDING)::DECIMAL(18,2) AS net_spent
  FROM loaded_txns x JOIN {_DISTINCT_OWNERS} o ON x.terminal_id = o.terminal_id
  WHERE x.card_id IS NOT NULL AND x.amount IS NOT NULL)
WHERE amount < 0 AND net_spent < 0
"""


def card_float_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Money left on all cards at the end of each day, which is owed to their holders."""
    return accounts.card_float_by_day(_tables(spark, root).loaded_txns)


CARD_FLOAT_BY_DAY_SQL = f"""
WITH known AS (
  SELECT * FROM loaded_txns WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL AND card_new_value IS NOT NULL),
ends AS (
  SELECT card_id, transaction_ts::DATE AS d, last(card_new_value ORDER BY {_CARD_ORDER}) AS balance FROM known GROUP BY ALL),
spans AS (
  SELECT *, coalesce(lead(d) OVER (PARTITION BY card_id ORDER BY d), DATE '9999-12-31') AS until FROM ends)
SELECT days.d AS balance_date, count(*) AS cards,
       sum(greatest(balance, 0))::DECIMAL(18,2) AS outstanding, sum(least(balance, 0))::DECIMAL(18,2) AS overdrawn
FROM (SELECT DISTINCT d FROM ends) days JOIN spans ON spans.d <= days.d AND days.d < spans.until
GROUP BY days.d
"""
