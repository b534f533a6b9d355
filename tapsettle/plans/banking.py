"""Bank files of all settlement dates at once: publishing them again, and files fit for the bank.

As in :mod:`tapsettle.plans.jobs`, the DuckDB SQL of a result follows its query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.operators import bank_ready, reports
from tapsettle.session import configure, new_work_folder, shared_work_dir
from tapsettle.sources.files import read_text_files, write_text_files
from tapsettle.sources.once import publish
from tapsettle.sources.schemas import MONEY
from tapsettle.sources.tables import Tables


def _days(settlements: DataFrame, payments: DataFrame) -> DataFrame:
    """Every settlement date with the number and sum of its ``payments``, 0 where it has none."""
    totals = payments.groupBy("settle_date").agg(F.count(F.lit(1)).alias("payments"), F.sum("total_amount").alias("total"))
    dates = settlements.select("settle_date").where("settle_date IS NOT NULL").distinct()
    return dates.join(totals, "settle_date", "left").select(
        "settle_date", F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce("total", F.lit(0)).cast(MONEY).alias("total")
    )


def write_all_banking_files(
    settlements: DataFrame, merchants: DataFrame, payer: DataFrame, folder: str, dispatch: dt.date, compat: bool = True
) -> list[str]:
    """Write the bank file and the printed summary of every settlement date, replacing those of earlier runs."""
    shared_work_dir(settlements.sparkSession)
    payments = settlements.where("settle_date IS NOT NULL").join(merchants, "merchant_id").checkpoint(eager=True)
    days = _days(settlements, payments).checkpoint(eager=True)
    lines = reports.bank_files_by_date(days, payments, compat).unionByName(
        reports.reports_by_date(days, payments, payer, dispatch, compat)
    )
    return write_text_files(lines, folder, reports.line_order())


def republish_banking_files(
    spark: SparkSession, root: str, out_dir: str | None = None, dispatch: dt.date = dt.date(2025, 4, 8)
) -> DataFrame:
    """Write both files of every settlement date, then again over the first ones; returns what the bank files hold.

    The second run stands for the correction that makes a bank ask for all files anew.
    """
    configure(spark)
    t = Tables(spark, root)
    folder = out_dir or new_work_folder(spark, "files")
    for _ in ("first files", "files after the correction"):
        paths = write_all_banking_files(t.settlement_history, t.merchants, t.payer_org, folder, dispatch)
    bank_files = [p for p in paths if p.endswith(".dat")]
    if not bank_files:
        return spark.createDataFrame([], "settle_date date, line_no bigint, line string")
    day = F.to_date(F.regexp_extract("file_name", r"_DS_(\d{8})\.dat$", 1), "ddMMyyyy")
    return read_text_files(spark, bank_files).select(day.alias("settle_date"), "line_no", "line")


_PRINTED = r"regexp_replace(regexp_replace(({})::VARCHAR, '\.?0+$', ''), '^(-?)0\.', '\1.')"
REPUBLISH_BANKING_FILES_SQL = f"""
WITH p AS (
  SELECT s.settle_date, s.merchant_id, s.lodge_ref, s.total_amount, m.account_title, m.bank_bsb, m.bank_account
  FROM settlement_history s JOIN merchants m ON s.merchant_id = m.merchant_id WHERE s.settle_date IS NOT NULL),
d AS (
  SELECT settle_date, count(p.merchant_id) AS payments, coalesce(sum(total_amount), 0) AS total
  FROM (SELECT DISTINCT settle_date FROM settlement_history WHERE settle_date IS NOT NULL) LEFT JOIN p USING (settle_date)
  GROUP BY settle_date),
l AS (
  SELECT settle_date, 0 AS block, NULL AS merchant_id, NULL AS lodge_ref,
         '0' || repeat(' ', 17) || '01WBC' || repeat(' ', 7) || rpad('S/CARD BUS PAYMENTS', 26, ' ') || '038759'
         || rpad('INVOICES', 12, ' ') || strftime(settle_date, '%d%m%y') AS line
  FROM d
  UNION ALL
  SELECT settle_date, 1, merchant_id, lodge_ref,
         concat('1', substr(bank_bsb, 1, 3), '-', substr(bank_bsb, 3, 3), bank_account, ' 13',
                lpad({_PRINTED.format('total_amount * 100')}, 10, '0'), rpad(account_title, 32, ' '), rpad('F', 3, ' '),
                rpad(lodge_ref, 15, ' '), '032-797', '   ', '001005SMARTCARD TRANS', '   ', '00000000')
  FROM p
  UNION ALL
  SELECT settle_date, 2, NULL, NULL, '7999-999' || repeat(' ', 12) || repeat('0', 10)
         || repeat(lpad({_PRINTED.format('total')}, 10, '0'), 2) || repeat(' ', 24) || lpad(payments::VARCHAR, 6, '0')
  FROM d)
SELECT settle_date,
       row_number() OVER (PARTITION BY settle_date
                          ORDER BY block, merchant_id NULLS LAST, lodge_ref NULLS LAST, line) AS line_no, line
FROM l
"""


def bank_ready_payment_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every settlement date's payments that the bank can process; returns all payments with what is wrong.

    The files have whole branch codes and totals in cents. Payments set aside
    are published as the table ``exceptions`` in the same folder.
    """
    configure(spark)
    t = Tables(spark, root)
    folder = out_dir or new_work_folder(spark, "files")
    shared_work_dir(spark)
    payments = bank_ready.checked_payments(t.settlement_history, t.merchants).checkpoint(eager=True)
    fit = payments.where("in_file")
    days = _days(t.settlement_history, fit)
    write_text_files(reports.bank_files_by_date(days, fit, compat=False), folder, reports.line_order())
    cents = (F.col("total_amount") * 100).cast("bigint").alias("amount_cents")
    bsb = F.concat(F.substring("bank_bsb", 1, 3), F.lit("-"), F.substring("bank_bsb", 4, 3)).alias("bsb")
    shown = payments.select("settle_date", "merchant_id", "lodge_ref", bsb, "bank_account", cents, "issues", "in_file")
    publish(shown.where("NOT in_file"), f"{folder}/exceptions")
    return shown


BANK_READY_PAYMENT_FILES_SQL = r"""
WITH o AS (
  SELECT merchant_id, count(*) AS owners, any_value(bank_bsb) AS bank_bsb, any_value(bank_account) AS bank_account
  FROM merchants WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
u AS (SELECT lodge_ref, count(*) AS uses FROM settlement_history GROUP BY lodge_ref),
c AS (
  SELECT s.*, owners, coalesce(owners, 0) = 1 AS known, uses,
         CASE WHEN known AND regexp_full_match(bank_bsb, '[0-9]{3}-?[0-9]{3}') THEN replace(bank_bsb, '-', '') END AS bsb,
         CASE WHEN known AND regexp_full_match(bank_account, '[0-9]{1,9}') THEN bank_account END AS bank_account
  FROM settlement_history s LEFT JOIN o USING (merchant_id) LEFT JOIN u USING (lodge_ref)
  WHERE settle_date IS NOT NULL)
SELECT settle_date, merchant_id, lodge_ref, bsb[1:3] || '-' || bsb[4:6] AS bsb, bank_account,
       (total_amount * 100)::BIGINT AS amount_cents,
       list_filter([
         CASE WHEN owners > 1 THEN 'ambiguous_merchant' END,
         CASE WHEN known AND bank_account IS NULL THEN 'bad_account' END,
         CASE WHEN total_amount IS NULL OR total_amount <= 0 OR total_amount > 99999999.99 THEN 'bad_amount' END,
         CASE WHEN known AND bsb IS NULL THEN 'bad_bsb' END,
         CASE WHEN lodge_ref IS NULL OR length(lodge_ref) > 15 OR uses > 1 THEN 'bad_reference' END,
         CASE WHEN owners IS NULL THEN 'unknown_merchant' END], lambda x: x IS NOT NULL) AS issues,
       len(issues) = 0 AS in_file
FROM c
"""
