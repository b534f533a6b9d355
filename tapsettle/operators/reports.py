"""The bank payment ("deskbank") file and the printed daily summary.

Lines are formatted in parallel with column expressions on the executors;
only the assembled ``(line_no, line)`` rows meet in the single writer task
that one named file needs. Bank and payer literals are parameters with the
established values as defaults.

``compat=True`` reproduces the established layouts exactly, including their
quirks (branch code printed from characters 3-5, debit code 13 for
merchants, footer totals in dollars, unpadded account numbers). Files made
that way are not fit to send to a bank; ``compat=False`` corrects them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsettle.functions.dates import as_date
from tapsettle.functions.text import (
    branch_code,
    centred,
    join_fields,
    left_pad,
    number_text,
    right_pad,
    uncut,
    zero_pad,
)
from tapsettle.sources.schemas import MONEY


@dataclass(frozen=True)
class BankFileLayout:
    """Fixed values of the bank file and report, with the established defaults."""

    # Header record: bank, user name, user number and description.
    bank_code: str = "01WBC"
    user_name: str = "S/CARD BUS PAYMENTS"
    user_number: str = "038759"
    description: str = "INVOICES"
    # Detail record: transaction codes, indicator and trace account.
    debit_code: str = "13"
    credit_code: str = "50"
    indicator: str = "F"
    trace_bsb: str = "032-797"
    trace_account: str = "001005"
    remitter: str = "SMARTCARD TRANS"
    # Footer record: the balancing branch code.
    footer_bsb: str = "999-999"
    # File names.
    file_prefix: str = "13029285"
    # Report titles.
    system_title: str = "SMARTCARD SETTLEMENT SYSTEM"
    report_title: str = "DAILY DESKBANK SUMMARY"


DEFAULT_LAYOUT = BankFileLayout()


def settlements_for_date(settlements: DataFrame, merchants: DataFrame, day: dt.date | str) -> DataFrame:
    """One day's payments with each merchant's current name and bank details."""
    d = as_date(day)
    paid = settlements.filter(F.col("settle_date") == F.lit(d)).select("merchant_id", "lodge_ref", "total_amount")
    return paid.join(merchants, "merchant_id").select(
        "merchant_id",
        "lodge_ref",
        "total_amount",
        "last_name",
        "account_title",
        "bank_bsb",
        "bank_account",
    )


def control_totals(day_payments: DataFrame) -> DataFrame:
    """Count and sum of a day's payments; 0 and 0.00 on an empty day."""
    return day_payments.agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total"),
    )


def _account(compat: bool) -> Column:
    acct = F.col("bank_account")
    return acct if compat else F.lpad(uncut(F.coalesce(acct, F.lit("")), 9), 9, "0")


def deskbank_detail_line(compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT) -> Column:
    """The type-1 payment record of a joined settlement row; amount in cents."""
    cents = number_text(F.col("total_amount") * F.lit(100))
    code = layout.debit_code if compat else layout.credit_code

    def field(name: str) -> Column:
        # Corrected files keep a NULL field's width instead of dropping it.
        return F.col(name) if compat else F.coalesce(F.col(name), F.lit(""))

    return join_fields(
        "1",
        branch_code(field("bank_bsb"), compat) if compat else right_pad(branch_code(field("bank_bsb"), compat), 7),
        _account(compat),
        " ",
        code,
        zero_pad(cents if compat else uncut(F.coalesce(cents, F.lit("0")), 10), 10),
        right_pad(field("account_title"), 32),
        right_pad(F.lit(layout.indicator), 3),
        right_pad(field("lodge_ref") if compat else uncut(field("lodge_ref"), 15), 15),
        layout.trace_bsb,
        "   ",
        layout.trace_account,
        layout.remitter,
        "   ",
        "00000000",
    )


def deskbank_details(day_payments: DataFrame, compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT) -> DataFrame:
    return day_payments.select("merchant_id", "lodge_ref", deskbank_detail_line(compat, layout).alias("line"))


def _header_start(layout: BankFileLayout) -> str:
    """The type-0 record up to its date."""
    return (
        "0"
        + " " * 17
        + layout.bank_code
        + " " * 7
        + layout.user_name.ljust(26)[:26]
        + layout.user_number
        + layout.description.ljust(12)[:12]
    )


def header_line(day: dt.date | str, layout: BankFileLayout = DEFAULT_LAYOUT) -> str:
    return _header_start(layout) + as_date(day).strftime("%d%m%y")


def _footer(compat: bool, layout: BankFileLayout) -> Column:
    """The type-7 control record of a row with a day's ``payments`` and ``total``."""
    total = F.col("total") if compat else F.col("total") * F.lit(100)
    amount = zero_pad(number_text(total) if compat else uncut(number_text(total), 10), 10)
    return join_fields(
        "7",
        layout.footer_bsb,
        " " * 12,
        "0" * 10,
        amount,
        amount,
        " " * 24,
        zero_pad(F.col("payments") if compat else uncut(F.col("payments"), 6), 6),
    )


def footer_line(totals: DataFrame, compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The type-7 control record from the day's control totals (one row)."""
    return totals.select(_footer(compat, layout).alias("line"))


def deskbank_header_footer(day_payments: DataFrame, day: dt.date | str, compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT) -> DataFrame:
    footer = footer_line(control_totals(day_payments), compat, layout)
    spark = day_payments.sparkSession
    header = spark.createDataFrame([("header", header_line(day, layout))], "record string, line string")
    return header.unionByName(footer.select(F.lit("footer").alias("record"), "line"))


def _numbered(df: DataFrame, block: int) -> DataFrame:
    """Detail lines get line numbers ``block.rank`` ordered by merchant and reference."""
    return df.select(F.lit(block).alias("block"), "merchant_id", "lodge_ref", "line")


def deskbank_file_lines(day_payments: DataFrame, day: dt.date | str, compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Header, payment records in merchant and reference order, control footer.

    Returns ``(block, merchant_id, lodge_ref, line)``; sorting on the first
    three gives the file's line order.
    """
    spark = day_payments.sparkSession
    header = spark.createDataFrame(
        [(0, None, None, header_line(day, layout))],
        "block int, merchant_id bigint, lodge_ref string, line string",
    )
    details = _numbered(deskbank_details(day_payments, compat, layout), 1)
    footer = footer_line(control_totals(day_payments), compat, layout).select(
        F.lit(2).alias("block"),
        F.lit(None).cast("bigint").alias("merchant_id"),
        F.lit(None).cast("string").alias("lodge_ref"),
        "line",
    )
    return header.unionByName(details).unionByName(footer)


def summary_detail_line(compat: bool = True) -> Column:
    account = join_fields(branch_code(F.col("bank_bsb"), compat), F.col("bank_account"))
    if not compat:
        name = right_pad(F.coalesce(F.col("last_name"), F.lit("")), 31)
        mid = right_pad(F.coalesce(F.col("merchant_id").cast("string"), F.lit("")), 13)
    else:
        name = right_pad(F.col("last_name"), 31)
        mid = right_pad(F.col("merchant_id"), 13)
    return join_fields(
        mid,
        " ",
        name,
        " ",
        right_pad(account, 16),
        " " * 11,
        left_pad(number_text(F.col("total_amount")) if compat else uncut(F.coalesce(number_text(F.col("total_amount")), F.lit("")), 10), 10),
    )


def summary_details(day_payments: DataFrame, compat: bool = True) -> DataFrame:
    return day_payments.select("merchant_id", "lodge_ref", summary_detail_line(compat).alias("line"))


def summary_report_lines(
    day_payments: DataFrame,
    payer: DataFrame,
    day: dt.date | str,
    dispatch_date: dt.date | str,
    compat: bool = True,
    layout: BankFileLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The printed summary: titles, headings, merchant lines, payer line, totals, footer.

    ``payer`` is the paying organisation (one row). Returns
    ``(block, merchant_id, lodge_ref, line)`` like :func:`deskbank_file_lines`.
    The footer names the report file itself, as the established report does;
    ``compat=False`` names the bank file it summarises instead.
    """
    d = as_date(day)
    spark = day_payments.sparkSession
    names = report_file_names(d, layout)
    shown = names["report"] if compat else names["bank_file"]
    top = _report_top(F.lit(d), layout)
    closing = _report_closing(single_payer(payer), compat)
    bottom = _report_bottom(F.lit(shown), as_date(dispatch_date))
    one = spark.createDataFrame([(None,)], "merchant_id bigint")

    def placed(rows: DataFrame, block: int, lines: list[Column]) -> DataFrame:
        return rows.select(F.lit(block).alias("block"), F.lit(None).cast("bigint").alias("merchant_id"), F.posexplode(F.array(*lines)).alias("at", "line")).select(
            "block", "merchant_id", F.lpad(F.col("at").cast("string"), 3, "0").alias("lodge_ref"), "line"
        )

    details = _numbered(summary_details(day_payments, compat), 1)
    return (
        placed(one, 0, top).unionByName(details)
        .unionByName(placed(control_totals(day_payments), 2, closing)).unionByName(placed(one, 3, bottom))
    )


def _report_top(day: Column, layout: BankFileLayout) -> list[Column]:
    """Titles and headings of the report for ``day``."""
    heading = (
        "Merchant ID".ljust(14)
        + "Merchant Name".ljust(31)
        + "Account Number".ljust(18)
        + "Debit".rjust(11)
        + "Credit".rjust(10)
    )
    rule = " ".join(["-" * 13, "-" * 30, "-" * 17, "-" * 10, "-" * 10])
    return [
        F.lit(centred(layout.system_title)),
        F.lit(centred(layout.report_title)),
        F.concat(F.lit("Date "), F.date_format(day, "dd-MMM-yyyy")),
        F.lit(heading),
        F.lit(rule),
    ]


def _report_closing(payer: tuple[str | None, str | None, str | None], compat: bool) -> list[Column]:
    """The payer's balancing line and the totals, of a row with a day's ``total``."""
    title, bsb, account = payer
    total = number_text(F.col("total"))
    debit, credit = (total, total) if compat else (uncut(total, 11), uncut(total, 10))
    return [
        join_fields(
            " " * 14,
            right_pad(F.lit(title).cast("string"), 31),
            " ",
            right_pad(join_fields(branch_code(F.lit(bsb).cast("string"), compat), F.lit(account).cast("string")), 16),
            left_pad(debit, 11),
            " " * 10,
        ),
        F.lit(" " * 62 + "-" * 10 + "  " + "-" * 9),
        join_fields("BALANCE TOTAL", " " * 49, left_pad(debit, 11), left_pad(credit, 10)),
    ]


def _report_bottom(shown_name: Column, sent: dt.date) -> list[Column]:
    return [
        F.concat(F.lit("Deskbank file name : "), shown_name),
        F.lit(f"Dispatch Date      : {sent.strftime('%d %b %Y')}"),
        F.lit(""),
        F.lit(centred("*****  End of Report  *****")),
    ]


class PayerError(ValueError):
    """The paying organisation table does not hold exactly one row."""


def single_payer(payer: DataFrame) -> tuple[str | None, str | None, str | None]:
    """Title, branch code and account of the one paying organisation."""
    r = payer.agg(
        F.count(F.lit(1)).alias("n"),
        F.first("account_title").alias("account_title"),
        F.first("bank_bsb").alias("bank_bsb"),
        F.first("bank_account").alias("bank_account"),
    ).collect()[0]
    if r["n"] != 1:
        raise PayerError(f"expected one paying organisation, found {r['n']}")
    return r["account_title"], r["bank_bsb"], r["bank_account"]


def report_file_names(day: dt.date | str, layout: BankFileLayout = DEFAULT_LAYOUT) -> dict[str, str]:
    stamp = as_date(day).strftime("%d%m%Y")
    return {
        "bank_file": f"{layout.file_prefix}_DS_{stamp}.dat",
        "report": f"{layout.file_prefix}_DSREP_{stamp}.rpt",
    }


def _dated_name(kind: str, layout: BankFileLayout) -> Column:
    """Name of a row's file by its ``settle_date``."""
    start, end = report_file_names(dt.date(2000, 1, 1), layout)[kind].split("01012000")
    return F.concat(F.lit(start), F.date_format("settle_date", "ddMMyyyy"), F.lit(end))


def _dated(rows: DataFrame, name: Column, block: int, line: Column | list[Column]) -> DataFrame:
    """Lines of a file for every row: one line, or several in order."""
    lines = F.posexplode(F.array(*line) if isinstance(line, list) else F.array(line)).alias("place", "line")
    ids = ["merchant_id", "lodge_ref"] if block == 1 else [F.lit(None).cast("bigint").alias("merchant_id"), F.lit(None).cast("string").alias("lodge_ref")]
    return rows.select(name.alias("file_name"), F.lit(block).alias("block"), *ids, lines)


def line_order() -> list[Column]:
    """Order, within a file, of the lines that the two functions below return."""
    return [F.col(c).asc_nulls_last() for c in ("block", "place", "merchant_id", "lodge_ref", "line")]


def bank_files_by_date(days: DataFrame, payments: DataFrame, compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Lines of the bank files of all ``days``.

    ``days`` holds ``settle_date`` with its ``payments`` and ``total``;
    ``payments`` holds the joined payments of all dates.
    """
    name = _dated_name("bank_file", layout)
    header = F.concat(F.lit(_header_start(layout)), F.date_format("settle_date", "ddMMyy"))
    return (
        _dated(days, name, 0, header)
        .unionByName(_dated(payments, name, 1, deskbank_detail_line(compat, layout)))
        .unionByName(_dated(days, name, 2, _footer(compat, layout)))
    )


def reports_by_date(
    days: DataFrame, payments: DataFrame, payer: DataFrame, dispatch_date: dt.date, compat: bool = True, layout: BankFileLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Lines of the printed summaries of all ``days``, as :func:`bank_files_by_date` gives those of the bank files."""
    name = _dated_name("report", layout)
    shown = name if compat else _dated_name("bank_file", layout)
    return (
        _dated(days, name, 0, _report_top(F.col("settle_date"), layout))
        .unionByName(_dated(payments, name, 1, summary_detail_line(compat)))
        .unionByName(_dated(days, name, 2, _report_closing(single_payer(payer), compat)))
        .unionByName(_dated(days, name, 3, _report_bottom(shown, dispatch_date)))
    )


def ordered_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` in file order, numbered without a single-task window."""
    from tapsettle.functions.numbering import with_sequence

    order = [
        F.col("block").asc(),
        F.col("merchant_id").asc_nulls_last(),
        F.col("lodge_ref").asc_nulls_last(),
        F.col("line").asc_nulls_last(),
    ]
    return with_sequence(lines, order, name="line_no").select("line_no", "line")
