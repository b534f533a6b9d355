"""Which payments a bank can process, and why others have to wait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest amount that fits into the ten digits of a payment record.
LARGEST_AMOUNT = "99999999.99"


def checked_payments(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every dated payment with its bank details and what is wrong with it.

    A payment is fit (``in_file``) if exactly one merchant has its id, with a
    six-digit branch code and an account of at most nine digits, the amount
    fits into the file, and no other payment carries its reference.
    """
    owners = merchants.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("owners"),
        *[F.first(c).alias(c) for c in ("account_title", "bank_bsb", "bank_account")],
    )
    # References without a payment date count as uses, too.
    uses = settlements.where("lodge_ref IS NOT NULL").groupBy("lodge_ref").agg(F.count(F.lit(1)).alias("uses"))
    joined = settlements.where("settle_date IS NOT NULL").join(owners, "merchant_id", "left").join(uses, "lodge_ref", "left")
    known = F.coalesce(F.col("owners") == 1, F.lit(False))
    good_bsb = known & F.coalesce(F.col("bank_bsb").rlike(r"\A[0-9]{3}-?[0-9]{3}\z"), F.lit(False))
    good_account = known & F.coalesce(F.col("bank_account").rlike(r"\A[0-9]{1,9}\z"), F.lit(False))
    amount = F.col("total_amount")
    wrong = {
        "ambiguous_merchant": F.col("owners") > 1,
        "bad_account": known & ~good_account,
        "bad_amount": amount.isNull() | (amount <= 0) | (amount > F.lit(LARGEST_AMOUNT).cast("decimal(18,2)")),
        "bad_bsb": known & ~good_bsb,
        "bad_reference": F.col("lodge_ref").isNull() | (F.length("lodge_ref") > 15) | (F.col("uses") > 1),
        "unknown_merchant": F.col("owners").isNull(),
    }
    issues = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in wrong.items()]))
    digits = F.when(good_bsb, F.replace("bank_bsb", F.lit("-"), F.lit("")))
    return joined.select(
        "settle_date", "merchant_id", "lodge_ref", "total_amount", "account_title",
        digits.alias("bank_bsb"), F.when(good_account, F.col("bank_account")).alias("bank_account"), issues.alias("issues"),
    ).withColumn("in_file", F.size("issues") == 0)
