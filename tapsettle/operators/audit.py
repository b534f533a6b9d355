"""Card balance audit: continuity breaks and arithmetic errors.

Each check needs the card's previous new balance. A window partitioned by
card would put a very busy card's whole history into one task, so instead
the card histories are numbered in one global order (card, then history
order) with range partitioning - a hot card spreads over many partitions -
and each row looks at the row before it within a short block of consecutive
numbers. The last row of a block is handed to the next block as well, so no
row misses its predecessor and nothing has to be joined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsettle.functions.numbering import with_sequence
from tapsettle.functions.ordering import by_card_order
from tapsettle.operators.attribution import distinct_owners
from tapsettle.sources.schemas import MONEY

#: A new balance of -1.00 means "no previous balance" to the packaged audit.
NO_BALANCE = Decimal("-1.00")
#: A block holds 2 to this power consecutive rows.
BLOCK_BITS = 12

FINDING_COLUMNS = [
    "finding",
    "transaction_nr",
    "card_id",
    "transaction_ts",
    "card_old_value",
    "amount",
    "card_new_value",
]


def previous_card_balance(
    tx: DataFrame, keep: list[str] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Each card row with ``prev_new_value``, the new balance of the row before it.

    Rows with a NULL card are left out; a card's first row gets NULL.
    ``keep`` passes extra columns through; ``carry`` also returns the
    previous row's value of each named column as ``prev_<name>``.
    """
    base = ["transaction_nr", "card_id", "transaction_ts", "card_old_value", "amount", "card_new_value"]
    cols = base + [c for c in (keep or []) if c not in base]
    carried = list(carry or [])
    order_only = [c for c in ("terminal_id", "download_ts") if c not in cols]
    cards = tx.filter(F.col("card_id").isNotNull()).select(*cols, *order_only)
    ordered = with_sequence(cards, by_card_order(), name="_seq")
    block = F.shiftright("_seq", BLOCK_BITS)
    is_last = F.shiftright(F.col("_seq") + 1, BLOCK_BITS) > block
    placed = ordered.select("*", F.explode(F.when(is_last, F.array(block, block + 1)).otherwise(F.array(block))).alias("_block"))
    in_block = Window.partitionBy("_block").orderBy("_seq")
    same_card = F.lag("card_id").over(in_block) == F.col("card_id")

    def before(column: str) -> Column:
        return F.when(same_card, F.lag(column).over(in_block))

    return (
        placed.select(
            *cols,
            before("card_new_value").cast(MONEY).alias("prev_new_value"),
            *[before(c).alias(f"prev_{c}") for c in carried],
            (F.col("_block") == block).alias("_own"),
        )
        .filter("_own")
        .drop("_own")
    )


def _checked(compat: bool):
    prev = F.col("prev_new_value")
    if compat:
        return prev.isNotNull() & (prev != F.lit(NO_BALANCE))
    return prev.isNotNull()


def continuity_flag(compat: bool = True):
    """Old balance differs from the card's previous new balance."""
    cond = F.col("card_old_value").isNotNull() & (F.col("card_old_value") != F.col("prev_new_value"))
    return _checked(compat) & cond


def arithmetic_flag(compat: bool = True):
    """Old balance minus amount differs from the new balance.

    ``compat`` checks only rows the previous-balance rule lets through (a
    card's first row never); otherwise every row with all three values is.
    """
    wrong = (F.col("card_old_value") - F.col("amount")) != F.col("card_new_value")
    wrong = F.coalesce(wrong, F.lit(False))
    return (_checked(True) & wrong) if compat else wrong


def balance_continuity_breaks(tx: DataFrame) -> DataFrame:
    prev = previous_card_balance(tx)
    return prev.filter(F.coalesce(continuity_flag(True), F.lit(False))).select(
        "transaction_nr",
        "card_id",
        "transaction_ts",
        "card_old_value",
        F.col("prev_new_value"),
        (F.col("card_old_value") - F.col("prev_new_value")).cast(MONEY).alias("gap"),
    )


def balance_arithmetic_errors(tx: DataFrame) -> DataFrame:
    prev = previous_card_balance(tx)
    return prev.filter(F.coalesce(arithmetic_flag(True), F.lit(False))).select(
        "transaction_nr",
        "card_id",
        "transaction_ts",
        "card_old_value",
        "amount",
        "card_new_value",
        (F.col("card_old_value") - F.col("amount") - F.col("card_new_value")).cast(MONEY).alias("error"),
    )


def _findings(flagged: DataFrame, compat: bool) -> DataFrame:
    """One row per finding: a row failing both checks gives two rows."""
    kinds = F.array(
        F.when(F.coalesce(continuity_flag(compat), F.lit(False)), F.lit("continuity")),
        F.when(F.coalesce(arithmetic_flag(compat), F.lit(False)), F.lit("arithmetic")),
    )
    return (
        flagged.withColumn("_kinds", F.filter(kinds, lambda k: k.isNotNull()))
        .filter(F.size("_kinds") > 0)
        .select(F.explode("_kinds").alias("finding"), *flagged.columns)
    )


def fraud_report(tx: DataFrame, compat: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Both balance checks over every card history, one pass over the data.

    ``compat`` keeps the established rules (-1.00 sentinel, first row never
    checked); ``compat=False`` is the corrected audit, which checks
    arithmetic on every row, NULL cards included.
    """
    prev = previous_card_balance(tx, keep)
    found = _findings(prev, compat).select(*FINDING_COLUMNS, *[c for c in (keep or []) if c not in FINDING_COLUMNS])
    if compat:
        return found
    # Rows without a card have no history but still carry arithmetic.
    cardless = tx.filter(F.col("card_id").isNull())
    wrong = F.coalesce(
        (F.col("card_old_value") - F.col("amount")) != F.col("card_new_value"), F.lit(False)
    )
    extra = cardless.filter(wrong).select(
        F.lit("arithmetic").alias("finding"),
        *[c for c in FINDING_COLUMNS[1:]],
        *[c for c in (keep or []) if c not in FINDING_COLUMNS],
    )
    return found.unionByName(extra)


def abnormal_tables(findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The abnormal-accounts and abnormal-transactions tables of an audit run.

    Each holds the flagged row's number, card, time and balances; the
    download time, terminal, status, error code and reference stay NULL.
    """
    def project(kind: str) -> DataFrame:
        return findings.filter(F.col("finding") == kind).select(
            "transaction_nr",
            F.lit(None).cast("timestamp_ntz").alias("download_ts"),
            F.lit(None).cast("string").alias("terminal_id"),
            "card_id",
            "transaction_ts",
            "card_old_value",
            "amount",
            "card_new_value",
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("string").alias("error_code"),
            F.lit(None).cast("string").alias("lodge_ref"),
        )

    return project("continuity"), project("arithmetic")


def finding_changes(accounts: DataFrame, transactions: DataFrame, found: DataFrame) -> DataFrame:
    """How the findings of a new audit differ from the tables an earlier one left.

    One row per distinct finding that the two report a different number of
    times: ``new`` when the new audit has more ``copies`` of it, else ``cleared``.
    """
    def counted(rows: DataFrame, kind: Column, weight: int) -> DataFrame:
        return rows.select(kind.alias("finding"), *FINDING_COLUMNS[1:], F.lit(weight).alias("weight"))

    both = (
        counted(found, F.col("finding"), 1)
        .unionByName(counted(accounts, F.lit("continuity"), -1))
        .unionByName(counted(transactions, F.lit("arithmetic"), -1))
    )
    more = both.groupBy(*FINDING_COLUMNS).agg(F.sum("weight").alias("more")).filter("more <> 0")
    return more.select(
        F.when(F.col("more") > 0, "new").otherwise("cleared").alias("change"), F.abs("more").alias("copies"), *FINDING_COLUMNS
    )


def enrich_flagged(flags: DataFrame, tx: DataFrame) -> DataFrame:
    """Abnormal-table rows for flagged transaction numbers.

    ``flags`` holds ``transaction_nr`` values; each is joined to the stored
    transactions with that number, filling card, time, old balance, amount
    and new balance; download time, terminal, status, error code and
    reference stay NULL. A number stored more than once gives a row per copy.
    """
    details = tx.select("transaction_nr", "card_id", "transaction_ts", "card_old_value", "amount", "card_new_value")
    return flags.select("transaction_nr").join(details, "transaction_nr").select(
        "transaction_nr",
        F.lit(None).cast("timestamp_ntz").alias("download_ts"),
        F.lit(None).cast("string").alias("terminal_id"),
        "card_id",
        "transaction_ts",
        "card_old_value",
        "amount",
        "card_new_value",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("error_code"),
        F.lit(None).cast("string").alias("lodge_ref"),
    )


def flagged_details(flags: DataFrame, tx: DataFrame) -> DataFrame:
    """Card, time and balances of each flagged number, where exactly one stored transaction has it.

    Returns one row per number in ``flags`` with ``matches``, the stored
    transactions that have it; with none or several the details are NULL.
    """
    details = ["card_id", "transaction_ts", "card_old_value", "amount", "card_new_value"]
    stored = tx.groupBy("transaction_nr").agg(
        F.count(F.lit(1)).alias("matches"), *[F.first(c).alias(c) for c in details]
    )
    numbers = flags.select("transaction_nr").where("transaction_nr IS NOT NULL").distinct()
    return numbers.join(stored, "transaction_nr", "left").select(
        "transaction_nr", F.coalesce("matches", F.lit(0)).alias("matches"), *[F.when(F.col("matches") == 1, F.col(c)).alias(c) for c in details]
    )


def fraud_findings_by_merchant(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Audit findings counted per merchant of the terminal (NULL when none)."""
    found = fraud_report(tx, True, keep=["terminal_id"])
    owned = found.join(distinct_owners(terminals), "terminal_id", "left")
    return owned.groupBy("merchant_id").agg(
        F.count(F.when(F.col("finding") == "continuity", 1)).alias("continuity_findings"),
        F.count(F.when(F.col("finding") == "arithmetic", 1)).alias("arithmetic_findings"),
        F.count(F.lit(1)).alias("findings"),
    )


def card_topups(tx: DataFrame) -> DataFrame:
    """Per card: balance rises between taps (top-ups) and falls (money gone missing).

    A rise is an old balance above the previous new balance; a fall is the
    opposite. Cards with neither are left out. The -1.00 "no balance" marker
    is not treated as a balance.
    """
    prev = previous_card_balance(tx)
    gap = F.col("card_old_value") - F.col("prev_new_value")
    checked = prev.filter(
        F.col("prev_new_value").isNotNull()
        & (F.col("prev_new_value") != F.lit(NO_BALANCE))
        & F.col("card_old_value").isNotNull()
        & (gap != 0)
    )
    return (
        checked.groupBy("card_id")
        .agg(
            F.count(F.when(gap > 0, 1)).alias("topups"),
            F.coalesce(F.sum(F.when(gap > 0, gap)), F.lit(0)).cast(MONEY).alias("topped_up"),
            F.count(F.when(gap < 0, 1)).alias("shortfalls"),
            F.coalesce(F.sum(F.when(gap < 0, -gap)), F.lit(0)).cast(MONEY).alias("short_amount"),
        )
    )


def cloned_card_taps(tx: DataFrame, terminals: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of taps of one card within ``seconds`` at terminals that share no merchant.

    Taps meet by card and stretch of ``seconds``, the earlier one also in the
    next stretch, so a busy card is spread over all the time it was used.
    Repeated rows are one tap; taps at terminals without a merchant are left out.
    """
    at = F.col("transaction_ts").cast("timestamp").cast("long")
    taps = (
        tx.where("card_id IS NOT NULL AND terminal_id IS NOT NULL AND transaction_ts IS NOT NULL")
        .select("card_id", F.floor(at / seconds).alias("stretch"), "terminal_id", "transaction_ts", at.alias("at"))
        .distinct()
    )
    first = taps.select(
        "card_id", F.explode(F.array("stretch", F.col("stretch") + 1)).alias("stretch"),
        F.col("terminal_id").alias("first_terminal_id"), F.col("transaction_ts").alias("first_ts"), F.col("at").alias("first_at"),
    )
    second = taps.select(
        "card_id", "stretch", F.col("terminal_id").alias("second_terminal_id"), F.col("transaction_ts").alias("second_ts"), "at"
    )
    apart = F.col("at") - F.col("first_at")
    in_order = (F.col("first_ts") < F.col("second_ts")) | (
        (F.col("first_ts") == F.col("second_ts")) & (F.col("first_terminal_id") < F.col("second_terminal_id"))
    )
    pairs = first.join(second, ["card_id", "stretch"]).where(
        in_order & (apart <= seconds) & (F.col("first_terminal_id") != F.col("second_terminal_id"))
    )
    owners = distinct_owners(terminals).groupBy("terminal_id").agg(F.collect_set("merchant_id").alias("owners"))
    for side in ("first", "second"):
        pairs = pairs.join(owners.toDF(f"{side}_terminal_id", f"{side}_owners"), f"{side}_terminal_id")
    return pairs.where(~F.arrays_overlap("first_owners", "second_owners")).select(
        "card_id", "first_terminal_id", "first_ts", "second_terminal_id", "second_ts", apart.cast("int").alias("seconds_apart")
    )
