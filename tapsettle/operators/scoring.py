"""Learned tampering scores for card transactions.

The two balance rules flag tampering only where balances visibly break. A
logistic regression, trained on behaviour seen in card histories, scores
every transaction so that rows resembling flagged ones rank high even when
neither rule fires. The rule findings (the corrected audit) are the labels;
the features deliberately leave out the rules' own inputs (the balance gap
and the arithmetic error) and describe behaviour instead: payment size
against the card's usual size, time since the card's previous tap, taps in
the same second, balance level, negative or sentinel balances, refunds and
hour of day.

Cards are split by a hash of the card id: 80% train the model and 20% are
held out, and each row reports which side it was on, so the held-out
accuracy can be measured on the output. Training and scoring are Spark ML
jobs over the whole table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.operators.audit import NO_BALANCE, previous_card_balance
from tapsettle.session import configure
from tapsettle.sources.tables import Tables

FEATURES = [
    "log_amount",
    "amount_ratio",
    "refund",
    "log_gap_seconds",
    "same_second",
    "first_on_card",
    "log_balance",
    "negative_balance",
    "sentinel_balance",
    "hour",
]

#: Share of cards (by hash) held out from training.
HOLDOUT_SHARE = 0.2


def transaction_features(tx: DataFrame) -> DataFrame:
    """Behavioural features per card transaction, plus the rule label."""
    base = previous_card_balance(tx, keep=["terminal_id"], carry=["transaction_ts"])
    gap = F.col("transaction_ts").cast("timestamp").cast("long") - F.col("prev_transaction_ts").cast("timestamp").cast("long")
    with_prev_ts = base.withColumn("_gap_seconds", gap.cast("double"))
    card_stats = (
        tx.filter(F.col("card_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("card_id")
        .agg(F.avg(F.abs(F.col("amount")).cast("double")).alias("_usual"))
    )
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    new_value = F.coalesce(F.col("card_new_value").cast("double"), F.lit(0.0))
    prev_new = F.col("prev_new_value")
    label = (
        (prev_new.isNotNull() & F.col("card_old_value").isNotNull() & (F.col("card_old_value") != prev_new))
        | F.coalesce((F.col("card_old_value") - F.col("amount")) != F.col("card_new_value"), F.lit(False))
    )
    return with_prev_ts.join(card_stats, "card_id", "left").select(
        "transaction_nr",
        "card_id",
        "terminal_id",
        "transaction_ts",
        F.log1p(F.abs(amount)).alias("log_amount"),
        (F.abs(amount) / F.greatest(F.coalesce(F.col("_usual"), F.lit(1.0)), F.lit(0.01))).alias("amount_ratio"),
        (amount < 0).cast("double").alias("refund"),
        F.log1p(F.greatest(F.coalesce(F.col("_gap_seconds"), F.lit(86400.0 * 30)), F.lit(0.0))).alias("log_gap_seconds"),
        (F.coalesce(F.col("_gap_seconds"), F.lit(1.0)) == 0).cast("double").alias("same_second"),
        prev_new.isNull().cast("double").alias("first_on_card"),
        F.log1p(F.greatest(new_value, F.lit(0.0))).alias("log_balance"),
        (new_value < 0).cast("double").alias("negative_balance"),
        (F.col("card_new_value") == F.lit(NO_BALANCE)).cast("double").alias("sentinel_balance"),
        F.coalesce(F.hour("transaction_ts").cast("double"), F.lit(12.0)).alias("hour"),
        label.cast("double").alias("label"),
        (F.abs(F.xxhash64("card_id")) % 100 < int(HOLDOUT_SHARE * 100)).alias("holdout"),
    ).na.fill(0.0, subset=FEATURES)


def fit_and_score(features: DataFrame) -> DataFrame:
    """Train on non-held-out cards and score every row.

    The regression standardises the features itself. The assembled training
    rows are cached for the optimiser's passes and released once the model
    is fitted.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = assembler.transform(features.filter(~F.col("holdout"))).select("features", "label").persist()
    try:
        model = LogisticRegression(
            maxIter=100, regParam=0.01, tol=1e-5, standardization=True, labelCol="label", featuresCol="features"
        ).fit(training)
    finally:
        training.unpersist()
    scored = model.transform(assembler.transform(features))
    return scored.select(
        "transaction_nr",
        "card_id",
        "terminal_id",
        "transaction_ts",
        vector_to_array("probability")[1].alias("score"),
        (F.col("label") == 1.0).alias("rule_finding"),
        "holdout",
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on held-out cards, against the rule labels."""
    held = scored.filter(F.col("holdout")).select(
        F.col("score").alias("rawPrediction"), F.col("rule_finding").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)


def learned_fraud_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every card transaction of ``loaded_txns`` for likely tampering."""
    configure(spark)
    tx = Tables(spark, root).loaded_txns
    features = transaction_features(tx).checkpoint(eager=True)
    return fit_and_score(features)
