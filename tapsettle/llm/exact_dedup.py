"""Exact duplicates: equal texts up to white space, safe against huge groups of copies.

Copies are combined in three steps, each of which groups by the full text as
well as by its digest: within every task (the map side of the first
aggregate), then within salted parts of a digest's group, and last across the
salts. A text copied a billion times thus reaches the final step as one row
per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapsettle.llm.tables import read_columns, settled

#: Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256_hex(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lower-case hex digits."""
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, salts: int = 16, digest=sha256_hex) -> DataFrame:
    """Which document each one duplicates.

    Takes ``doc_id`` and ``text``. Texts are equal when identical after
    deleting white space; NULL counts as empty. Of equal texts the row with
    the most code points stays, then the smallest ``doc_id`` (NULL last).
    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that
    stays), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256`` of the text without white space. Rows repeated under one
    ``doc_id`` are one document: all of them are kept or none. A row without
    id is kept only where its whole group has none. An empty table gives an empty result.

    ``digest`` spreads texts over the cluster; texts that share a digest but
    differ are told apart by their content.
    """
    rows = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        normalised(F.col("text")).alias("body"),
    ).withColumn("digest", digest(F.col("body")))
    # The complement of an id orders ids backwards, so the largest pair is
    # the longest text with the smallest id.
    best = F.struct("length", F.bitwise_not("doc_id").alias("order"))
    salted = rows.groupBy(
        "digest", "body", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    ).agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("copies"))
    merged = (
        salted.repartition("digest")
        .groupBy("digest", "body")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
    )
    contents = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    classes = settled(
        merged.withColumn("contents", contents).select(
            "digest",
            F.when(F.col("contents") > 1, F.col("body")).alias("only_body"),
            F.bitwise_not("best.order").alias("keep_id"),
            F.col("copies").alias("group_size"),
        )
    )
    same = rows["digest"] == classes["digest"]
    if not classes.where("only_body IS NOT NULL").isEmpty():
        same = same & (F.col("only_body").isNull() | (F.col("only_body") == F.col("body")))
    return rows.join(classes, same).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        (rows["digest"] if digest is sha256_hex else sha256_hex(F.col("body"))).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate group of every document, and whether it is the one that stays."""
    return duplicate_groups(read_columns(spark, root, "documents", "doc_id", "text"))


EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body ORDER BY n DESC, doc_id)
"""
