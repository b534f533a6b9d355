"""From raw documents to token ids for language-model training.

``STAGES`` lists the steps in order. Each takes the documents the step before
kept and returns those it keeps, with the same columns; the last returns token
ids. Without documents every step returns an empty table. ``run`` applies them
all, writing every step's result to the shared work folder, so a step never
repeats earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.exact_dedup import duplicate_groups, normalised, sha256_hex
from tapsettle.llm.mixture import mix_sources
from tapsettle.llm.pieces import encode_texts, read_model
from tapsettle.llm.simhash import simhash_groups
from tapsettle.llm.tables import read_columns, settled
from tapsettle.llm.toxicity import THRESHOLD, toxicity_of, trained_on
from tapsettle.session import new_work_folder
from tapsettle.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.3, by a model learned from the labels table.

    NULL and blank texts have nothing toxic in them and stay.
    """
    model = trained_on(docs, read_columns(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity_of(model)(F.coalesce("text", F.lit(""))) < THRESHOLD)


def row_key(docs: DataFrame) -> Column:
    """What tells documents apart: the id (NULL last) and, as an id may be repeated, a hash of the text."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], F.xxhash64(docs["text"]).alias("content"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, white space aside: the longest, then the one with the smallest id.

    A row without id stays only if no copy has one. Different texts under one
    id are judged apart.
    """
    groups = settled(duplicate_groups(docs).select("doc_id", "text_sha256", "kept"))
    digest = sha256_hex(normalised(docs["text"]))
    copies = groups.where("NOT kept").select(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_text"))
    same = docs["doc_id"].eqNullSafe(copies["copy_id"]) & (digest == copies["copy_text"])
    kept = docs.join(copies, same, "left_anti")
    repeated = groups.where("kept").groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    if repeated.isEmpty():
        return kept
    longest = F.max_by(F.struct(*[kept[c] for c in kept.columns]), F.length(F.coalesce("text", F.lit(""))))
    return kept.groupBy(kept["doc_id"], digest).agg(longest.alias("longest")).select("longest.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without id only if none has one."""
    groups = simhash_groups(docs.select(row_key(docs).alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, row_key(docs) == copies["copy"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, each as often as the mix takes its words.

    The part of a document's words beyond whole repeats decides by a hash of
    its id and text whether one more copy is taken, so the sources keep their shares.
    NULL and blank texts add no words to a mix and go.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + chance)).otherwise(0)
    taken = mix_sources(docs.select(row_key(docs).alias("doc_id"), "text", "source"))
    copies = taken.groupBy("doc_id").agg(F.max(times).cast("int").alias("times")).where("times > 0")
    wanted = copies.select(F.col("doc_id").alias("taken_key"), F.explode(F.array_repeat(F.lit(1), F.col("times")))).drop("col")
    return docs.join(wanted, row_key(docs) == wanted["taken_key"]).drop(wanted["taken_key"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; a NULL or empty text has none."""
    return encode_texts(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixture", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token ids."""
    folder = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
