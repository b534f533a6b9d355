"""Connected components of a link table that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsettle.llm.tables import settled


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    # The join key is the complement of the node, so both join sides are
    # shuffled anew and adaptive execution can split a node with many links.
    return links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.bitwise_not("a").alias("key"), F.least("a", "least").alias("least")
    )


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mix")
    ).first()
    return row["n"], row["mix"]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``root`` (its smallest node).

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Links with a NULL end are ignored and an empty
    table gives an empty result. Nodes without a link to another node are
    not returned.

    Links are rewired in alternating rounds: first every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones,
    until nothing changes. The rounds grow with the logarithm of the longest
    chain; a node's neighbours are reduced by an aggregate and a join, never
    gathered in one place.
    """
    a, b = links.columns[:2]
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = settled(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_smallest_neighbour(both), F.bitwise_not("a") == F.col("key"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        least = _smallest_neighbour(large)
        small = (
            large.join(least, F.bitwise_not("a") == F.col("key"))
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = settled(small)
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
