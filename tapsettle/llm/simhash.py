"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a text in 64 bits; near copies differ in few of them.
Comparing all fingerprints with each other does not scale, so the search goes
in steps:

1. Equal fingerprints are merged, so copies cost one row however many.
2. Fingerprints meet only where they can match: of ``max_distance + 2``
   slices of the 64 bits, a match leaves at least two unchanged.
3. For those that meet, the Hamming distances to a table of reference
   fingerprints (pivots) are precomputed. Two fingerprints within ``k`` bits
   differ by at most ``k`` in each of these distances, so pairs with a larger
   difference in any coordinate are discarded.
4. The survivors' true distance is checked, and linked fingerprints form
   groups.

Where a template fills one slice pair with thousands of different
fingerprints, pairing them would grow with the square of their number. These
are linked exactly and in linear time through the fingerprints one bit away:
two fingerprints lie within two bits exactly if they share such a neighbour.
"""

from __future__ import annotations

import re
from itertools import combinations, repeat
from random import Random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.components import connected_components
from tapsettle.llm.tables import read_columns, settled

#: Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
PIVOTS = 16
#: Shingles hashed at once; bounds memory for very long texts.
_CHUNK = 1 << 17
#: Bits set in each byte value, and where each of eight bytes starts in a joint count.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_START = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of ``text``, unsigned.

    A-Z are lower-cased; every run of ``shingle_words`` words, repeats
    included, votes with its XXH64 value. A bit is set if it is set in more
    than half of them. Shorter texts are one shingle; a NULL or blank text
    has the fingerprint 0.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    votes = np.zeros((8, 8), dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : min(start + _CHUNK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        cells = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_START
        votes += np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(votes > total / 2, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = [simhash(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def pivot_distances(fingerprint: Column, pivots: int = PIVOTS) -> list[Column]:
    """Hamming distances to ``pivots`` fixed reference fingerprints."""
    draw = Random(SEED)
    references = [draw.getrandbits(64) - (1 << 63) for _ in range(pivots)]
    return [
        F.bit_count(fingerprint.bitwiseXOR(F.lit(r))).cast("byte").alias(f"pivot_{i}")
        for i, r in enumerate(references)
    ]


def _slice_keys(fingerprint: Column, max_distance: int) -> Column:
    """One key for each pair of bit slices: the pair's number and the bits in it."""
    parts = max_distance + 2
    bounds = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(bounds, bounds[1:])]
    keys = []
    for number, (x, y) in enumerate(combinations(masks, 2)):
        both = x | y
        signed = both - (1 << 64) if both >> 63 else both
        keys.append(F.struct(F.lit(number).alias("slices"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.explode(F.array(*keys))


def _through_neighbours(crowded: DataFrame) -> DataFrame:
    """Links of all fingerprints within two bits: those that share a neighbour one bit away.

    A neighbour has at most 65 fingerprints around it; each is tied to the
    smallest of them.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    around = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour")
    )
    return (
        around.groupBy("neighbour")
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
        .where("a <> b")
    )


def fingerprint_links(distinct: DataFrame, max_distance: int, crowd: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_distance`` bits apart.

    Not every close pair is returned, but every close pair is connected.
    ``crowd`` is the number of fingerprints in one slice pair beyond which
    they are linked through neighbours rather than pairwise; it changes the
    work, not the groups. The neighbour path needs ``max_distance`` 2; other
    distances are always compared pairwise.
    """
    keyed = distinct.select("fingerprint", _slice_keys(F.col("fingerprint"), max_distance).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    meeting = settled(keyed.join(shared, "key"))
    few = meeting if max_distance != 2 else meeting.where(F.col("members") <= crowd)
    table = few.select("key", "fingerprint", *pivot_distances(F.col("fingerprint")))
    x, y = table.alias("x"), table.alias("y")
    spread = F.greatest(*[F.abs(F.col(f"x.pivot_{i}") - F.col(f"y.pivot_{i}")) for i in range(PIVOTS)])
    apart = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    close = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & (spread <= max_distance)
        & (apart <= max_distance)
    )
    links = x.join(y, close).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    if max_distance != 2:
        return links
    crowded = meeting.where(F.col("members") > crowd).select("fingerprint").distinct()
    return links.unionByName(_through_neighbours(crowded))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 64
) -> DataFrame:
    """Near-duplicate group of every document.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits. NULL and blank texts have fingerprint 0
    and are linked like any other. Repeated rows stay repeated. A NULL
    ``doc_id`` keeps its row and never names a group; a group without any
    id has a NULL ``component_id``. An empty table gives an empty result.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must lie between 0 and 8")
    signed = settled(fingerprints(docs, shingle_words))
    classes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(classes.select("fingerprint"), max_distance, crowd)
    roots = connected_components(links)
    grouped = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owner = settled(grouped.join(first, "root").select("fingerprint", "component_id"))
    return signed.join(owner, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return simhash_groups(read_columns(spark, root, "documents", "doc_id", "text"))
