"""Mixing sources to target weights by drawing fixed-length token blocks.

The texts of each source are laid end to end and packed into blocks of a fixed
number of words. The mix is a row of output shards, and every source has as
many slots in it as its target needs. The slots fall on the shards at random,
so each shard holds a multinomial draw from the slots of all sources, while
the whole mix meets its targets. A source's slots run through its blocks in a
pseudorandom order, once round after another, so that every block is taken
before any is taken again. Joining the drawn blocks to the documents in them
tells how many words of each document the mix takes.

Sources stay in a table throughout, as a crawl may have one for every site.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapsettle.functions.numbering import with_sequence
from tapsettle.llm.tables import read_columns, settled

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, block or document is taken more often than this.
MOST_REPEATS = 3
BLOCK_WORDS = 64
#: Slots of an output shard, on average.
SHARD_SLOTS = 1 << 16
#: Slots that one task turns into blocks.
TASK_SLOTS = 1 << 20
#: Rows after which a task passes a frame on.
FRAME_ROWS = 1 << 14
#: Parts into which each source is split to lay its documents end to end.
PARTS = 1024
#: What names a source: NULL is one of its own, told from the empty name.
SOURCE = ("unnamed", "source")


def with_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the sum of all ``source_size`` shared out by ``weight``, none above ``most`` times its size.

    What a capped source cannot take is shared among the others by weight,
    until none is above its cap. Each pass is one aggregate over the sources.
    """
    level, capped = 0.0, None
    over = lambda: F.col("weight") * level > F.col("source_size") * most
    while True:
        found = sources.agg(
            F.count_if(over()).alias("capped"),
            F.sum(F.when(over(), 0).otherwise(F.col("weight"))).alias("weight"),
            (F.sum("source_size") - most * F.sum(F.when(over(), F.col("source_size")).otherwise(0))).alias("left"),
        ).first()
        if found["capped"] == capped:
            return sources.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * float(most)))
        capped = found["capped"]
        level = float(found["left"]) / found["weight"] if found["weight"] else 0.0


def shard_counts(slots: int, shards: int, seed: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The shards on which a source's ``slots`` fall, each equally likely, and how many fall there."""
    draw = np.random.default_rng(seed)
    if slots < shards:
        return np.unique(draw.integers(shards, size=slots), return_counts=True)
    counts = draw.multinomial(slots, np.full(shards, 1 / shards))
    held = np.flatnonzero(counts)
    return held, counts[held]


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of ``range(size)`` at ``index``, chosen by ``key``.

    Four Feistel rounds permute the next even power of two; values outside
    the range are permuted again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        value = out[todo]
        left, right = value >> np.uint64(half), value & low
        for turn in range(4):
            mixed = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & low)
        value = left << np.uint64(half) | right
        out[todo] = value
        todo = todo[value >= size]
    return out.astype(np.int64)


def _frames(columns: Iterable[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Frames of at least ``FRAME_ROWS`` rows (the last may be shorter), as many sources have few rows each."""
    waiting, rows = [], 0
    for part in columns:
        waiting.append(part)
        rows += len(part["source_no"])
        if rows >= FRAME_ROWS:
            yield pd.DataFrame({name: np.concatenate([w[name] for w in waiting]) for name in part})
            waiting, rows = [], 0
    if waiting:
        yield pd.DataFrame({name: np.concatenate([w[name] for w in waiting]) for name in waiting[0]})


def drawn_blocks(sources: DataFrame, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix itself: one row per slot with its ``shard``, ``source_no`` and ``block``.

    Takes ``source_no``, ``source_size`` and ``target``. A fraction of a slot
    becomes a whole one with that probability.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    luck = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    # Slots are counted in a source's own blocks, of which the last may be short.
    wanted = F.floor(blocks * F.col("target") / F.col("source_size") + luck)
    filled = sources.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), F.least(wanted, blocks * MOST_REPEATS).alias("slots")
    )
    total = filled.agg(F.sum("slots")).first()[0] or 0
    shards = -(-total // shard_slots)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for source, size, slots in zip(batch["source_no"], batch["blocks"], batch["slots"]):
                    shard, count = shard_counts(slots, shards, (seed, source))
                    first = np.cumsum(count) - count
                    yield {
                        "source_no": np.full(len(shard), source), "blocks": np.full(len(shard), size),
                        "shard": shard, "first": first, "slots": count,
                    }

        return _frames(each())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    turn, index = np.divmod(np.arange(row.first, row.first + row.slots), row.blocks)
                    for t in np.unique(turn):
                        block = permuted(index[turn == t], row.blocks, MOST_REPEATS * row.source_no + int(t))
                        yield {
                            "shard": np.full(len(block), row.shard), "source_no": np.full(len(block), row.source_no), "block": block,
                        }

        return _frames(each())

    return (
        filled.where("slots > 0")
        .mapInPandas(draw, "source_no long, blocks long, shard long, first long, slots long")
        .repartition(total // TASK_SLOTS + 1, "source_no", "shard")
        .mapInPandas(place, "shard long, source_no long, block long")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How much of every document a mix of the sources takes.

    Takes ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``size`` (its words; NULL text: 0), ``source_size`` and
    ``target`` of its source in words, and ``taken``, the words the mix takes
    from it, repeats counted: at most three times its size. The same rows and
    seed give the same mix. NULL is a source of its own, after all others.
    Sources without words have target 0; an empty table gives an empty result.
    """
    sized = settled(
        docs.select(
            "doc_id",
            F.col("source").isNull().alias("unnamed"),
            F.coalesce("source", F.lit("")).alias("source"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    parts = settled(sized.groupBy(*SOURCE, "part").agg(F.sum("size").alias("words")))
    sizes = parts.groupBy(*SOURCE).agg(F.sum("words").alias("source_size"))
    in_turn = F.array(*(F.lit(float(w)) for w in weights))
    numbered = with_sequence(sizes, [F.col(c) for c in SOURCE], "source_no", start=0).withColumn(
        "weight", F.get(in_turn, F.pmod("source_no", F.lit(len(weights))).cast("int"))
    )
    sources = with_targets(settled(numbered))

    # Where each part of a source starts; a busy source is joined and laid out in parts.
    before = F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("part")) - F.col("words")
    starts = parts.withColumn("before", before).drop("words").join(sources.drop("weight"), [*SOURCE])
    within = Window.partitionBy(*SOURCE, "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.where("size > 0")
        .withColumn("until", F.sum("size").over(within))
        .join(starts, [*SOURCE, "part"])
        .withColumn("first", F.col("before") + F.col("until") - F.col("size"))
    )
    last = F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS)
    of_source = ("doc_id", "size", "source_size", "target")
    held = placed.select(
        *of_source, "source_no", "first", F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), last)).alias("block")
    )
    start = F.greatest("first", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    draws = drawn_blocks(sources, seed).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("draws"))
    taken = (
        held.withColumn("words", end - start)
        # The draws come from a short table of sources, so their size is underestimated; they must not be broadcast.
        .join(draws.hint("merge"), ["source_no", "block"], "left")
        .groupBy(*of_source, "source_no", "first")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("draws")), F.lit(0)).alias("taken"))
        .select(*of_source, "taken")
    )
    empty = sized.where("size = 0").join(starts, [*SOURCE, "part"]).select(*of_source, F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(empty)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words a mix of all sources, weighted 5, 2 and 1 in turn, takes from every document."""
    return mix_sources(read_columns(spark, root, "documents", "doc_id", "text", "source"))
