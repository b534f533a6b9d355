"""Quality rules whose cutoffs keep the share of wrongly rejected documents below a limit.

Each document is measured (symbols, repeated lines and words, capitals, word
length). Documents labelled good then set the cutoffs, apart for every
language, in two halves that share no document:

1. The first half proposes cutoffs: level by level, each measure is cut a
   little deeper into the values that good documents have.
2. The second half, the holdout, tests the levels. The exact binomial
   probability of seeing so few rejections, if the true share of good
   documents rejected were above the limit, must be below the allowed error.
   Levels are tested from the most lenient on until one fails, so they need no
   correction among themselves; the error is divided by the number of languages.

Everything is a column expression: no Python runs on the rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.exact_dedup import WHITE_SPACE
from tapsettle.llm.tables import read_columns, settled

SYMBOLS = "#*$%&|<>"
#: Words in a window; windows found twice mark their words as repeated.
WINDOW = 5
#: Largest share of good documents that the cutoffs may reject, and the chance that it is exceeded anywhere.
LIMIT = 0.01
ERROR = 0.05
#: Share of the proposing half that each measure may cut off, level by level.
LEVELS = (0.0, 0.0005, 0.001, 0.0015, 0.002, 0.003, 0.004, 0.005, 0.0075, 0.01)
#: Measures by which a document can be rejected; high values are bad.
MEASURES = {
    "symbols": lambda: F.col("n_symbols") / F.col("word_chars"),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
    "repeated_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "capitals": lambda: F.col("n_capitals") / F.col("n_words"),
    "long_words": lambda: F.col("word_chars") / F.col("n_words"),
    "short_words": lambda: F.col("n_words") / F.col("word_chars"),
}


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), characters, text)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts behind the rules, one row per input row, beside the columns of ``docs`` other than ``text``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_lines``, the lines with a word; ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, the words in five-word windows found more
    than once; ``n_capitals``, the words in capitals. NULL counts as the empty text.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *kept,
        F.length(_without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
    )
    counted = [*kept, "word_chars", "n_symbols"]
    hashed = split.select(
        *counted,
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: (w == F.upper(w)) & (w != F.lower(w)))).cast("long").alias("n_capitals"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    counted += ["n_words", "n_lines", "n_dup_lines", "n_capitals"]
    windows = F.transform(
        F.sequence(F.lit(0), F.size("codes") - WINDOW),
        lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(WINDOW)]),
    )
    windowed = hashed.select(*counted, F.when(F.size("codes") >= WINDOW, windows).alias("windows"))
    # Equal windows are neighbours once sorted; texts without any skip the sort.
    in_order = F.sort_array(F.transform("windows", lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
    ordered = windowed.select(
        *counted, F.when(F.size("windows") > F.size(F.array_distinct("windows")), in_order).alias("ordered")
    )
    repeated = F.zip_with(
        "ordered", F.slice("ordered", F.lit(2), F.size("ordered")),
        lambda one, next_: F.when(one["code"] == next_["code"], F.array(one["at"], next_["at"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(repeated, lambda pair: pair.isNotNull()))))
    started = ordered.select(*counted, F.when(F.col("ordered").isNotNull(), starts).alias("starts"))
    covered = F.zip_with(
        "starts", F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(0))),
        lambda start, next_: F.least(F.lit(WINDOW), F.coalesce(next_ - start, F.lit(WINDOW))),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words)
    return started.select(*counted, F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def _log_factorial(x: Column) -> Column:
    """Natural logarithm of x!, by Stirling's series for (x + 7)! and the seven factors beyond x."""
    z = x + 8
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - reduce(lambda a, b: a + b, [F.log(x + i) for i in range(1, 8)])


def binomial_at_most(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials that each succeed with ``share``; 1 from the mean on.

    The terms are added from ``k`` downwards until they no longer count.
    """
    k, n = k.cast("double"), n.cast("double")
    log_last = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share)
    odds = (1 - share) / share
    steps = F.least(k, 10 * F.sqrt(n * share) + 100).cast("long")
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda so_far, j: F.struct(
            (so_far["term"] * (k - j) / (n - k + j + 1) * odds).alias("term"),
            (so_far["total"] + so_far["term"]).alias("total"),
        ),
        lambda so_far: so_far["total"],
    )
    return F.when(k >= n * share, 1.0).otherwise(F.exp(log_last) * total)


def _level(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with the first level at which a measure exceeds its cutoff; their number if none does, NULL without cutoffs."""

    def first_exceeded(measure: str) -> Column:
        return F.size(F.filter(f"cut_{measure}", lambda cut: F.coalesce(F.col(measure) <= cut, F.lit(True))))

    return (
        measured.join(cutoffs, "stratum", "left")
        .withColumn("level", F.when(F.col("cut_symbols").isNotNull(), F.least(*map(first_exceeded, MEASURES))))
        .drop(*[f"cut_{m}" for m in MEASURES])
    )


def judged(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = LIMIT, error: float = ERROR
) -> DataFrame:
    """Measures of every document and whether it is kept.

    ``docs`` holds ``doc_id``, ``text`` and the column named by ``stratum``;
    ``labels`` holds ``doc_id`` and ``quality`` (1 is good). A document fails
    at once with under ten words or more than a fifth of them repeated.
    Otherwise it is rejected where a measure exceeds the cutoff of its
    stratum. With probability ``1 - error``, no stratum loses more than
    ``limit`` of its good documents to the cutoffs.

    A stratum with too few labels to prove that rejects nothing by cutoffs. NULL
    is a stratum of its own. NULL texts count as empty; repeated rows are
    judged alike; an empty table gives an empty result.
    """
    measured = text_measures(docs.select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), "text"))
    few = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = settled(measured.withColumn("base_failed", few))
    valued = measured.select("*", *[F.when(~few, value()).alias(m) for m, value in MEASURES.items()])

    good = labels.where("quality = 1").select("doc_id").distinct()
    examples = valued.where("NOT base_failed").join(good, "doc_id", "left_semi")
    half = F.pmod(F.xxhash64("doc_id", F.lit("holdout")), F.lit(2))
    shares = F.array(*[F.lit(1 - level) for level in LEVELS])
    cutoffs = settled(
        examples.where(half == 0).groupBy("stratum")
        .agg(*[F.percentile_approx(m, shares, 10_000).alias(f"cut_{m}") for m in MEASURES])
    )
    allowed = error / max(1, cutoffs.count())
    rejected = F.array(*[F.sum((F.col("level") <= level).cast("long")) for level in range(len(LEVELS))])
    proven = (
        _level(examples.where(half == 1), cutoffs).where("level IS NOT NULL").groupBy("stratum")
        .agg(F.count(F.lit(1)).alias("tested"), rejected.alias("rejected"))
        .select("stratum", F.size(F.filter("rejected", lambda k: binomial_at_most(k, F.col("tested"), limit) <= allowed)).alias("proven"))
    )
    passed = F.coalesce(F.col("level") >= F.coalesce("proven", F.lit(0)), F.lit(True))
    return _level(valued, cutoffs).join(proven, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & passed).alias("kept"),
        F.coalesce("proven", F.lit(0)).alias("levels_proven"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judged(
        read_columns(spark, root, "documents", "doc_id", "text", "lang"),
        read_columns(spark, root, "labels", "doc_id", "quality"),
    )


TEXT_MEASURES_SQL = r"""
WITH t AS (
  SELECT doc_id, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)),
                     lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
w AS (
  SELECT doc_id, i, words[i : i + 4] AS five
  FROM t, unnest(range(1, len(words) - 3)) AS u(i)),
r AS (
  SELECT doc_id, i FROM w
  QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
c AS (
  SELECT doc_id, count(DISTINCT i + k) AS n FROM r, range(5) AS s(k) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words
FROM t LEFT JOIN c USING (doc_id)
"""
