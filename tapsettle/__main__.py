"""Run one named query over an input folder and write its result as parquet.

    python -m tapsettle QUERY ROOT OUT
    spark-submit tapsettle/__main__.py QUERY ROOT OUT

QUERY is a function name in :mod:`tapsettle.plans.jobs` (or one of the
streaming and scoring jobs), ROOT the folder holding the input tables and OUT
a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapsettle.operators import scoring
from tapsettle.plans import jobs
from tapsettle.streaming import audit, ingest, takings

Job = Callable[[SparkSession, str], DataFrame]

_EXTRA: dict[str, Job] = {
    "learned_fraud_scores": scoring.learned_fraud_scores,
    "streaming_balance_audit": audit.streaming_balance_audit,
    "streaming_feed_ingest": ingest.streaming_feed_ingest,
    "streaming_hourly_takings": takings.streaming_hourly_takings,
    "streaming_merchant_takings": takings.streaming_merchant_takings,
}


def find_job(name: str) -> Job:
    """The job function called ``name``."""
    if name in _EXTRA:
        return _EXTRA[name]
    job = getattr(jobs, name, None)
    if name.startswith("_") or not callable(job):
        raise SystemExit(f"unknown query: {name}")
    return job


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="tapsettle", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("root")
    parser.add_argument("out")
    args = parser.parse_args(argv)
    job = find_job(args.query)
    # Checkpoint files go as soon as nothing refers to them any more.
    builder = SparkSession.builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    session = spark or builder.appName(f"tapsettle {args.query}").getOrCreate()
    job(session, args.root).write.mode("errorifexists").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main(sys.argv[1:])
