"""An append-only settlement store over the input tables.

Parquet tables cannot be updated in place, so the store never rewrites
history. It layers published *attempts* over the read-only input tables:

* ``attempts/<id>/ingested`` - feed rows an attempt took in;
* ``attempts/<id>/rows`` - for a settling attempt, every row that was open
  before it, partitioned into ``row_state=settled`` (stamped by this run)
  and ``row_state=open`` (still unsettled);
* ``attempts/<id>/settlements`` - the payments it made;
* ``commits`` - one row per published attempt, appended last.

An attempt becomes visible only when its commit row is appended, so a run
stopped at any point leaves nothing behind that readers can see, and a
restart simply starts a new attempt. The transactions table is then the
input's settled rows, plus every settling attempt's settled rows, plus the
open rows of the latest settling attempt (or of the input), plus rows taken
in by later attempts. Only the open rows - about one day of data - are
rewritten by a run; stamped history is written once.

Each commit takes the next sequence number by creating its claim file, which
only one run can do. Of two runs that began from the same state, the second to
finish therefore fails instead of paying again. Emptying the tables is a commit
too: readers then see only what was published after it, and nothing is deleted.

Stamped rows and payments would otherwise lie in one folder per past run. After
every :data:`MERGED_RUNS` runs a merging commit gathers them in one folder, and
as many merged folders are merged again, so readers open a number of folders
that grows with the logarithm of the runs, and a row is rewritten as rarely.

Archiving is a commit that splits the stamped rows: those of long-paid
references into the archive, the rest into a new working part. Readers see both
or neither, and numbers in the archive still count as loaded.

Withdrawing payments is a commit that lists them and writes their transactions
among the open rows. Stamped history is not rewritten: readers leave out the rows
stamped with a withdrawn reference, which no later payment is given again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapsettle.operators.ingest import first_download_day
from tapsettle.session import new_work_folder
from tapsettle.sources.once import claim, claimed, exists
from tapsettle.sources.schemas import COMMITS, RUN_LEDGER, SETTLEMENTS, TRANSACTIONS
from tapsettle.sources.tables import Tables

#: Kind of the attempts that the feed stream publishes.
STREAM_KIND = "stream_ingest"
#: Kind of the commits that empty the tables.
EMPTIED_KIND = "emptied"
#: Kinds of the commits that gather earlier runs' stamped rows and payments, and that archive stamped rows.
MERGED_KIND = "merged"
ARCHIVED_KIND = "archived"
#: Kind of the commits that take payments back.
WITHDRAWN_KIND = "withdrawn"
#: So many runs, or folders of equally many runs, are merged into one folder.
MERGED_RUNS = 30


class ConcurrentRun(RuntimeError):
    """Another run published after this one began; this one's results stay invisible."""


@dataclass(frozen=True)
class Attempt:
    """One run's private folder; invisible until committed."""

    attempt_id: str
    folder: str
    kind: str

    def path(self, part: str) -> str:
        return os.path.join(self.folder, part)


class SettlementStore:
    """Input tables under ``input_root`` plus published attempts under ``work_root``."""

    def __init__(self, spark: SparkSession, input_root: str, work_root: str, *, new: bool = False):
        self.spark = spark
        self.inputs = Tables(spark, input_root)
        self.work_root = work_root
        self._commits_path = os.path.join(work_root, "commits")
        self._log_cache: list | None = None
        self._claims_path = os.path.join(work_root, "claims")
        self._next_seq = 1
        if new:
            self._start_commit_log()
        else:
            self._ensure_commit_log()

    @classmethod
    def fresh(cls, spark: SparkSession, input_root: str) -> "SettlementStore":
        """A new, empty store over ``input_root`` in the shared work folder."""
        return cls(spark, input_root, new_work_folder(spark, "store"), new=True)

    # -- commit log -----------------------------------------------------

    def _start_commit_log(self) -> None:
        self.spark.createDataFrame([], COMMITS).write.mode("append").parquet(self._commits_path)
        self._log_cache, self._next_seq = [], 1

    def _ensure_commit_log(self) -> None:
        if not exists(self.spark, self._commits_path):
            self._start_commit_log()

    def commit_log(self) -> list:
        """Published attempts in commit order (one small row per run).

        Cached between this store's own commits, so a run sees one state
        from its first look at the store until it publishes.
        """
        if self._log_cache is None:
            rows = self.spark.read.schema(COMMITS).parquet(self._commits_path).collect()
            self._log_cache = sorted(rows, key=lambda r: r["commit_seq"])
            # A run that stopped while publishing leaves a claim without a commit.
            taken = [r["commit_seq"] for r in rows] + claimed(self.spark, self._claims_path)
            self._next_seq = max(taken, default=0) + 1
        return self._log_cache

    def new_attempt(self, kind: str) -> Attempt:
        attempt_id = uuid.uuid4().hex
        return Attempt(attempt_id, os.path.join(self.work_root, "attempts", attempt_id), kind)

    def publish(
        self,
        attempt: Attempt,
        *,
        writes_open: bool,
        ledger: dict | None = None,
        covers_from: int | None = None,
    ) -> None:
        """Append the attempt's commit row; from here on readers see it."""
        self.commit_log()
        seq = self._next_seq
        if not claim(self.spark, self._claims_path, seq):
            raise ConcurrentRun(f"another run has published commit {seq}")
        row = {
            "commit_seq": seq,
            "attempt_id": attempt.attempt_id,
            "kind": attempt.kind,
            "writes_open": writes_open,
            "run_id": None,
            "run_start": None,
            "run_end": None,
            "outcome": None,
            "remarks": None,
            "covers_from": covers_from,
        }
        row.update(ledger or {})
        self._log_cache = None
        self.spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(
            self._commits_path
        )
        self._log_cache = None

    def empty_tables(self) -> None:
        """Start over without transactions, payments and runs; the input tables stay as they are."""
        self.publish(self.new_attempt(EMPTIED_KIND), writes_open=False)

    def _current_log(self) -> tuple[list, bool]:
        """Commits since the tables were last emptied, and whether they ever were."""
        log = self.commit_log()
        emptied = [i for i, r in enumerate(log) if r["kind"] == EMPTIED_KIND]
        return (log[emptied[-1] + 1 :], True) if emptied else (log, False)

    @staticmethod
    def _history(log: list) -> tuple[list, bool]:
        """Commits that hold the stamped rows and payments of ``log``, and whether the input's stamped rows are among them."""
        parts, covered = [], None
        for r in reversed(log):
            if covered is not None and r["commit_seq"] >= covered:
                continue
            if r["covers_from"] is not None:
                covered = r["covers_from"]
            elif not r["writes_open"]:
                continue
            parts.append(r)
        return parts[::-1], any(r["kind"] == ARCHIVED_KIND for r in parts)

    def _input(self, table: str, emptied: bool) -> DataFrame:
        rows = self.inputs.strict(table)
        return rows.filter(F.lit(False)) if emptied else rows

    # -- writing stages -------------------------------------------------

    def write_stage(self, attempt: Attempt, part: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write one stage into the attempt's own, new folder (never over anything)."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(attempt.path(part))

    def _read(self, schema: StructType, part: str, attempts: tuple[Attempt, ...]) -> DataFrame:
        """One scan over ``part`` of all given attempts, however many there are."""
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[a.path(part) for a in attempts])

    def read_ingested(self, *attempts: Attempt) -> DataFrame:
        return self._read(TRANSACTIONS, "ingested", attempts)

    def read_rows(self, attempts: list[Attempt], state: str) -> DataFrame:
        # The folder of each state is read by itself, so other states are not even listed.
        return self._read(TRANSACTIONS, f"rows/row_state={state}", tuple(self._with(attempts, state)))

    def _with(self, attempts: list[Attempt], state: str) -> list[Attempt]:
        return [a for a in attempts if exists(self.spark, a.path(f"rows/row_state={state}"))]

    def read_settlements(self, *attempts: Attempt) -> DataFrame:
        return self._read(SETTLEMENTS, "settlements", attempts)

    # -- current state ----------------------------------------------------

    def _attempt(self, row) -> Attempt:
        return Attempt(row["attempt_id"], os.path.join(self.work_root, "attempts", row["attempt_id"]), row["kind"])

    def transactions(self, streamed: bool = True) -> DataFrame:
        """The transactions table as of the latest published attempt.

        Without ``streamed``, rows of the feed stream that no run has dealt
        with yet are left out.
        """
        return self._stamped(*self._current_log()).unionByName(self.open_transactions(streamed))

    def _stamped(self, log: list, emptied: bool) -> DataFrame:
        parts, all_covered = self._history(log)
        settled = self._input("loaded_txns", emptied or all_covered).filter(F.col("lodge_ref").isNotNull())
        if parts:
            settled = settled.unionByName(self.read_rows([self._attempt(r) for r in parts], "settled"))
        return self._without_withdrawn(settled, log, "lodge_ref")

    def archived(self) -> DataFrame:
        """Stamped rows that were moved out of the transactions table."""
        log, _ = self._current_log()
        rows = self.read_rows([self._attempt(r) for r in log if r["kind"] == ARCHIVED_KIND], "archived")
        return self._without_withdrawn(rows, log, "lodge_ref")

    def _withdrawals(self, log: list) -> tuple[Attempt, ...]:
        return tuple(self._attempt(r) for r in log if r["kind"] == WITHDRAWN_KIND)

    def _without_withdrawn(self, rows: DataFrame, log: list, *keys: str) -> DataFrame:
        withdrawals = self._withdrawals(log)
        if not withdrawals:
            return rows
        taken_back = self._read(SETTLEMENTS, "withdrawn", withdrawals).select(*keys).distinct()
        return rows.join(taken_back, list(keys), "left_anti").select(*rows.columns)

    def loaded_numbers(self) -> DataFrame:
        """``transaction_nr`` of every row ever taken in, archived ones included."""
        return self.transactions().select("transaction_nr").unionByName(self.archived().select("transaction_nr"))

    def open_transactions(self, streamed: bool = True) -> DataFrame:
        """Unsettled rows only, read without scanning stamped history."""
        log, emptied = self._current_log()
        settling = [r for r in log if r["writes_open"]]
        if settling:
            rows = self.read_rows([self._attempt(settling[-1])], "open")
            log = [r for r in log if r["commit_seq"] > settling[-1]["commit_seq"]]
        else:
            rows = self._input("loaded_txns", emptied).filter(F.col("lodge_ref").isNull())
        taken_in = [self._attempt(r) for r in log if r["kind"] != STREAM_KIND and r["covers_from"] is None]
        if taken_in:
            rows = rows.unionByName(self.read_ingested(*taken_in))
        streams = [self._attempt(r) for r in log if r["kind"] == STREAM_KIND]
        if streamed and streams:
            rows = rows.unionByName(first_download_day(self.read_ingested(*streams)))
        return rows

    def settlements(self, ever: bool = False) -> DataFrame:
        """Settlement history plus the payments of every published attempt.

        ``ever`` includes those withdrawn and those made before the tables were
        emptied, whose references the bank has seen.
        """
        log, emptied = (self.commit_log(), False) if ever else self._current_log()
        payments = self._input("settlement_history", emptied)
        paying = [self._attempt(r) for r in self._history(log)[0]]
        if paying:
            payments = payments.unionByName(self.read_settlements(*paying))
        return payments if ever else self._without_withdrawn(payments, log, "settle_date", "lodge_ref")

    def withdrawn_payments(self) -> DataFrame:
        """Payments that were taken back, as they had been made."""
        return self._read(SETTLEMENTS, "withdrawn", self._withdrawals(self._current_log()[0]))

    def freed_transactions(self) -> DataFrame:
        """Transactions freed by withdrawals since the last settlement run, still with their old reference."""
        log, _ = self._current_log()
        runs = [i for i, r in enumerate(log) if r["writes_open"] and r["kind"] != WITHDRAWN_KIND]
        return self._read(TRANSACTIONS, "freed", self._withdrawals(log[runs[-1] + 1 :] if runs else log))

    def run_ledger(self) -> DataFrame:
        """The input run ledger plus the entries of published runs."""
        log, emptied = self._current_log()
        entries = [
            (r["run_id"], r["run_start"], r["run_end"], r["outcome"], r["remarks"])
            for r in log
            if r["run_id"] is not None
        ]
        base = self._input("run_ledger", emptied)
        if not entries:
            return base
        return base.unionByName(self.spark.createDataFrame(entries, RUN_LEDGER))

    # -- taking payments back --------------------------------------------------

    def withdraw_payments(self, settle_date: dt.date) -> None:
        """Take back the payments of one day: they stay on record as withdrawn, and their transactions are open again.

        A payment is withdrawn once, so calling this again after a stop is safe.
        """
        rejected = self.settlements().where((F.col("settle_date") == F.lit(settle_date)) & F.col("lodge_ref").isNotNull())
        if rejected.isEmpty():
            return
        attempt = self.new_attempt(WITHDRAWN_KIND)
        self.write_stage(attempt, "withdrawn", rejected)
        references = self._read(SETTLEMENTS, "withdrawn", (attempt,)).select("lodge_ref").distinct()
        stamped = self._stamped(*self._current_log()).unionByName(self.archived())
        self.write_stage(attempt, "freed", stamped.join(references, "lodge_ref", "left_semi").select(*TRANSACTIONS.names))
        freed = self._read(TRANSACTIONS, "freed", (attempt,)).withColumn("lodge_ref", F.lit(None).cast("string"))
        self.write_stage(attempt, "rows/row_state=open", self.open_transactions().unionByName(freed))
        self.write_stage(attempt, "settlements", self.spark.createDataFrame([], SETTLEMENTS))
        self.publish(attempt, writes_open=True)

    # -- keeping the store small ----------------------------------------------

    def _due_for_merging(self) -> list:
        """The newest runs or merged folders, if enough of them hold equally many runs."""
        log, _ = self._current_log()
        parts, _ = self._history(log)
        runs = [r["commit_seq"] for r in log if r["writes_open"]]

        def level(part) -> int:
            """How often the part's runs were merged before."""
            size = 1 if part["covers_from"] is None else sum(part["covers_from"] <= seq < part["commit_seq"] for seq in runs)
            return next(n for n in range(64) if size < MERGED_RUNS ** (n + 1))

        newest = []
        for part in reversed(parts):
            if part["kind"] == ARCHIVED_KIND or (newest and level(part) != level(newest[0])):
                break
            newest.append(part)
        return newest[::-1] if len(newest) >= MERGED_RUNS else []

    def merge_runs(self) -> bool:
        """Gather the stamped rows and payments of the newest runs in one folder, if enough have piled up."""
        parts = self._due_for_merging()
        if not parts:
            return False
        attempts = [self._attempt(r) for r in parts]
        merged = self.new_attempt(MERGED_KIND)
        self.write_stage(merged, "rows/row_state=settled", self.read_rows(attempts, "settled"))
        self.write_stage(merged, "settlements", self.read_settlements(*attempts))
        first = parts[0]["covers_from"] if parts[0]["covers_from"] is not None else parts[0]["commit_seq"]
        try:
            self.publish(merged, writes_open=False, covers_from=first)
        except ConcurrentRun:  # the next run merges them
            return False
        return True

    def archive_paid(self, before: dt.date) -> None:
        """Move the rows of payments made before a day, and never paid since, out of the transactions table."""
        dates = self.settlements(ever=True).where("lodge_ref IS NOT NULL AND settle_date IS NOT NULL")
        old = dates.groupBy("lodge_ref").agg(F.max("settle_date").alias("last")).where(F.col("last") < F.lit(before))
        old = old.select("lodge_ref", F.lit("archived").alias("row_state"))
        attempt = self.new_attempt(ARCHIVED_KIND)
        log, emptied = self._current_log()
        split = self._stamped(log, emptied).join(old, "lodge_ref", "left").select(
            *TRANSACTIONS.names, F.coalesce("row_state", F.lit("settled")).alias("row_state")
        )
        self.write_stage(attempt, "rows", split, partition_by="row_state")
        self.write_stage(attempt, "settlements", self.read_settlements(*[self._attempt(r) for r in self._history(log)[0]]))
        first = max((r["commit_seq"] for r in self.commit_log() if r["kind"] == EMPTIED_KIND), default=0) + 1
        self.publish(attempt, writes_open=False, covers_from=first)


def whole_seconds(value: dt.datetime) -> dt.datetime:
    return value.replace(microsecond=0)
