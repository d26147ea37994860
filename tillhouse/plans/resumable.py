"""Resumable purchase load with incremental commits, for sources too large to reload after a failure."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, xxhash64

from tillhouse.operators.batches import Batches
from tillhouse.operators.profiles import audit_batches
from tillhouse.plans.cleaning import get_rejected_lines
from tillhouse.plans.staging import (
    DEFAULT_LOAD_SETTINGS,
    LoadSettings,
    Source,
    read_validated_source,
    with_lineage,
)
from tillhouse.quality.profiles import PROFILED_LINE_COLUMNS
from tillhouse.quality.reports import Reports
from tillhouse.scratch import checkpoint, materialize, temporary_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    INCREMENTAL_PURCHASE_TABLES,
    LINE_COLUMNS,
    REJECTED_TRANSACTIONS,
    STG_TRANSACTIONS,
)

logger = logging.getLogger(__name__)

_BATCHES_PER_CORE = 4


class ResumableLoad:
    """A single attempt to load `stg_transactions`. Create another instance with the same run id to resume.

    Consecutive batches are written in parallel to a draft partition that is invisible to readers. A ledger entry
    commits them atomically, and only then is the draft published. The ledger is the only state: each attempt verifies
    that the source is unchanged, publishes committed drafts and overwrites uncommitted ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: Source,
        run_id: int,
        settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
    ) -> None:
        self.warehouse = warehouse
        self.run_id = run_id
        self.settings = settings
        self.ledger = Ledger(warehouse)
        if self.ledger.next_run() > run_id + 1:
            raise ValueError(
                f"Run {run_id} cannot carry on, because a later run has loaded staging since."
            )
        with temporary_tables(warehouse.spark) as materializer:
            raw = read_validated_source(
                warehouse.spark,
                "raw_transactions",
                source,
                settings.strict,
                materializer,
            )
            # Materialize parsed CSV with `src_ord` so that each commit can skip data outside its range.
            self.raw = raw if isinstance(source, DataFrame) else materialize(raw)
        self.batches = Batches.of(self.raw, settings.batch_size)
        self.last_batch = self.batches.last_id()

        fingerprint = f"{settings.batch_size}_{_fingerprint(self.raw)}"
        progress = (
            self.ledger.read(run_id).agg(F.max("batch_id"), F.max("attempt")).first()
        )
        self.committed, last_commit_attempt = (value or 0 for value in progress)
        if self.committed and not self.ledger.had_source(
            run_id, last_commit_attempt, fingerprint
        ):
            raise ValueError(
                f"Run {run_id} was started with another source or batch size."
            )
        self.attempt = self.ledger.begin_attempt(run_id)
        self.ledger.note_source(run_id, self.attempt, fingerprint)
        for start_batch in self.ledger.first_batches(run_id):
            warehouse.reveal_draft(STG_TRANSACTIONS, start_batch)

    def write(self, end_batch: int) -> None:
        """Write the uncommitted batches through `end_batch` to a draft partition, not yet visible to readers."""
        start_batch = self.committed + 1
        batches = self.batches.between(start_batch, end_batch)
        if start_batch == 1:
            self.warehouse.truncate(STG_TRANSACTIONS, *INCREMENTAL_PURCHASE_TABLES)
        # In a large source these batches span only one or two input splits, so clean per batch to avoid task skew.
        lines = with_lineage(
            self.raw.filter(batches.covers()),
            batches,
            self.settings.load_time,
            raw=True,
        )
        self.warehouse.draft_partition(STG_TRANSACTIONS, start_batch, lines)

    def commit(self, end_batch: int) -> None:
        """Audit the written batches through `end_batch`, record them in the ledger, and publish the draft."""
        start_batch = self.committed + 1
        draft_df = self.warehouse.read_draft(STG_TRANSACTIONS, start_batch)
        audits = audit_batches(
            self.batches.between(start_batch, end_batch), draft_df, LINE_COLUMNS
        )
        self.ledger.append(audits, self.run_id, start_batch, self.attempt)
        self.warehouse.reveal_draft(STG_TRANSACTIONS, start_batch)
        self.committed = end_batch
        logger.info(
            "Run %d: committed batches %d to %d of %d",
            self.run_id,
            start_batch,
            end_batch,
            self.last_batch,
        )

    def advance(self, target_batch: int, batches_per_commit: int | None = None) -> None:
        """Write and commit batches through `target_batch`. The default commit size keeps all cores busy."""
        commit_size = (
            batches_per_commit
            or _BATCHES_PER_CORE * self.warehouse.spark.sparkContext.defaultParallelism
        )
        while self.committed < min(target_batch, self.last_batch):
            end_batch = min(self.committed + commit_size, target_batch, self.last_batch)
            self.write(end_batch)
            self.commit(end_batch)

    def finish(self, batches_per_commit: int | None = None) -> None:
        """Load all remaining batches, then write the same quarantine table and reports as an uninterrupted load."""
        if self.last_batch == 0:
            self.write(0)
        self.advance(self.last_batch, batches_per_commit)
        audits = audit_batches(
            self.batches, self.warehouse.read(STG_TRANSACTIONS), PROFILED_LINE_COLUMNS
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.replace(
                REJECTED_TRANSACTIONS, get_rejected_lines(self.raw)
            ),
            lambda: Reports(self.warehouse, self.settings.labels).write_batches(
                checkpoint(audits)
            ),
        )


def _fingerprint(raw: DataFrame) -> str:
    """Compute a digest of all values and their source positions, independent of partitioning."""
    row_hash = xxhash64("src_ord", *LINE_COLUMNS, *map(isnull, LINE_COLUMNS))
    return "{}_{}".format(*raw.agg(count("*"), bit_xor(row_hash)).first())


def describe_batches(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Summarize each staged batch of a run, with the attempt that committed it and its ledger entry count."""
    staging_stats = (
        warehouse.read(STG_TRANSACTIONS)
        .groupBy("batch_id")
        .agg(
            count("*").alias("staged_rows"),
            F.min("t_dat").alias("first_date"),
            F.max("t_dat").alias("last_date"),
            F.sum("price").cast("decimal(38,10)").alias("price_sum"),
        )
    )
    entries_by_batch = Ledger(warehouse).read(run_id).groupBy("batch_id")
    ledger_stats = entries_by_batch.agg(
        F.max("attempt").alias("attempt"), count("*").alias("ledger_entries")
    )
    return staging_stats.join(ledger_stats, "batch_id", "full").fillna(
        0, ["staged_rows", "ledger_entries"]
    )
