"""The main job: load JSON medical reports into a warehouse.

A run parses each file once, rejects invalid and duplicate input, and writes facts, ledgers, rejects, the wide table
and its run log row in one transaction. Rerunning it, even after a failure at any point, never loses or duplicates data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.concurrency import run_concurrently
from chartmill.cluster.scratch import MaterializedResult, scratch_scope, stage
from chartmill.cluster.skew import last_per_key
from chartmill.functions.text import is_null_or_empty
from chartmill.operators import facts
from chartmill.operators.classification import is_flagged
from chartmill.operators.disposition import PROCESSED, run_counters
from chartmill.operators.fingerprints import DedupPolicy
from chartmill.operators.merge import merge_rows
from chartmill.plans import sinks
from chartmill.plans.batch import Batch, prepare_batch
from chartmill.plans.routing import ZoneRouting, with_load_zones
from chartmill.plans.run_log import Run, finish_run, start_run
from chartmill.rules import RuleSet
from chartmill.sources import schemas
from chartmill.sources.file_store import FileStore
from chartmill.sources.landing import read_landing_folder
from chartmill.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def ingest_folder(
    spark: SparkSession,
    folder: str | FileStore,
    rules: RuleSet,
    warehouse_root: str,
    *,
    manifest: DataFrame | None = None,
    **options: Any,
) -> Run:
    """Load every ``.json`` file under ``folder``. Takes the same options as :func:`ingest_files`.

    If given, ``manifest`` supplies the relative ``file_path`` of each file to load and replaces the directory listing.
    """
    with scratch_scope(spark):
        files = read_landing_folder(spark, folder, manifest)
        return ingest_files(files, rules, Warehouse(spark, warehouse_root), **options)


def ingest_files(
    files: DataFrame,
    rules: RuleSet,
    warehouse: Warehouse,
    *,
    policy: DedupPolicy | None = None,
    order: Column | None = None,
    loaded_at: datetime | None = None,
    notes: str | None = None,
    also_commit: Callable[[Transaction], object] | None = None,
    stage_files: bool = True,
) -> Run:
    """Load rows of ``file_path``, ``raw_text`` and any of the ``ARRIVAL_COLUMNS`` as one run, and return its log row.

    Among duplicates under ``policy`` (default: derived from the rules), the first file by ``order`` (default: path
    order) is kept. ``loaded_at`` is the rows' audit timestamp and defaults to the run's start time. Changes that
    ``also_commit`` makes to the transaction commit atomically with the run, keeping a caller's checkpoint in sync.
    For ``stage_files``, see :func:`prepare_batch`.
    """
    policy = policy or DedupPolicy.from_rules(rules)
    run = start_run(warehouse, datetime.now(timezone.utc))
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        options = {
            "policy": policy,
            "order": order,
            "for_tables": TABLE_WRITERS,
            "stage_files": stage_files,
        }
        build_batch = partial(
            prepare_batch, files, rules.profiles, history=tx, **options
        )
        batch, _ = run_concurrently(tx.spark, build_batch, rules.prepare_lookups)
        outcomes = batch.judged.withColumn("run_id", F.lit(run.id))
        missing_id_count = F.count_if(
            (F.col("disposition") == PROCESSED) & is_null_or_empty("document_id")
        )
        totals = tx.append(
            schemas.FILE_OUTCOMES,
            outcomes,
            without_id=missing_id_count,
            **run_counters(),
        ).totals
        counters = {
            name: total
            for name, total in totals.items()
            if name in schemas.RUN_COUNTERS
        }
        loader = BatchLoader.of(
            tx,
            batch,
            rules,
            loaded_at or run.started_at,
            without_id=totals["without_id"] > 0,
        )
        flagged_count = loader.write_everything(has_facts=totals["files_processed"] > 0)
        run = replace(
            run,
            finished_at=datetime.now(timezone.utc),
            records_flagged=flagged_count,
            notes=notes,
            **counters,
        )
        finish_run(tx, run)
        if also_commit:
            also_commit(tx)
    log.info("Finished %s", run)
    return run


def build_tables(
    files: DataFrame,
    rules: RuleSet,
    warehouse: Warehouse,
    tables: Collection[str],
    loaded_at: datetime,
) -> None:
    """Write only the given tables, for an extract or to test new rules. No run is logged.

    Use a separate warehouse: writing ledgers without facts would mark the files as already loaded.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        policy = DedupPolicy.from_rules(rules)
        batch = prepare_batch(
            files, rules.profiles, history=tx, policy=policy, for_tables=tables
        )
        BatchLoader.of(tx, batch, rules, loaded_at).write(
            *(table for table in tables if table != schemas.WIDE_TABLE)
        )
        if schemas.WIDE_TABLE in tables:
            sinks.rebuild_wide_table(tx, rules.test_names)


@dataclass(frozen=True)
class BatchLoader:
    """Writes a prepared batch to the warehouse tables within one transaction."""

    tx: Transaction
    batch: Batch
    rules: RuleSet
    loaded_at: datetime
    routes: ZoneRouting

    @classmethod
    def of(
        cls,
        tx: Transaction,
        batch: Batch,
        rules: RuleSet,
        loaded_at: datetime,
        without_id: bool = True,
    ) -> BatchLoader:
        routes = ZoneRouting.of(
            tx,
            facts.processed(batch.judged),
            batch.file_count,
            batch.policy.document_id,
            without_id,
        )
        return cls(tx, batch, rules, loaded_at, routes)

    def write(self, *tables: str) -> list[MaterializedResult | None]:
        """Write the batch to the given tables concurrently. Returns the rows appended to claims and lab results."""
        return run_concurrently(
            self.tx.spark, *(partial(TABLE_WRITERS[table], self) for table in tables)
        )

    def write_everything(self, has_facts: bool) -> int:
        """Write all tables of a run and return the total number of flagged results in the warehouse."""

        def write_wide_table_and_inputs() -> None:
            results, claims = (
                self.write(schemas.LAB_RESULTS, schemas.CLAIMS)
                if has_facts
                else (None, None)
            )
            sinks.refresh_wide_table(
                self.tx, self.rules.test_names, self.routes, claims, results
            )

        other_tables = (
            [schemas.MEDICATIONS, schemas.FILE_HASHES, schemas.SECTION_HASHES]
            if has_facts
            else []
        )
        write_remaining_tables = partial(
            self.write, schemas.DEAD_LETTERS, schemas.QUARANTINE, *other_tables
        )
        run_concurrently(
            self.tx.spark, write_wide_table_and_inputs, write_remaining_tables
        )
        flagged_count = self._flagged_results()
        self.tx.record(schemas.LAB_RESULTS, flagged=flagged_count)
        return flagged_count

    def write_claims(self) -> MaterializedResult:
        claims = self._stamped(
            schemas.CLAIMS, facts.claim_rows(self.batch.judged, self.batch.policy)
        )
        keys = facts.processed(self.batch.judged).select(
            "document_id", facts.claim_id().alias("id")
        )
        existing_claims = self.routes.take_out(
            self.tx, schemas.CLAIMS, keys, self.batch.file_count
        )
        if existing_claims is not None:
            # Staging gives Spark their size, so a small set can be broadcast to avoid shuffling the new claims.
            claims = merge_rows(
                stage(existing_claims, "earlier-claims").frame,
                claims,
                schemas.CLAIM_DETAIL_COLUMNS,
            )
        return self.tx.append(schemas.CLAIMS, with_load_zones(claims))

    def write_lab_results(self) -> MaterializedResult:
        results = facts.lab_rows(self.batch.judged, self.rules)
        flagged_count = self._flagged_results()
        appended, replaced = self._upsert(
            schemas.LAB_RESULTS,
            results,
            in_ranges=True,
            flagged=F.count_if(is_flagged()),
        )
        if replaced is not None:
            flagged_count -= replaced.filter(is_flagged()).count()
        self.tx.record(
            schemas.LAB_RESULTS, flagged=flagged_count + appended.totals["flagged"]
        )
        return appended

    def write_medications(self) -> None:
        self._upsert(
            schemas.MEDICATIONS,
            facts.build_medication_rows(self.batch.judged, self.rules),
            in_ranges=True,
        )

    def write_dead_letters(self) -> None:
        rejects = facts.dead_letter_rows(self.batch.judged)
        sinks.append_dead_letters(
            self.tx, rejects, self.batch.file_count, self.loaded_at
        )

    def write_quarantine(self) -> None:
        failed_files = self.batch.judged.filter(F.isnotnull("content")).select(
            "file_path", "file_order", "reason", "content"
        )
        sinks.quarantine(
            self.tx,
            last_per_key(failed_files, ["file_path"], ["file_order"]),
            self.loaded_at,
        )

    def write_file_hashes(self) -> None:
        entries = facts.build_file_ledger_rows(self.batch.judged)
        all_new = self.batch.policy.file_content
        sinks.append_to_ledger(
            self.tx,
            schemas.FILE_HASHES,
            entries,
            self.batch.file_count,
            self.loaded_at,
            all_new,
        )

    def write_section_hashes(self) -> None:
        entries = facts.build_section_ledger_rows(self.batch.judged, self.batch.policy)
        max_rows = self.batch.section_count
        all_new = self.batch.policy.sections
        sinks.append_to_ledger(
            self.tx, schemas.SECTION_HASHES, entries, max_rows, self.loaded_at, all_new
        )

    def _upsert(
        self, table: str, rows: DataFrame, **options: Any
    ) -> tuple[MaterializedResult, DataFrame | None]:
        appended = self.tx.append(
            table, with_load_zones(self._stamped(table, rows)), **options
        )
        return appended, self.routes.take_out(
            self.tx, table, appended.frame, appended.count
        )

    def _stamped(self, table: str, rows: DataFrame) -> DataFrame:
        return facts.add_audit_columns(
            rows, schemas.RECORD_TYPES[table], self.loaded_at
        )

    def _flagged_results(self) -> int:
        return self.tx.summary(
            schemas.LAB_RESULTS,
            "flagged",
            lambda results: results.filter(is_flagged()).count(),
        )


TABLE_WRITERS = {
    schemas.LAB_RESULTS: BatchLoader.write_lab_results,
    schemas.CLAIMS: BatchLoader.write_claims,
    schemas.MEDICATIONS: BatchLoader.write_medications,
    schemas.DEAD_LETTERS: BatchLoader.write_dead_letters,
    schemas.QUARANTINE: BatchLoader.write_quarantine,
    schemas.FILE_HASHES: BatchLoader.write_file_hashes,
    schemas.SECTION_HASHES: BatchLoader.write_section_hashes,
}
