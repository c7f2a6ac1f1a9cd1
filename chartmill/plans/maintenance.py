"""Maintenance jobs: history import, dead-letter reprocessing, reclassification and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.concurrency import run_concurrently
from chartmill.cluster.scratch import scratch_scope, stage
from chartmill.cluster.skew import semi_join_on_keys
from chartmill.cluster.storage import HadoopPath
from chartmill.operators.classification import reclassify
from chartmill.operators.documents import (
    filter_json_files,
    claims_to_files,
    usable,
    restore_file_paths,
)
from chartmill.operators.fingerprints import DedupPolicy, hash_sections
from chartmill.plans import sinks
from chartmill.plans.batch import stage_documents
from chartmill.plans.compaction import compact_folders
from chartmill.plans.ingest import ingest_files
from chartmill.plans.routing import (
    ROW_KEYS,
    find_orphan_document_ids,
    with_validated_zones,
)
from chartmill.plans.run_log import Run
from chartmill.rules import RuleSet
from chartmill.sources.schemas import (
    CLAIMS,
    DEAD_LETTERS,
    FILE_HASHES,
    LAB_RESULTS,
    SECTION_HASHES,
    WIDE_TABLE,
)
from chartmill.sources.warehouse import (
    DEFAULT_ZONE,
    ZONE_COLUMN,
    Transaction,
    Warehouse,
    conform_to_schema,
)


def import_history(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    rules: RuleSet,
    policy: DedupPolicy | None = None,
) -> None:
    """Initialize an empty warehouse by copying existing tables, keyed by their warehouse table names.

    The hash ledgers are rebuilt from the claims' raw JSON so that imported data is never ingested again. Facts are
    assigned to zones so that later loads search only the few with an unverified id or no valid claim.
    """
    source_tables = dict(tables)
    policy = policy or DedupPolicy.from_rules(rules)
    if LAB_RESULTS in source_tables:
        # Legacy lab tables store a line's position in its document as a single integer.
        position = F.struct(F.lit(None), F.lit(None), "source_order", F.lit(0))
        source_tables[LAB_RESULTS] = source_tables[LAB_RESULTS].withColumn(
            "source_order", position
        )
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        if tx.tables:
            raise ValueError(f"{warehouse.root} already holds tables.")
        claims = tables.get(CLAIMS, tx.read(CLAIMS))

        def copy_table(table: str, rows: DataFrame) -> None:
            tx.append(
                table,
                _assign_zones(
                    table,
                    conform_to_schema(rows, tx.schema(table) or rows.schema),
                    claims,
                ),
            )

        jobs = [partial(copy_table, name, rows) for name, rows in source_tables.items()]
        if CLAIMS in tables:
            jobs.insert(0, partial(_rebuild_ledgers, tx, tables[CLAIMS], rules, policy))
        run_concurrently(tx.spark, *jobs)


def get_latest_reject_reasons(dead_letters: DataFrame) -> DataFrame:
    """Return each rejected ``file_path`` with its most recently logged reason as ``old_reason``."""
    return dead_letters.groupBy("file_path").agg(
        F.max_by("reason", "id").alias("old_reason")
    )


def reprocess_dead_letters(
    files: DataFrame, rules: RuleSet, warehouse: Warehouse, **options: Any
) -> Run:
    """Load only the landed files whose path was previously rejected. Takes the same options as ``ingest_files``.

    A corrected file is loaded unless it is a duplicate; an unchanged one is rejected without a second log entry.
    """
    rejected_paths = warehouse.read(DEAD_LETTERS).select("file_path").distinct()
    with scratch_scope(warehouse.spark):
        # Join on paths first to avoid shuffling the contents of all the other files.
        retry_paths = stage(
            filter_json_files(files)
            .select("file_path")
            .join(rejected_paths, "file_path"),
            "paths",
        )
        return ingest_files(
            semi_join_on_keys(
                files, retry_paths.frame, ["file_path"], retry_paths.count
            ),
            rules,
            warehouse,
            **options,
        )


def reclassify_lab_results(warehouse: Warehouse, rules: RuleSet) -> DataFrame:
    """Reclassify the lab table using the current reference ranges, and rebuild the wide table if there is one.

    Returns the rows that changed, with their ``old_class``.
    """
    with warehouse.transaction() as tx:
        reclassified = reclassify(tx.read_with_zones(LAB_RESULTS), rules)
        tx.replace(LAB_RESULTS, reclassified.drop("old_class"))
        if not tx.is_empty(WIDE_TABLE):
            sinks.rebuild_wide_table(tx, rules.test_names)
    return reclassified.filter(F.col("old_class") != F.col("test_analytics")).drop(
        ZONE_COLUMN
    )


def compact(
    warehouse: Warehouse,
    tables: Sequence[str] | None = None,
    below_bytes: int | None = None,
) -> None:
    """Rewrite the given tables (default: all) into evenly sized files without changing their content.

    Every load adds folders to each table, and a lookup opens the files in all of them. Streams compact their own
    writes; run this once batch loads have created hundreds of folders. Afterwards each key falls in one file's range,
    and default-zone facts that now have a claim are reassigned. With ``below_bytes``, only smaller folders are
    compacted, so the cost scales with recent loads rather than table size.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        claims = tx.read(CLAIMS)

        def is_small(folder: str) -> bool:
            return (
                below_bytes is None
                or HadoopPath(tx.spark, f"{tx.root}/{folder}").size() < below_bytes
            )

        def compact_table(table: str) -> None:
            selected_folders = set(filter(is_small, tx.folders(table)))
            if not selected_folders:
                return
            default_zone_folders = selected_folders.intersection(
                tx.folders(table, DEFAULT_ZONE)
            )
            rows = tx.read_with_zones(
                table, sorted(selected_folders - default_zone_folders)
            )
            if default_zone_folders:
                rows = rows.unionByName(
                    _assign_zones(
                        table, tx.read(table, sorted(default_zone_folders)), claims
                    )
                )
            compact_folders(tx, table, sorted(selected_folders), rows)

        run_concurrently(
            tx.spark, *(partial(compact_table, table) for table in tables or tx.tables)
        )


def _assign_zones(table: str, rows: DataFrame, claims: DataFrame) -> DataFrame:
    if table not in ROW_KEYS:
        return rows.withColumn(ZONE_COLUMN, F.lit(DEFAULT_ZONE))
    return with_validated_zones(
        rows,
        table,
        (
            None
            if table in (CLAIMS, WIDE_TABLE)
            else find_orphan_document_ids(rows, claims)
        ),
    )


def _rebuild_ledgers(
    tx: Transaction, claims: DataFrame, rules: RuleSet, policy: DedupPolicy
) -> None:
    staged = stage_documents(claims_to_files(claims), rules.profiles)
    documents = restore_file_paths(usable(staged.frame))
    sections = hash_sections(documents, policy)
    section_count = staged.totals["sections"] or 0
    now = datetime.now(timezone.utc)
    run_concurrently(
        tx.spark,
        lambda: sinks.append_to_ledger(
            tx, FILE_HASHES, documents.drop("fingerprints"), staged.count, now
        ),
        lambda: sinks.append_to_ledger(
            tx, SECTION_HASHES, sections, section_count, now
        ),
    )
