"""Parse a batch of files once and deduplicate it against previously loaded data."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.concurrency import run_concurrently
from chartmill.cluster.scratch import MaterializedResult, stage, stage_balanced
from chartmill.cluster.skew import (
    MIN_PREFILTER_ROWS,
    prefilter_by_keys,
    ensure_min_parallelism,
    anti_join_on_keys,
)
from chartmill.functions.ordering import path_sort_key, with_tie_breaker
from chartmill.operators.disposition import (
    assign_dispositions,
    assign_known_content_dispositions,
)
from chartmill.operators.documents import (
    hash_contents,
    filter_json_files,
    parse_documents,
)
from chartmill.operators.facts import snippet
from chartmill.operators.fingerprints import (
    BY_CONTENT,
    BY_SECTION,
    IDENTITY_COLUMNS,
    STANDARD_POLICY,
    DedupPolicy,
    dedup_keys,
    fingerprint_documents,
)
from chartmill.operators.sections import lab_lines, medication_lines, section_details
from chartmill.plans.history import has_history, lookup_known_keys
from chartmill.rules import SourceProfiles
from chartmill.sources.schemas import (
    ARRIVAL_COLUMNS,
    CLAIMS,
    DEAD_LETTERS,
    FILE_HASHES,
    LAB_RESULTS,
    LINEAGE_COLUMNS,
    MEDICATIONS,
    QUARANTINE,
)
from chartmill.sources.warehouse import Snapshot

# Below this file count, parsing takes less time than running an extra Spark job.
LARGE_BATCH_MIN_FILES = 2_500
# Splitting off known files costs another full scan, which only pays off if at least this fraction is known.
_MIN_KNOWN_SHARE = 0.1


@dataclass(frozen=True)
class Batch:
    """One row per JSON file with its disposition, plus counts that give upper bounds for derived data."""

    judged: DataFrame
    file_count: int
    section_count: int
    policy: DedupPolicy


def stage_documents(
    files: DataFrame,
    profiles: SourceProfiles,
    order: Column | None = None,
    for_tables: Collection[str] = (),
) -> MaterializedResult:
    """Parse and fingerprint the files, and stage the columns needed for deduplication and the given tables.

    This is the only pass over the JSON. Downstream steps read only the typed columns they need.
    """
    columns: dict[str, Column] = {
        name: F.col(name)
        for name in LINEAGE_COLUMNS
        if for_tables and name != "claim_no"
    }
    if CLAIMS in for_tables:
        columns["section_details"] = section_details(profiles)
        columns["metadetails"] = F.coalesce(F.to_json("metadata"), F.lit("{}"))
        columns["raw_json"] = F.when(F.isnull("reason"), F.col("file_text"))
        columns["landed_at"] = F.lit(None).cast("timestamp")
        columns |= {
            name: F.col(name) for name in ARRIVAL_COLUMNS if name in files.columns
        }
    if LAB_RESULTS in for_tables:
        columns["lab_lines"] = lab_lines(profiles)
    if MEDICATIONS in for_tables:
        columns["medication_lines"] = medication_lines(profiles)
    if DEAD_LETTERS in for_tables:
        columns["snippet"] = snippet("file_text")
        columns["section_snippets"] = F.transform("printed_sections.body", snippet)
    if QUARANTINE in for_tables:
        columns["content"] = _failed_content()

    parsed = parse_documents(files, profiles)
    documents = fingerprint_documents(
        parsed, profiles, path_sort_key() if order is None else order
    )
    projected = documents.select(
        *IDENTITY_COLUMNS, *(value.alias(name) for name, value in columns.items())
    )
    return stage(projected, "documents", sections=F.sum(F.size("fingerprints")))


def prepare_batch(
    files: DataFrame,
    profiles: SourceProfiles,
    *,
    history: Snapshot | None = None,
    policy: DedupPolicy = STANDARD_POLICY,
    order: Column | None = None,
    for_tables: Collection[str] = (),
    stage_files: bool = False,
) -> Batch:
    """Parse and deduplicate rows of ``file_path`` and ``raw_text`` in ``order``, which defaults to path order.

    Ties, such as a file that a stream delivers twice, are broken arbitrarily; staging then keeps that order stable.

    ``stage_files`` materializes the raw files first, which is cheap compared with parsing. This spreads the work over
    all cores even if the input has few partitions, as when reading one day of a time-ordered table. It also
    skips section parsing for files whose content is already in ``history``, if there are enough of them.
    """
    unique_order = with_tie_breaker(
        path_sort_key() if order is None else order,
        F.hex(F.monotonically_increasing_id()),
    )
    arrival_columns = [name for name in ARRIVAL_COLUMNS if name in files.columns]
    files = filter_json_files(files).select(
        "file_path", "raw_text", *arrival_columns, unique_order.alias("file_order")
    )
    build_batch = partial(
        _parse_and_deduplicate,
        profiles=profiles,
        history=history,
        policy=policy,
        for_tables=for_tables,
    )
    if not stage_files:
        return build_batch(files)
    if history is None or history.is_empty(FILE_HASHES) or not policy.file_content:
        return build_batch(_repartition_if_large(stage_balanced(files, "files")))

    candidate_files, known_files = _split_new_and_known_files(
        stage_balanced(hash_contents(files).drop("file_text"), "files"), history
    )
    if known_files is None:
        return build_batch(candidate_files)
    batch, duplicates = run_concurrently(
        history.spark,
        partial(build_batch, candidate_files),
        partial(_stage_envelopes, known_files, profiles),
    )
    dispositions = batch.judged.unionByName(
        assign_known_content_dispositions(duplicates.frame), allowMissingColumns=True
    )
    return replace(
        batch, judged=dispositions, file_count=batch.file_count + duplicates.count
    )


def _split_new_and_known_files(
    files: MaterializedResult, history: Snapshot
) -> tuple[DataFrame, DataFrame | None]:
    """Split files into possibly new and definitely known by ``content_hash``. Skips the split if few are known."""
    if files.count >= LARGE_BATCH_MIN_FILES:
        keys = files.frame.select(
            F.col("content_hash").alias("key"), F.lit(BY_CONTENT).alias("rule")
        )
        new_keys = anti_join_on_keys(
            keys, lookup_known_keys(history, keys, {BY_CONTENT: files.count}), ["key"]
        )
        new_hashes = stage(
            new_keys.select(F.col("key").alias("content_hash")), "new-contents"
        )
        if files.count - new_hashes.count >= _MIN_KNOWN_SHARE * files.count:
            return prefilter_by_keys(
                _repartition_if_large(files), new_hashes.frame, ["content_hash"]
            )
    return _repartition_if_large(files), None


def _stage_envelopes(files: DataFrame, profiles: SourceProfiles) -> MaterializedResult:
    """Stage only the columns needed to log files that cannot add any facts."""
    metadata_columns = (
        *files.drop("raw_text").columns,
        "reason",
        "document_id",
        "trace_id",
        "correlation_id",
    )
    content_columns = snippet("file_text").alias("snippet"), _failed_content().alias(
        "content"
    )
    return stage(
        parse_documents(files, profiles).select(*metadata_columns, *content_columns),
        "envelopes",
    )


def _failed_content() -> Column:
    return F.when(F.isnotnull("reason"), F.col("raw_text").cast("binary"))


def _repartition_if_large(files: MaterializedResult) -> DataFrame:
    return (
        ensure_min_parallelism(files.frame)
        if files.count >= LARGE_BATCH_MIN_FILES
        else files.frame
    )


def _parse_and_deduplicate(
    files: DataFrame,
    profiles: SourceProfiles,
    history: Snapshot | None,
    policy: DedupPolicy,
    for_tables: Collection[str],
) -> Batch:
    documents = stage_documents(files, profiles, F.col("file_order"), for_tables)
    section_count = documents.totals["sections"] or 0
    known_keys = None
    if history is not None and has_history(history):
        key_counts = {
            rule: section_count if rule == BY_SECTION else documents.count
            for rule in policy.rules
        }
        known_keys = lookup_known_keys(
            history, dedup_keys(documents.frame, policy), key_counts
        )
    has_many_keys = 2 * documents.count + section_count >= MIN_PREFILTER_ROWS
    return Batch(
        assign_dispositions(documents.frame, policy, known_keys, has_many_keys),
        documents.count,
        section_count,
        policy,
    )
