"""Order-dependent file deduplication, in which only an accepted file can block a later one.

A file is accepted if no earlier accepted file has its content or document id, and it contains at least one section
that none of them has. Keeping the first file per key is not enough. Given A (id 1, section x), B (id 2, x) and
C (id 2, y), B adds no new section, so it doesn't claim id 2, and C must load.

The algorithm works on dedup keys only, never on file contents, and each step reduces the data for the next:

1. Keys that occur once are filtered out. A file that would pass even if every earlier file were accepted is accepted.
2. A file that fails against those accepted files is rejected.
3. The remaining unresolved (``open``) files depend on each other, as C does on B. Files connected by shared keys are
   scanned in order. Components are processed in parallel, and a large one is split into parallel slices
   (:mod:`chartmill.operators.chains`).
"""

from collections.abc import Mapping
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.scratch import MaterializedResult, stage
from chartmill.cluster.skew import prefilter_by_keys, with_group_aggregates
from chartmill.functions.ordering import with_tie_breaker
from chartmill.operators.chains import qualified_key_names, walk_partitions, walk_slices
from chartmill.operators.components import connected_components
from chartmill.operators.fingerprints import (
    BY_CONTENT,
    BY_DOCUMENT_ID,
    BY_SECTION,
    DUPLICATE_REASONS,
    STANDARD_POLICY,
    DedupPolicy,
    dedup_keys,
)

PROCESSED = "processed"
FAILED = "failed"
DUPLICATE = "duplicate"

MAX_SWEPT_KEYS = 500_000

_HISTORY_FILE_ORDER = ""


def assign_dispositions(
    documents: DataFrame,
    policy: DedupPolicy = STANDARD_POLICY,
    known: DataFrame | None = None,
    screen: bool = False,
) -> DataFrame:
    """Assign a disposition to each fingerprinted document, deduplicating in ``file_order``.

    ``known`` holds the (``key``, ``rule``) pairs of earlier loads, which take precedence over all documents.

    Adds ``disposition``, ``sections_kept``, ``sections_dropped`` and ``dropped_sections`` (their positions), and
    sets ``reason`` for a file that is rejected entirely. ``documents`` is read several times, so stage it first.
    ``screen`` is worthwhile for large batches: a hash prefilter then keeps most unique keys out of the shuffles.
    """
    return _apply_rejects(
        documents, _find_rejects(dedup_keys(documents, policy), known, screen)
    )


def assign_known_content_dispositions(documents: DataFrame) -> DataFrame:
    """Add the :func:`assign_dispositions` columns to validated documents whose content is already loaded.

    These documents never block another file.
    """
    return documents.withColumns(
        {
            "disposition": F.when(F.isnotnull("reason"), FAILED).otherwise(DUPLICATE),
            "reason": F.coalesce("reason", F.lit(DUPLICATE_REASONS[BY_CONTENT])),
            "sections_kept": F.lit(0),
            "sections_dropped": F.lit(0),
            "dropped_sections": F.array().cast("array<int>"),
        }
    )


def run_counters() -> dict[str, Column]:
    """Return aggregate expressions that count the files received and the files with each disposition."""
    counts = {
        f"files_{name}": F.count_if(F.col("disposition") == name)
        for name in (PROCESSED, FAILED, DUPLICATE)
    }
    return {"files_received": F.count(F.lit(1)), **counts}


def compare_policies(
    documents: DataFrame, policies: Mapping[str, DedupPolicy]
) -> DataFrame:
    """Report what each named policy would load and reject, assuming no earlier loads.

    All policies are evaluated together: each gets its own copy of the keys, tagged so that copies never collide.
    """

    def tag_columns(df: DataFrame, policy_idx: int, *columns: str) -> DataFrame:
        return df.withColumns(
            {
                name: with_tie_breaker(F.col(name), F.lit(str(policy_idx)))
                for name in columns
            }
        )

    keys = [
        tag_columns(dedup_keys(documents, policy), i, "key", "file_order")
        for i, policy in enumerate(policies.values())
    ]
    files = [
        tag_columns(documents, i, "file_order").withColumn("policy", F.lit(name))
        for i, name in enumerate(policies)
    ]
    dispositions = _apply_rejects(
        reduce(DataFrame.union, files), _find_rejects(reduce(DataFrame.union, keys))
    )
    # A placeholder row per policy keeps it in the report even if there are no files.
    placeholders = documents.sparkSession.range(1).select(
        F.explode(F.lit(list(policies))).alias("policy")
    )
    return (
        dispositions.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("policy")
        .agg(
            *(
                count.alias(name)
                for name, count in run_counters().items()
                if name != "files_received"
            ),
            F.count_if(F.col("reason") == DUPLICATE_REASONS[BY_CONTENT]).alias(
                "content_rejects"
            ),
            F.count_if(F.col("reason") == DUPLICATE_REASONS[BY_DOCUMENT_ID]).alias(
                "id_rejects"
            ),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("sections_kept", "sections_dropped")
            ),
        )
    )


def _apply_rejects(documents: DataFrame, rejects: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", "duplicate_reason")
    dropped_sections = F.coalesce(
        F.when(reason.isNull(), F.col("dropped_sections")), F.array()
    )
    kept_count = F.when(
        reason.isNull(), F.size("fingerprints") - F.size(dropped_sections)
    ).otherwise(0)
    result_columns = {
        "disposition": F.when(F.isnotnull("reason"), FAILED)
        .when(kept_count > 0, PROCESSED)
        .otherwise(DUPLICATE),
        "reason": reason,
        "sections_kept": kept_count,
        "sections_dropped": F.size(dropped_sections),
        "dropped_sections": dropped_sections,
    }
    return (
        documents.join(rejects, "file_order", "left")
        .withColumns(result_columns)
        .drop("duplicate_reason")
    )


def _find_rejects(
    keys: DataFrame, known: DataFrame | None = None, screen: bool = False
) -> DataFrame:
    """Return ``duplicate_reason`` and ``dropped_sections`` for every file that is fully or partially rejected."""
    conflicts = stage(
        _find_conflicting_keys(keys, known, screen), "clashes", most_uses=F.max("uses")
    )
    most_uses = conflicts.totals["most_uses"] or 0
    decisions = _stage_decisions(conflicts.frame, most_uses)
    if decisions.totals["open_keys"]:
        decisions = _stage_decisions(
            _mark_accepted(conflicts.frame, _settle_chains(decisions, most_uses)),
            most_uses,
        )
    reason = F.get(F.lit(list(DUPLICATE_REASONS)), "blocked_by").alias(
        "duplicate_reason"
    )
    return decisions.frame.select("file_order", reason, "dropped_sections")


def _find_conflicting_keys(
    keys: DataFrame, known: DataFrame | None, screen: bool = False
) -> DataFrame:
    """Return every occurrence of a key that occurs more than once.

    ``known`` flags keys from earlier loads, and ``accepted`` flags files that are certain to be accepted.
    """
    if known is not None:
        history_columns = {
            "file_order": F.lit(_HISTORY_FILE_ORDER),
            "section_count": F.lit(1),
            "section_idx": F.lit(-1),
        }
        keys = keys.unionByName(known.withColumns(history_columns))
    if screen:
        hashed = keys.withColumn("key_hash", F.xxhash64("key", "rule"))
        duplicate_hashes = hashed.groupBy("key_hash").count().filter(F.col("count") > 1)
        keys = prefilter_by_keys(hashed, duplicate_hashes, ["key_hash"])[0].drop(
            "key_hash"
        )
    with_owners = _add_key_owners(
        keys, F.col("section_count") > 0, uses=(F.sum, F.lit(1))
    )
    is_claimed = _is_after_owner()
    file_window = Window.partitionBy("file_order")
    is_blocked = F.bool_or(is_claimed & ~_is_section()).over(file_window)
    no_new_sections = F.count_if(is_claimed & _is_section()).over(file_window) == F.col(
        "section_count"
    )
    return with_owners.filter(
        (F.col("uses") > 1) & (F.col("file_order") != _HISTORY_FILE_ORDER)
    ).select(
        *keys.columns,
        "uses",
        F.col("owner.file_order").eqNullSafe(_HISTORY_FILE_ORDER).alias("known"),
        (~is_blocked & ~no_new_sections).alias("accepted"),
    )


def _stage_decisions(conflicts: DataFrame, most_uses: int) -> MaterializedResult:
    """Evaluate every file against the accepted ones. A file is ``open`` if it passes but is not yet accepted."""
    decisions = (
        _compute_file_decisions(conflicts, F.col("accepted"), most_uses)
        .filter(~F.col("accepted") | (F.size("dropped_sections") > 0))
        .withColumn("open", F.col("passes") & ~F.col("accepted"))
    )
    return stage(
        decisions,
        "verdicts",
        open_keys=F.sum(F.when(F.col("open"), F.size("free_keys"))),
    )


def _compute_file_decisions(
    conflicts: DataFrame, owner_condition: Column, most_uses: int
) -> DataFrame:
    """Return one row per file, evaluated against earlier loads and the earlier files that match ``owner_condition``."""
    is_claimed = F.col("known") | _is_after_owner()
    return (
        _add_key_owners(conflicts, owner_condition, most_uses)
        .groupBy("file_order", "section_count", "accepted")
        .agg(
            F.min(F.when(is_claimed & ~_is_section(), F.col("rule"))).alias(
                "blocked_by"
            ),
            F.collect_list(
                F.when(is_claimed & _is_section(), F.col("section_idx"))
            ).alias("dropped_sections"),
            F.collect_list(
                F.when(~is_claimed, F.struct("key", "rule", "section_idx"))
            ).alias("free_keys"),
        )
        .withColumn(
            "section_count", F.col("section_count") - F.size("dropped_sections")
        )
        .withColumn("passes", F.isnull("blocked_by") & (F.col("section_count") > 0))
    )


def _settle_chains(decisions: MaterializedResult, most_uses: int) -> DataFrame:
    """Resolve the open files and return the ``file_order`` of those that are accepted.

    With few keys, scanning in a single task is faster than computing connected components. A component with too many
    keys for one task is range-partitioned by file order into slices. Files still open after a pass over the slices are
    regrouped into components for the next pass.
    """
    accepted_dfs = []
    while open_key_count := decisions.totals["open_keys"]:
        open_files = decisions.frame.filter("open").select(
            "file_order", "section_count", "free_keys"
        )
        if open_key_count <= MAX_SWEPT_KEYS // 10:
            accepted_dfs.append(
                stage(walk_partitions(open_files.repartition(1)), "accepted").frame
            )
            break
        members = _assign_components(open_files)
        num_partitions = ceil(open_key_count / MAX_SWEPT_KEYS)
        if members.totals["most_keys"] <= MAX_SWEPT_KEYS:
            num_partitions = max(
                num_partitions, open_files.sparkSession.sparkContext.defaultParallelism
            )
            by_component = members.frame.repartitionByRange(
                num_partitions, "first_file"
            )
            accepted_dfs.append(stage(walk_partitions(by_component), "accepted").frame)
            break
        split_key = F.when(
            F.col("component_keys") > MAX_SWEPT_KEYS, F.col("file_order")
        )
        sliced = members.frame.repartitionByRange(
            num_partitions, "first_file", split_key
        ).withColumn("slice", F.spark_partition_id())
        accepted_dfs.append(
            stage(
                walk_slices(stage(sliced, "slices").frame, num_partitions), "accepted"
            ).frame
        )
        initial_flags = {"known": F.lit(False), "accepted": F.lit(False)}
        conflicts = open_files.select(
            "file_order", "section_count", F.inline("free_keys")
        ).withColumns(initial_flags)
        decisions = _stage_decisions(
            _mark_accepted(conflicts, accepted_dfs[-1]), most_uses
        )
    return reduce(DataFrame.union, accepted_dfs)


def _assign_components(open_files: DataFrame) -> MaterializedResult:
    """Add the ``first_file`` of each file's component, and ``component_keys``, the total key count of its files."""
    nodes = open_files.withColumn("node", F.concat(F.lit("file "), "file_order"))
    labels = connected_components(
        nodes.select(
            "node", F.explode(qualified_key_names("free_keys")).alias("neighbour")
        )
    )
    aggregates = {
        "first_file": (F.min, F.col("file_order")),
        "component_keys": (F.sum, F.size("free_keys")),
    }
    members = with_group_aggregates(
        nodes.join(labels, "node"), ["component"], ["file_order"], **aggregates
    )
    return stage(
        members.drop("node", "component"),
        "components",
        most_keys=F.max("component_keys"),
    )


def _mark_accepted(conflicts: DataFrame, files: DataFrame) -> DataFrame:
    joined = conflicts.join(
        files.withColumn("_settled", F.lit(True)), "file_order", "left"
    )
    return joined.withColumn("accepted", F.coalesce("_settled", "accepted")).drop(
        "_settled"
    )


def _add_key_owners(
    keys: DataFrame, owner_condition: Column, most_uses: int | None = None, **extra_aggs
) -> DataFrame:
    """Add ``owner``: the first occurrence of each row's key among the rows that match ``owner_condition``."""
    owner_agg = (F.min, F.when(owner_condition, F.struct("file_order", "section_idx")))
    return with_group_aggregates(
        keys, ["key", "rule"], ["file_order"], most_uses, owner=owner_agg, **extra_aggs
    )


def _is_after_owner() -> Column:
    return F.coalesce(
        F.col("owner") < F.struct("file_order", "section_idx"), F.lit(False)
    )


def _is_section() -> Column:
    return F.col("rule") == BY_SECTION
