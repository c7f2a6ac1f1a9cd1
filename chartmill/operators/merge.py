"""Deduplicate and upsert rows keyed by ``id``, with support for partial updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.skew import last_per_key
from chartmill.functions.text import null_to_empty


def deduplicate_lines(
    lines: DataFrame,
    line_id: Column,
    last_id_column: str,
    order: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Add ``line_id`` as ``id`` and keep the last line per id by the ``order`` columns.

    The id must be deterministic, with ``document_id`` as its first component and ``last_id_column`` as its last.

    By default lines are hash-partitioned by id. ``in_ranges`` range-partitions them by document instead, which
    evaluates the input twice but shuffles far less data: a document's lines stay together and compress well, and ids
    are computed after the shuffle. Equal ids share a prefix and a suffix, so duplicates are co-located even when a
    large document spans several partitions.
    """
    if not in_ranges:
        return last_per_key(lines.withColumn("id", line_id), ["id"], order)
    partition_keys = {
        "_id_start": F.substring_index(null_to_empty("document_id"), "|", 1),
        "_id_end": F.hash(F.substring_index(null_to_empty(last_id_column), "|", -1)),
    }
    partitioned = (
        lines.withColumns(partition_keys)
        .repartitionByRange(*partition_keys)
        .withColumn("id", line_id)
    )
    # Use a window: duplicates are already co-located, and an aggregate would unpack each row and copy it twice.
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys, "id").orderBy(*map(F.desc, order))
    )
    return (
        partitioned.withColumn("_from_last", row_number)
        .filter("_from_last = 1")
        .select("id", *lines.drop("id").columns)
    )


def collapse_updates(
    updates: DataFrame, order: str, keep_when_null: Sequence[str]
) -> DataFrame:
    """Collapse each id's updates into a single update equivalent to applying them all in ``order``.

    The ``keep_when_null`` columns take their last non-null value; all other columns come from the last update.
    """
    overwrite_columns = ", ".join(
        f"`{name}`"
        for name in updates.columns
        if name != "id" and name not in keep_when_null
    )
    last_non_null_exprs = (
        f"max_by(`{name}`, if(`{name}` IS NULL, NULL, `{order}`)) AS `{name}`"
        for name in keep_when_null
    )
    collapsed = updates.groupBy("id").agg(
        *map(
            F.expr,
            [
                f"max_by(struct({overwrite_columns}), `{order}`) AS _last",
                *last_non_null_exprs,
            ],
        )
    )
    return collapsed.select("id", "_last.*", *keep_when_null)


def merge_rows(
    target: DataFrame, updates: DataFrame, keep_when_null: Sequence[str] = ()
) -> DataFrame:
    """Return the full upserted row for each of the ``updates`` (one per id), with ``outcome`` inserted or updated.

    Columns in ``updates`` overwrite the target value, even with null, except that ``keep_when_null`` columns ignore
    nulls. Columns missing from ``updates`` keep their value, and columns not in the target schema are dropped.
    """
    update_columns = set(updates.columns)

    def build_merge_expr(name: str) -> str:
        new, old = f"`{name}`", f"_old.`{name}`"
        if name not in update_columns:
            return f"{old} AS {new}"
        return f"coalesce({new}, {old}) AS {new}" if name in keep_when_null else new

    return updates.join(
        target.selectExpr("id", "struct(*) AS _old"), "id", "left"
    ).selectExpr(
        *map(build_merge_expr, target.drop("outcome").columns),
        "if(_old.id IS NULL, 'inserted', 'updated') AS outcome",
    )
