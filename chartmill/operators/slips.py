"""Detect OCR misalignment, where lab test names are offset by one row from their values and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.cluster.skew import skew_join, with_group_aggregates
from chartmill.operators.ranking import with_rank
from chartmill.operators.units import (
    attach_catalogue,
    canonicalise_units,
    with_unit_compatibility,
)
from chartmill.rules import RuleSet

OUTPUT_COLUMNS = (
    "id",
    "document_id",
    "file_gcs_path",
    "test_name_canonical",
    "result_text",
    "unit_original",
    "test_analytics",
)


def find_misaligned_results(
    labs: DataFrame, rules: RuleSet, min_misfits: int = 2
) -> DataFrame:
    """Return all rows of each run with at least ``min_misfits`` rows whose unit is incompatible with their own test.

    A run is a maximal sequence of consecutive rows in a file, ordered by ``source_order`` and ``id``, in which each
    row's unit is compatible with the next row's test. That test is returned as ``likely_test``. ``first_id`` and
    ``stretch_rows`` hold the run's first id and its row count.

    Only files with enough unit mismatches are sorted. Rows are numbered with one distributed sort rather than a
    per-file window, so large files are spread across tasks.
    """
    lines = labs.select(
        *OUTPUT_COLUMNS, "source_order", F.col("unit_original").alias("raw_unit")
    )
    flagged = with_unit_compatibility(
        attach_catalogue(canonicalise_units(lines, rules), rules),
        rules,
        "canonical_unit",
    ).select(
        *OUTPUT_COLUMNS,
        "source_order",
        "source_unit",
        "canonical_unit",
        F.col("fits").eqNullSafe(False).alias("misfit"),
    )
    mismatch_counts = flagged.groupBy("file_gcs_path").agg(
        F.count_if("misfit").alias("misfits")
    )
    candidate_files = stage(
        mismatch_counts.filter(F.col("misfits") >= min_misfits), "suspect-files"
    ).frame
    candidate_lines = stage(
        skew_join(flagged, candidate_files, ["file_gcs_path"], ["id"], "left_semi"),
        "suspect-lines",
    ).frame
    numbered = with_rank(candidate_lines, "line", "file_gcs_path", "source_order", "id")

    next_row_exprs = (
        "line - 1 AS line",
        "test_name_canonical AS likely_test",
        "canonical_unit AS likely_unit",
    )
    with_next_row = numbered.join(
        numbered.selectExpr("file_gcs_path", *next_row_exprs), ["line", "file_gcs_path"]
    )
    # Gaps and islands: within a run, line number minus rank among the rows compatible with the next test is constant.
    compatible = with_rank(
        with_unit_compatibility(with_next_row, rules, "likely_unit").filter("fits"),
        "place",
        "line",
    )
    runs = with_group_aggregates(
        compatible.withColumn("stretch", F.col("line") - F.col("place")),
        ["stretch"],
        ["line"],
        first=(F.min, F.struct("line", "id")),
        misfits=(F.sum, F.col("misfit").cast("long")),
        stretch_rows=(F.sum, F.lit(1)),
    )
    diagnostic_columns = (
        "misfit",
        "likely_test",
        F.col("first.id").alias("first_id"),
        "stretch_rows",
    )
    return runs.filter(F.col("misfits") >= min_misfits).select(
        *OUTPUT_COLUMNS, *diagnostic_columns
    )
