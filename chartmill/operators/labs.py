"""Transform raw lab lines into the long-format lab results fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import stable_id
from chartmill.operators.classification import classify_results
from chartmill.operators.measurements import (
    split_composites,
    standardise_ranges,
    standardise_results,
)
from chartmill.operators.merge import deduplicate_lines
from chartmill.operators.name_matching import resolve_names
from chartmill.operators.units import (
    attach_catalogue,
    canonicalise_units,
    convert_units,
)
from chartmill.rules import RuleSet
from chartmill.sources.schemas import LAB_RESULT_COLUMNS

RAW_COLUMNS = ("test_name", "raw_result", "raw_unit", "raw_range", "page_no")
SOURCE_COLUMNS = ("source_system", "consumer_client_id", "claim_no")


def result_id(raw_name: Column, raw_result: Column) -> Column:
    """A result's id, for a row with its ``document_id``, ``test_name_canonical`` and ``page_no``."""
    canonical_name = F.col("test_name_canonical")
    page = F.col("page_no")
    return stable_id(
        F.col("document_id"), F.lit("lab"), canonical_name, raw_name, page, raw_result
    )


def interpret_lines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Parse, convert and classify lines whose test name is already resolved. Requires no shuffle."""
    return (
        lines.transform(standardise_results)
        .transform(standardise_ranges)
        .transform(_split_codegen_method)
        .transform(canonicalise_units, rules)
        .transform(attach_catalogue, rules)
        .transform(convert_units, rules)
        .transform(_split_codegen_method)
        .transform(classify_results)
    )


def standardise_lab_lines(
    lines: DataFrame,
    rules: RuleSet,
    order: Sequence[str] = ("item_id",),
    carry: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Return one standardised row per result, given lines with a ``document_id`` and the ``RAW_COLUMNS``.

    A result's ``id`` is derived from its document, canonical test, raw name, page and raw result. Lines that are read
    or delivered twice are deduplicated, keeping the last by the ``order`` columns. Returns ``id``, ``document_id``,
    the ``carry`` passthrough columns, the ``LAB_RESULT_COLUMNS``, the ``order`` columns and ``pair_idx``.

    Deduplication runs before parsing, so the single shuffle moves only raw text and dropped duplicates are never
    parsed. Rows are hash-partitioned by id or, with ``in_ranges``, range-partitioned by document, which suits rows
    that are about to be written.
    """
    resolved = (
        lines.select("document_id", *RAW_COLUMNS, *order, *carry)
        .transform(split_composites)
        .transform(resolve_names, rules)
        .drop("name_key")
    )
    line_id = result_id(F.col("test_name"), F.col("raw_result"))
    split_suffix = F.when(F.col("is_split"), "+split").otherwise("")
    return (
        deduplicate_lines(
            resolved, line_id, "raw_result", [*order, "pair_idx"], in_ranges
        )
        .transform(interpret_lines, rules)
        .withColumns(
            {
                "test_name_original": F.col("test_name"),
                "result_text_original": F.coalesce("parent_result", "raw_result"),
                "unit_original": F.col("raw_unit"),
                "range_text_original": F.col("raw_range"),
                "normalization_method": F.concat("normalization_method", split_suffix),
            }
        )
        .select("id", "document_id", *carry, *LAB_RESULT_COLUMNS, *order, "pair_idx")
    )


def _split_codegen_method(lines: DataFrame) -> DataFrame:
    """Insert a no-op ``explode`` so that whole-stage codegen starts a new method.

    As a single method, the per-line transformations exceed 8,000 bytes of bytecode, so the JVM would interpret them
    and never JIT-compile them.
    """
    return lines.withColumn("_once", F.explode(F.array(F.lit(0)))).drop("_once")
