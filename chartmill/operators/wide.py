"""The per-claim wide table, with five string columns for each catalogue test."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.skew import (
    ROWS_PER_SLICE,
    first_per_key,
    prefilter_by_keys,
    skew_join,
)
from chartmill.functions.arrays import constant_array, let
from chartmill.functions.text import format_double

CLAIM_COLUMNS = ("document_id", "claim_no", "source_system")
# Maps each of a test's five fields to the suffix appended to the test's stem to form the column name.
CELL_SUFFIXES = {
    "test_name": "",
    "result_cell": "_Result",
    "range_cell": "_Range",
    "unit_cell": "_Unit",
    "analytics_cell": "_Analytics",
}
_TEST_KEYS = ("document_id", "test_name_canonical")
_REPORTED_ORDER = ("page_no", "source_order", "id")


def column_stems(tests: Sequence[str]) -> dict[str, str]:
    """Map each column stem to its test. A stem is the test name with non-alphanumeric characters replaced by ``_``.

    If tests have identical stems, only the last is kept. Column names are case-insensitive, so any other collision
    with an earlier column is resolved with a numeric suffix, as in ``rdw_cv_2``.
    """
    stems = {}
    used_names = {"", "claim_id", *CLAIM_COLUMNS}
    for base_stem, test in {
        "".join(char if char.isalnum() else "_" for char in test): test
        for test in tests
    }.items():
        for stem in chain(
            [base_stem], (f"{base_stem}_{number}" for number in count(2))
        ):
            names = {f"{stem}{suffix}".lower() for suffix in CELL_SUFFIXES.values()}
            if used_names.isdisjoint(names):
                break
        stems[stem] = test
        used_names |= names
    return stems


def cell_columns(tests: Sequence[str]) -> list[str]:
    """Return the test column names in order."""
    return [
        stem + suffix
        for stem in column_stems(tests)
        for suffix in CELL_SUFFIXES.values()
    ]


def first_result_per_test(labs: DataFrame, tests: Sequence[str]) -> DataFrame:
    """Return the first reported row per document and listed test, with the group's row count as ``candidates``.

    Rows are ordered by page (nulls first), then ``source_order``, then ``id``. The first row is selected
    even if it is Invalid: a later page is not assumed to be a correction.
    """
    first_results = first_per_key(
        _select_test_results(labs, tests),
        _TEST_KEYS,
        _REPORTED_ORDER,
        F.count("*").alias("candidates"),
    )
    return first_results.drop("source_order")


def _select_test_results(labs: DataFrame, tests: Sequence[str]) -> DataFrame:
    result_columns = (
        "id",
        "page_no",
        "result_value",
        "result_text",
        "range_text",
        "unit_canonical",
        "test_analytics",
    )
    results = labs.filter(
        F.isnotnull("document_id") & F.col("test_name_canonical").isin(*tests)
    )
    return results.select(*_TEST_KEYS, *result_columns, "source_order")


def _repartition_by_document(labs: DataFrame, tests: Sequence[str]) -> DataFrame:
    """Repartition results by document in one shuffle, first reducing large documents to one row per test."""
    results = _select_test_results(labs, tests)
    skewed_keys = (
        results.groupBy("document_id").count().filter(F.col("count") > ROWS_PER_SLICE)
    )
    skewed_rows, other_rows = prefilter_by_keys(results, skewed_keys, ["document_id"])
    return other_rows.unionByName(
        first_per_key(skewed_rows, _TEST_KEYS, _REPORTED_ORDER)
    ).repartition("document_id")


def build_wide_table(
    claims: DataFrame, labs: DataFrame, tests: Sequence[str]
) -> DataFrame:
    """Build one row per claim with its ``claim_id``, the ``CLAIM_COLUMNS`` and its first result for each test.

    A document's cells are shuffled as one array, bounded by the catalogue size, and expand to hundreds of columns only
    in the final projection. ``pivot`` would shuffle an aggregation buffer for each of those columns.
    """
    tests = list(column_stems(tests).values())
    cells = F.array(
        "test_name_canonical",
        F.when(F.isnull("result_value"), F.col("result_text")).otherwise(
            format_double(F.col("result_value"))
        ),
        "range_text",
        "unit_canonical",
        "test_analytics",
    )
    null_cells = constant_array([None] * len(CELL_SUFFIXES))

    def flatten_in_test_order(cells_by_test: Column) -> Column:
        return F.flatten(
            F.transform(
                constant_array(tests),
                lambda test: F.coalesce(cells_by_test[test], null_cells),
            )
        )

    documents = (
        first_result_per_test(_repartition_by_document(labs, tests), tests)
        .groupBy("document_id")
        .agg(F.collect_list(F.struct("test_name_canonical", cells)).alias("entries"))
        # Bind the map with let(); otherwise Spark rebuilds it for every test lookup.
        .select(
            "document_id",
            let(F.map_from_entries("entries"), flatten_in_test_order).alias("cells"),
        )
    )
    cell_exprs = (
        f"get(cells, {index}) AS `{name}`"
        for index, name in enumerate(cell_columns(tests))
    )
    claim_rows = claims.select(F.col("id").alias("claim_id"), *CLAIM_COLUMNS)
    return skew_join(
        claim_rows, documents, ["document_id"], ["claim_id"], "left"
    ).selectExpr(*claim_rows.columns, *cell_exprs)


def unpivot_wide_table(wide_table: DataFrame, tests: Sequence[str]) -> DataFrame:
    """Unpivot to one row per claim and populated test. A claim with none keeps one row, with an empty ``stem``."""

    def build_struct_expr(stem: str) -> str:
        fields = ", ".join(
            f"`{stem}{suffix}` AS {name}" for name, suffix in CELL_SUFFIXES.items()
        )
        return f"struct('{stem}' AS stem, {fields})"

    cell_type = (
        "struct<stem: string, "
        + ", ".join(f"{name}: string" for name in CELL_SUFFIXES)
        + ">"
    )
    all_tests = F.expr(
        f"array({', '.join(map(build_struct_expr, column_stems(tests)))})"
    ).cast(f"array<{cell_type}>")
    populated_tests = F.filter(all_tests, lambda test: F.isnotnull(test["test_name"]))
    return wide_table.select(*CLAIM_COLUMNS, F.inline_outer(populated_tests)).fillna(
        {"stem": ""}
    )


def count_filled_rows(table: DataFrame) -> DataFrame:
    """Return one row per column with its ``column_name``, non-null count ``filled_rows`` and total ``table_rows``."""
    count_exprs = ", ".join(f"count(`{name}`)" for name in table.columns)
    totals = table.selectExpr(
        f"array({count_exprs}) AS filled_rows", "count(*) AS table_rows"
    )
    named_totals = totals.withColumn("column_name", constant_array(table.columns))
    return named_totals.select(
        F.inline(F.arrays_zip("column_name", "filled_rows")), "table_rows"
    )
