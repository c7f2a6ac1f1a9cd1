"""Performance tests for building the wide table. All claims and results are synthetic."""

from chartmill.operators import wide
from tests.compare import collect_tuples
from tests.test_shuffle_volume import get_shuffle_write_bytes

TEST_NAMES = [f"T{number}" for number in range(16)]


def make_lab_results_df(spark, num_rows, document_id_expr):
    """Build a wide table where result ``n`` has test ``n % 16``, value ``n`` and source order ``-n``."""
    labs_df = spark.range(num_rows).selectExpr(
        *(
            f"{document_id_expr} AS document_id",
            "concat('T', id % 16) AS test_name_canonical",
            "-id AS source_order",
        ),
        *(
            "string(id) AS result_text",
            "string(id) AS id",
            "1 AS page_no",
            "double(NULL) AS result_value",
        ),
        *(
            f"'' AS {name}"
            for name in ("range_text", "unit_canonical", "test_analytics")
        ),
    )
    claims_df = labs_df.selectExpr(
        "'C' AS id", "document_id", "'' AS claim_no", "'' AS source_system"
    ).distinct()
    return wide.build_wide_table(claims_df, labs_df, TEST_NAMES)


def test_results_are_grouped_by_document_before_shuffle(cluster):
    long_id_expr = f"concat({', '.join(f'sha2(concat(id div 16, {salt}), 512)' for salt in range(8))})"
    bytes_before = get_shuffle_write_bytes(cluster)
    assert len(make_lab_results_df(cluster, 8_000, long_id_expr).collect()) == 500
    assert get_shuffle_write_bytes(cluster) - bytes_before < 8_000 * 512


def test_keeps_first_result_per_test_for_large_and_small_documents(cluster):
    wide_df = make_lab_results_df(cluster, 3_200, "if(id < 32, 'small', 'large')")
    assert sorted(collect_tuples(wide_df, "document_id", "T15_Result")) == [
        ("large", "3199"),
        ("small", "31"),
    ]


def test_document_result_map_is_not_recomputed_per_test(spark):
    plan = (
        make_lab_results_df(spark, 32, "string(id div 16)")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        "map_from_entries" in plan
        and "lambdafunction(coalesce(map_from_entries" not in plan
    )
