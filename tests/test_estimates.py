"""Test that approximate reports stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from operator import itemgetter

import pytest

from chartmill.queries import curation, operations, quality
from chartmill.reports.curation import find_frequent_unmatched_names
from chartmill.reports.operations import ingest_lag_percentiles
from chartmill.reports.quality import clinic_distinct_counts
from tests.compare import LazyTables, collect_dicts, collect_tuples
from tests.model.jobs import ExpectedResults, groups


@pytest.fixture(params=["awkward_dir", "generated_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, values, quantiles, tolerance):
    values, count = sorted(values), len(values)
    assert row["n"] == count
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)
    for name, quantile in quantiles.items():
        ranks = range(
            bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
        )
        assert any(
            abs(rank - quantile * count) <= tolerance * count + 1 for rank in ranks
        ), (row, name)


LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def test_lag_percentiles(spark, folder):
    claims_by_source = groups(
        (claim for claim in LazyTables(folder)["stored_claims"] if claim["landed_at"]),
        itemgetter("source_system"),
    )
    rows = collect_dicts(operations.ingest_lag_percentiles(spark, folder))
    assert len(rows) == len(claims_by_source)
    for row in rows:
        lags = [
            (claim["processed_at"] - claim["landed_at"]).total_seconds()
            for claim in claims_by_source[row["source_system"]]
        ]
        assert_quantiles(row, lags, LAG_QUANTILES, 0.01)


def test_lag_percentiles_when_input_exceeds_sketch_size(spark):
    claims_df = spark.range(300_000).selectExpr(
        "'big' AS source_system",
        "timestamp_seconds(0) AS landed_at",
        "timestamp_seconds(id) AS processed_at",
    )
    (row,) = collect_dicts(ingest_lag_percentiles(claims_df))
    assert_quantiles(row, range(300_000), LAG_QUANTILES, 0.002)


def test_result_percentiles(spark, folder):
    tables = LazyTables(folder)
    catalogue = {
        (t["test_name"], t["canonical_unit"]): t
        for t in tables["test_catalogue"]
        if t["canonical_unit"] is not None
    }
    valid_rows = (
        row
        for row in tables["stored_labs"]
        if row["result_value"] is not None and row["test_analytics"] != "Invalid"
    )
    results = groups(valid_rows, itemgetter("test_name_canonical", "unit_canonical"))
    rows = {
        row["test_name_canonical"]: row
        for row in collect_dicts(quality.result_value_percentiles(spark, folder))
    }
    assert len(rows) == len(results.keys() & catalogue)
    for key in results.keys() & catalogue:
        row, values = rows[key[0]], [result["result_value"] for result in results[key]]
        assert (row["low"], row["high"]) == (
            catalogue[key]["low"],
            catalogue[key]["high"],
        )
        assert_quantiles(
            row, values, {"p025": 0.025, "p500": 0.5, "p975": 0.975}, 0.005
        )


def test_distinct_counts(spark, folder):
    clinic_key = itemgetter("source_system", "consumer_client_id")
    lines_by_clinic = groups(LazyTables(folder)["lab_items"], clinic_key)
    rows = collect_dicts(quality.clinic_distinct_counts(spark, folder))
    assert len(rows) == len(lines_by_clinic)
    for row in rows:
        lines = lines_by_clinic[clinic_key(row)]
        assert row["delivered_rows"] == len(lines)
        for name, column in {
            "documents": "document_id",
            "claim_numbers": "claim_no",
            "name_spellings": "test_name",
        }.items():
            exact_count = len({line[column] for line in lines} - {None, ""})
            assert abs(row[name] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    lines_df = spark.range(400_000).selectExpr(
        *("'s' AS source_system", "'c' AS consumer_client_id"),
        *(
            "string(id) AS document_id",
            "string(id div 20) AS claim_no",
            "'' AS test_name",
        ),
    )
    (counts,) = collect_tuples(
        clinic_distinct_counts(lines_df), "documents", "claim_numbers", "name_spellings"
    )
    assert counts == pytest.approx((400_000, 20_000, 0), rel=0.03)


def test_frequent_names(spark, folder):
    model = ExpectedResults(LazyTables(folder))
    exact_counts = model.unmatched_counts(model.tables["lab_items"])
    total = exact_counts.total()
    rows = collect_tuples(curation.frequent_unmatched_names(spark, folder))
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, _, _ in rows
    }
    for key, estimate, unmatched_rows in rows:
        assert (
            exact_counts[key] >= 0.0025 * total >= abs(estimate - exact_counts[key])
            and unmatched_rows == total
        )


def test_frequent_names_when_long_tail_exceeds_sketch_size(spark, rules):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 500 = 1 THEN 'seldom' ELSE concat('tail ', id) END"
    lines_df = spark.range(400_000).selectExpr(f"{name_expr} AS test_name")
    ((key, estimate, total),) = collect_tuples(
        find_frequent_unmatched_names(lines_df, rules)
    )
    assert (key, total) == ("often", 400_000) and abs(estimate - 2000) <= 200
