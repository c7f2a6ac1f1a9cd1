"""Compare each job that has an exact result with its SQL and the row-by-row reference model, on generated and hand-built tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill import queries
from tests.compare import LazyTables, assert_same_rows
from tests.model.jobs import ExpectedResults
from tests.model.store import ReferenceStore

JOBS = queries.all_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := job.__globals__.get(f"{name.upper()}_SQL"))
}
EXPECTED_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("job_schemas.txt").read_text().splitlines()
)
MODELLED_JOBS = [name for name in JOBS if hasattr(ExpectedResults, name)]

# Columns whose exact values are implementation- or time-dependent. The tests at the end of this module check their invariants.
FREE_FORM_COLUMNS = {
    "metadetails",
    "section_hash",
    "section_snippet",
    "known_key",
    "started_at",
    "finished_at",
}

pytestmark = pytest.mark.parametrize("data", ["awkward_dir", "generated_dir"])


@cache
def expected(folder):
    return ExpectedResults(LazyTables(folder))


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected jobs' results. Jobs mostly wait on small inputs, so several run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, folder):
        return JOBS[job](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    unique_cases = dict.fromkeys((case["job"], case["data"]) for case in cases)
    yield {
        (job, data): pool.submit(run_job, job, request.getfixturevalue(data))
        for job, data in unique_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, data):
    return results[job, data].result()


@pytest.fixture
def folder(request, data):
    return request.getfixturevalue(data)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_schema(job, result):
    actual_columns = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema)
    ]
    fixed_columns, _, per_test_types = EXPECTED_SCHEMAS[job].partition(", then only ")
    fixed_columns = fixed_columns.split(", ")
    assert actual_columns[: len(fixed_columns)] == fixed_columns
    assert {
        column.split()[-1] for column in actual_columns[len(fixed_columns) :]
    } == set(per_test_types.split())


@pytest.mark.parametrize("job", MODELLED_JOBS)
def test_job_matches_reference_model(job, result, folder):
    columns = [name for name in result.column_names if name not in FREE_FORM_COLUMNS]
    assert result.num_rows
    assert_same_rows(result.to_pylist(), getattr(expected(folder), job)(), columns)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(job, result, folder):
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        sql_result = connection.sql(SQL_BY_JOB[job])
        assert result.column_names == sql_result.columns
        assert_same_rows(
            result.to_pylist(),
            [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()],
            sql_result.columns,
        )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("recent_runs", [("id", "descending")]),
        ("dead_letter_log", [("id", "descending")]),
        ("classification_mix", [("n", "descending")]),
        ("unmapped_tests", [("n", "descending")]),
        ("unmapped_medicines", [("n", "descending")]),
        ("search_claims", [("claim_no", "ascending")]),
        (
            "flagged_queue",
            [("test_analytics", "ascending"), ("test_name_canonical", "ascending")],
        ),
    ],
)
def test_report_is_sorted(order, result):
    assert (
        result.to_pylist()
        == result.sort_by(order, null_placement="at_start").to_pylist()
    )


@pytest.mark.parametrize("job", ["dedup_sections", "hash_ledger_append"])
def test_section_hashes_map_one_to_one_to_distinct_sections(result, folder):
    identities = {
        (s["file_path"], s["section_idx"]): s["identity"]
        for s in expected(folder).sections
    }
    rows = [row for row in result.to_pylist() if row["section_idx"] >= 0]
    pairs = {
        (row["section_hash"], identities[row["file_path"], row["section_idx"]])
        for row in rows
    }
    hashes, sections = zip(*pairs)
    assert all(hashes) and len(set(hashes)) == len(set(sections)) == len(pairs)


@pytest.mark.parametrize("job", ["scan_dedup_state"])
def test_dedup_state_has_stored_hashes_ids_and_one_hash_per_section(result, folder):
    expected_keys = (
        ReferenceStore(expected(folder).rules).adopt(expected(folder).tables).known
    )
    actual_keys = {(row["reason"], row["known_key"]) for row in result.to_pylist()}
    assert len(actual_keys) == len(expected_keys)
    assert {reason for reason, _ in actual_keys ^ expected_keys} == {
        "duplicate_section"
    }
    assert {len(key) for _, key in actual_keys - expected_keys} == {64}


@pytest.mark.parametrize("job", ["ingest_dead_letters"])
def test_only_duplicate_sections_have_section_snippet(result):
    for row in result.to_pylist():
        if row["reason"] == "duplicate_section":
            assert (
                row["section_snippet"].startswith("{")
                and len(row["section_snippet"]) <= 500
            )
        else:
            assert row["section_snippet"] is None


@pytest.mark.parametrize("job", ["run_log"])
def test_run_log_preserves_existing_rows_and_timestamps_new_run(result, folder):
    *previous_runs, new_run = result.sort_by("id").to_pylist()
    assert_same_rows(
        previous_runs, expected(folder).tables["stored_runs"], result.column_names
    )
    assert new_run["started_at"] < new_run["finished_at"]
