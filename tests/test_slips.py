"""Tests for detecting runs of lab results whose units belong to the next row's test. All reports are synthetic."""

from chartmill.operators.slips import find_misaligned_results
from chartmill.sources.tables import INPUT_SCHEMAS
from chartmill.sources.warehouse import conform_to_schema
from tests.compare import make_df, collect_tuples

LAB_RESULT_SCHEMA = "id string, file_gcs_path string, source_order int, test_name_canonical string, unit_original string"
REPORTS = {
    "slipped": [
        ("WBC", " G/DL"),
        ("Hemoglobin", "mU/L"),
        ("ALT", "U/L"),
        ("AST", "Lakhs/Cumm"),
        ("WBC", "g/dl"),
    ],
    "then": [("Hemoglobin", "U/L"), ("ALT", "U/L")],
    "unknown": [
        ("UNMAPPED", "%"),
        ("RDW-CV", "U/L"),
        ("ALT", "g/L"),
        ("Hemoglobin", None),
        ("Widal", "titre"),
    ],
    "broken": [("WBC", "U/L"), ("ALT", None), ("WBC", "U/L"), ("ALT", "U/L")],
}


def stored_labs(df):
    return conform_to_schema(df, INPUT_SCHEMAS["stored_labs"])


def test_misaligned_runs_end_at_file_boundary_and_require_min_unit_mismatches(
    spark, rules
):
    rows = [
        (f"{file}-{i}", file, i // 2 * 7, *line)
        for file in REPORTS
        for i, line in enumerate(REPORTS[file])
    ]
    labs_df = stored_labs(make_df(spark, LAB_RESULT_SCHEMA, rows[::-1]))
    columns = ("id", "misfit", "likely_test", "first_id", "stretch_rows")
    assert sorted(
        collect_tuples(find_misaligned_results(labs_df, rules), *columns)
    ) == [
        ("slipped-0", True, "Hemoglobin", "slipped-0", 4),
        ("slipped-1", True, "ALT", "slipped-0", 4),
        ("slipped-2", False, "AST", "slipped-0", 4),
        ("slipped-3", True, "WBC", "slipped-0", 4),
        ("unknown-0", False, "RDW-CV", "unknown-0", 3),
        ("unknown-1", True, "ALT", "unknown-0", 3),
        ("unknown-2", True, "Hemoglobin", "unknown-0", 3),
    ]
    first_ids = {
        first_id
        for (first_id,) in collect_tuples(
            find_misaligned_results(labs_df, rules, min_misfits=1), "first_id"
        )
    }
    assert first_ids == {"slipped-0", "then-0", "unknown-0", "broken-0", "broken-2"}


def test_misaligned_run_can_span_all_partitions(cluster, rules):
    labs_df = cluster.range(50_000).selectExpr(
        *("string(id) AS id", "'one file' AS file_gcs_path", "id AS source_order"),
        *(
            "if(id % 2 = 0, 'ALT', 'RDW-CV') AS test_name_canonical",
            "if(id % 2 = 0, '%', 'U/L') AS unit_original",
        ),
    )
    misaligned_df = find_misaligned_results(stored_labs(labs_df), rules)
    assert collect_tuples(
        misaligned_df.groupBy("first_id", "stretch_rows").count()
    ) == [("0", 49_999, 49_999)]
