"""End-to-end tests on a daily batch from one source system, with all expected values calculated by hand.

Scanning has truncated the start of the lab report's test names and misaligned them with the values, so the rows
exercise the rules but are not clinically meaningful. The patients, IDs and malformed file are synthetic.
"""

from datetime import date

import pytest

from chartmill import RuleSet, Warehouse, ingest_files
from chartmill.plans.sinks import read_wide_table
from chartmill.reports.quality import source_quality
from chartmill.sources import schemas
from tests import samples
from tests.compare import make_df, collect_dicts, collect_tuples

# Raw name, result, unit and range, followed by the expected test name, value, unit and classification.
REPORT_LINES = [
    (
        "aemoglobin",
        "9700",
        "cell/cu.mm",
        "4000-10000",
        "Hemoglobin",
        9700,
        "cells/cu.mm",
        "Outlier",
    ),
    (
        "tal WBC Count",
        "5.45",
        "mil/cu.mm",
        "4.50-5.50",
        "WBC",
        5450000,
        "cells/cu.mm",
        "Outlier",
    ),
    ("BC INDICES", "44.9", "%", "36-46", "Hematocrit", 44.9, "%", "Within Range"),
    ("ematocrit HCT", "82", "FL", "83-101", "Hematocrit", 82, "fL", "Outlier"),
    ("DW-CV", "14.2", "%", "11.6-14.0", "RDW-CV", 14.2, "%", "Above Range"),
    (
        "lac/cmm",
        "1.5-4.5",
        "lac/cmm",
        "1.5-4.5",
        "Platelet Count",
        150000,
        "cells/cu.mm",
        "Within Range",
    ),
    (
        "atelet Count",
        "1.31",
        "atelet Count",
        "1.31",
        "Platelet Count",
        1.31,
        "atelet Count",
        "Outlier",
    ),
    ("mphocytes", "04", "%", "01-04", "Lymphocytes", 4, "%", "Below Range"),
    ("onocytes", "00", "%", "00-01", "Monocytes", 0, "%", "Within Range"),
    ("sophils", "OTE", "%", "OTE", "Basophils", None, "%", "Invalid"),
    (
        "WIDAL TEST",
        "POSITIVE",
        "",
        "Less than 1:80",
        "Widal",
        None,
        None,
        "Within Range",
    ),
    (
        "DENGUE NS 1",
        "NEGATIVE",
        "Od Units",
        "= 1 COI - Equivocal",
        "Dengue NS1",
        None,
        None,
        "Within Range",
    ),
    ("CRP-QUANTITATIVE", "POSITIVE", "mg/L", "0-6", "CRP", None, "mg/L", "Invalid"),
    ("TYPHI DOT IGG & IGM", "", "", "", "Typhidot", None, None, "Invalid"),
]

# Canonical unit, reference range and outlier bounds for each test. Tests without a unit are qualitative.
CATALOGUE = {
    "Hemoglobin": ("g/dL", 13, 17, 3, 25),
    "WBC": ("cells/cu.mm", 4000, 11000, 200, 100000),
    "Platelet Count": ("cells/cu.mm", 150000, 450000, 5000, 2000000),
    "Hematocrit": ("%", 36, 50, 10, 70),
    "RDW-CV": ("%",),
    "Lymphocytes": ("%", 20, 45, 1, 90),
    "Monocytes": ("%",),
    "Basophils": ("%",),
    "CRP": ("mg/L", 0, 6, 0, 400),
    "Widal": ("",),
    "Dengue NS1": ("",),
    "Typhidot": ("",),
}
UNIT_ALIASES = {
    "cell/cu.mm": "cells/cu.mm",
    "mil/cu.mm": "million/cu.mm",
    "lac/cmm": "lakhs/cu.mm",
    "fl": "fL",
    "od units": "",
}
# Alias only the names that are too dissimilar for fuzzy matching, which must resolve all the others.
TEST_ALIASES = {
    "BC INDICES": "Hematocrit",
    "ematocrit HCT": "Hematocrit",
    "lac/cmm": "Platelet Count",
    "TYPHI DOT IGG & IGM": "Typhidot",
}
CELLS_PER_UNIT = {"lakhs/cu.mm": 1e5, "million/cu.mm": 1e6}


def make_rule_tables():
    fields = ("canonical_unit", "low", "high", "outlier_low", "outlier_high")
    aliases = [("test", *name) for name in TEST_ALIASES.items()]
    aliases += [("unit", *unit) for unit in UNIT_ALIASES.items()]
    tables = {
        "test_catalogue": [
            dict(
                zip(fields, entry),
                test_name=name,
                value_type="numeric" if entry[0] else "qualitative",
            )
            for name, entry in CATALOGUE.items()
        ],
        "term_aliases": [
            dict(zip(("kind", "spelling", "target_name"), alias)) for alias in aliases
        ],
        "unit_conversions": [
            {"from_unit": unit, "to_unit": "cells/cu.mm", "factor": factor}
            for unit, factor in CELLS_PER_UNIT.items()
        ],
    }
    numbered_tables = {
        name: [row | {"ordinal": idx} for idx, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return numbered_tables | {"source_profiles": samples.PROFILES}


@pytest.fixture(scope="module")
def after_runs(spark, tmp_path_factory):
    """Ingest the same batch twice and return the warehouse snapshot taken after each run."""
    rules = RuleSet.from_folder(
        spark,
        samples.write_tables(tmp_path_factory.mktemp("rules"), make_rule_tables()),
    )
    summary = samples.discharge(
        "Inj. Zol",
        "N/A",
        "Tab. Fevo",
        admissionDate="05-10-2025",
        courseDuringHospitalisation=[],
    )
    report = samples.lab_report(
        *REPORT_LINES,
        age="[AGE REDACTED]",
        bill_date="LAB10945",
        reports_date="04/Oct/2025"
    )
    files = {
        "file1.json": samples.document("D-1", summary),
        "file1_again.json": samples.document("D-1", summary),
        "file2.json": samples.document("D-2", report, summary, claim="C-2"),
        "file3.json": samples.document("D-3", summary, claim="C-3"),
        "torn.json": '{"traceId": }',
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("pack")))
    snapshots = []
    for _ in range(2):
        ingest_files(
            make_df(spark, "file_path string, raw_text string", files.items()),
            rules,
            warehouse,
        )
        snapshots.append(warehouse.snapshot())
    return snapshots


def test_lab_lines_have_expected_name_value_unit_and_classification(after_runs):
    labs_df = after_runs[0].read(schemas.LAB_RESULTS).orderBy("source_order")
    raw_columns = (
        "test_name_original",
        "result_text_original",
        "unit_original",
        "range_text_original",
    )
    assert (
        collect_tuples(
            labs_df,
            *raw_columns,
            "test_name_canonical",
            "result_value",
            "unit_canonical",
            "test_analytics"
        )
        == REPORT_LINES
    )


def test_claim_merges_lab_report_and_discharge_summary(after_runs):
    claim_df = after_runs[0].read(schemas.CLAIMS).filter("document_id = 'D-2'")
    columns = (
        "bill_date",
        "reports_date",
        "admission_date",
        "age_text",
        "age_years",
        "course_during_hospitalisation",
    )
    assert collect_tuples(claim_df, *columns) == [
        (None, date(2025, 10, 4), date(2025, 10, 5), "[AGE REDACTED]", None, "")
    ]


def test_wide_table_keeps_first_result_per_test(after_runs):
    (row,) = collect_dicts(read_wide_table(after_runs[0]).filter("document_id = 'D-2'"))
    assert len(row) == 3 + 5 * len(CATALOGUE)
    assert (
        row["Hematocrit_Result"],
        row["Platelet_Count_Result"],
        row["Widal_Result"],
    ) == (
        "44.9",
        "150000.0",
        "POSITIVE",
    )


def test_second_load_only_logs_ingested_files_as_duplicates(after_runs):
    runs_df = after_runs[1].read(schemas.RUNS).orderBy("id")
    assert collect_tuples(runs_df, *schemas.RUN_COUNTERS) == [
        (5, 3, 1, 1, 9),
        (5, 0, 1, 4, 9),
    ]
    for snapshot, dead_letter_count, duplicate_count in zip(after_runs, (2, 5), (1, 4)):
        tables = [
            snapshot.read(name)
            for name in (schemas.CLAIMS, schemas.LAB_RESULTS, schemas.DEAD_LETTERS)
        ]
        assert [table.count() for table in tables] == [3, 14, dead_letter_count]
        assert snapshot.read(schemas.MEDICATIONS).count() == 6
        assert collect_tuples(source_quality(*tables)) == [
            ("SOUTH", 3, duplicate_count, 3, 0, 14, 0, 3 / 14)
        ]
