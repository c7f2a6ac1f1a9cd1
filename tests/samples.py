"""Small hand-written test inputs. All patients, ids, brands and corrupted text are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chartmill.rules.ruleset import RULE_SCHEMAS
from chartmill.sources.tables import INPUT_SCHEMAS
from tests.model.values import digest

START_TIME = datetime(2026, 5, 1, tzinfo=timezone.utc)

PROFILES = [
    {
        "source_system": "default",
        "envelope": {
            "trace_id": "traceId",
            "correlation_id": "data.correlationId",
            "document_id": "data.documentId",
            "status_code": "statusCode",
            "response_details": "data.responseDetails",
            "meta_details": "data.metaDetails",
        },
        "meta_keys": {
            "claim_no": "claim_no",
            "nt_code": "nt_code",
            "source_system": "source_system",
            "consumer_client_id": "ConsumerClientId",
            "destination_identifier": "DestinationIdentifier",
        },
        "test_fields": {
            "test_name": "test_name",
            "raw_result": "result",
            "raw_unit": "unit",
            "raw_range": "range",
            "page_no": "page_no",
        },
        "date_formats": ["%d-%m-%Y", "%d/%m/%Y", "%d-%b-%Y", "%Y-%m-%d", "%d-%B-%Y"],
    },
    {
        "source_system": "NORTH",
        "envelope": {
            "document_id": "packet.ref no",
            "response_details": "packet.blocks",
            "meta_details": "tags",
        },
        "meta_keys": {"claim_no": "claimRef", "source_system": "origin"},
        "date_formats": ["%m/%d/%Y", "%B %d, %Y", "%Y%m%d"],
    },
    {
        "source_system": "NORTH-2",
        "parent_profile": "NORTH",
        "test_fields": {"test_name": "analyte", "raw_unit": "Unit"},
    },
    {
        "source_system": "NORTH-3",
        "parent_profile": "NORTH-2",
        "test_fields": {"raw_range": "Unit", "page_no": "p.no"},
    },
    {"source_system": "ORPHAN", "parent_profile": "GONE", "date_formats": []},
]

CATALOGUE = [
    ("Hemoglobin", "numeric", "g/dL", 13, 17, 3, 25),
    ("WBC", "numeric", "cells/cu.mm", 4000, 11000, 200, 100000),
    ("Platelet Count", "numeric", "cells/cu.mm", 150000, 450000, None, None),
    ("ALT", "numeric", "U/L", 7, 56, 0, 2000),
    ("AST", None, "U/L", None, 48, None, None),
    ("Albumin", "numeric", None, None, None, 1, 7),
    ("RDW-CV", "", "%", None, None, None, None),
    ("Widal", "qualitative", "", None, None, None, None),
]

ALIASES = {
    "test": [
        ("Hb", "ALT"),
        ("HB.", "Hemoglobin"),
        ("haemoglobin", "Hemoglobin"),
        ("SGPT", "ALT"),
        ("SGOT", "AST"),
    ]
    + [("white cells", "WBC"), ("Fe", "Serum Iron"), ("--", "WBC")],
    "unit": [
        ("g/dl", "g/L"),
        ("g/dl", "g/dL"),
        ("lakhs/cumm", "lakhs/cu.mm"),
        ("titre", ""),
        ("IU/L", "U/L"),
    ],
    "medicine": [
        ("zol", "Zolazole"),
        ("zol d", "Zolazole + Domrex"),
        ("Fevo", "Old"),
        ("?", "None"),
        ("fevo.", "Fevanol"),
    ],
}

UNIT_CONVERSIONS = [
    ("lakhs/cu.mm", "cells/cu.mm", 1e5),
    ("g/L", "g/dL", 0.1),
    ("MU/L", "U/L", 1e6),
    ("mU/L", "U/L", 1e-3),
    ("g/L", "g/dL", 9.0),
    ("U/L", "U/L", 2.0),
]

# Raw test name, result, unit and reference range.
LAB_LINES = [
    ("HAEMOGLOBIN", "14", "g/dl", "13-17"),
    ("HAEMOGLOBIN", "14", "mg/dl", "1-2"),
    ("\u3000hb\n", " 140\xa0", "G/L", " 130 TO 170 "),
    ("Hemoglobn", "25.1", None, "17–13"),
    ("Hemoglobln", "1-2, 3-4", "g/dL", "-5--1"),
    ("Hemogloblin", "1.03, -1", "g/dL", "1,5-4,5"),
    ("Platelet  count", "1.90", "Lakhs/Cumm", "Less than 5"),
    ("count, platelet", "250", "lakhs/cumm", "less than= 7"),
    ("white cells", "1,50,000", "cells/cu.mm", "LESS THAN 7"),
    ("WBC", "4,290.5 cells", "", "<50 mg/dL"),
    ("SGPT", "0.05", "mU/L", ">= 60"),
    ("AST", "0.5", "mU/L", "> 3"),
    ("ALT", "30000000000", "mu/l", "Adult: 7 to 56"),
    ("ALT", "91", "U/L", "N/A"),
    ("AST", "2", "IU/L", "3-9"),
    ("AST", "0", "odd", None),
    ("Urine Albumin", ".5", "g/L", ""),
    ("RDW CV", "<0.5", "%", " "),
    ("Widal", "POSITIVE", "titre", "Less than 1:80"),
    ("Widal", "1:80", None, None),
    ("Widal", "Non Reactive", None, None),
    ("Hemoglobin", "not detected", None, None),
    ("Fe", "80", "µg/dL", "60-70"),
    ("Iron, serum (total)", "80", None, None),
    ("LFT", "SGPT: 91, SGOT = 40,5", "U/L", "7-56"),
    ("Hb - 12, WBC - 5000", None, None, None),
    ("SGPT: 91", "SGOT:\xa0-4", None, None),
    ("LFT", "SGPT: 91", None, None),
    ("--", "٣", None, None),
    (None, None, None, None),
    ("", "", "", ""),
    ("Hémoglobine 🩸", "1" + ",000" * 40, None, "9" * 500),
    ("lorem ipsum " * 40 + "x" * 150, "7", None, None),
]

AGES = [
    *("42", "27.5", "33Y11M265D", "33 years 6 months", "45 M", "Age 33Y"),
    *("2.5Y", "22Y\t2M", "4y REDACTED", "9d", " ", None),
]
GENDERS = ["M", " Woman\xa0", "o", "M/F", "mâle", "", None]
DATES = [
    *(
        "7-1-2025",
        "07-OCT-2025",
        "7-October-2025",
        "31-02-2025",
        "02/03/2025",
        "13/03/2025",
        "3/13/2025",
        "2025/10/07",
    ),
    *(
        "2025-13-01",
        "May 4, 2025",
        "20250504",
        "4 may 2025",
        "May 4 2025",
        "27.5.2026",
        "14-05-2026 14:35",
    ),
    *("29/2/2024", "29/2/2025", "1-1-0000", "1-1-0999", "1-1-25", "05/2026"),
    *("DD/MM/YYYY", "LAB10945", " 1-1-2025\n", "", None),
]
MEDICINES = [
    *("Inj. Zol", "CAP ZOL-D", "Zol D 40", "Benzolin", " tab.\xa0Fevo ", "Tab.Fevo"),
    *("Tab. Xyz", "tab xyz", "XYZ"),
]
NON_MEDICINES = ["N/A", "n.a.", "IF", "Tab. nil", "Tab. ?", "", None]


def lab_report(*lines, page=1, **basic_info):
    report_details = [
        dict(zip(("test_name", "result", "unit", "range"), line), page_no=page)
        for line in lines
    ]
    return {
        "classifier": "lab_report",
        "data": {"basic_info": basic_info, "report_details": report_details},
    }


def discharge(*medicines, **fields):
    medications = [
        {"medicine": name, "dose": "1", "type": "oral"} for name in medicines
    ]
    return {
        "classifier": "discharge_summary",
        "data": {"dischargeMedications": medications, **fields},
    }


def document(document_id, *sections, claim="C-1", source="SOUTH", indent=None):
    tags = [
        {"key": "claim_no", "value": claim},
        {"key": "source_system", "value": source},
    ]
    data = {
        "documentId": document_id,
        "correlationId": "corr",
        "metaDetails": tags,
        "responseDetails": sections,
    }
    return json.dumps(
        {"traceId": "trace", "statusCode": 200, "data": data}, indent=indent
    )


def note(text):
    """Build a discharge section that differs from others only in its diagnosis text."""
    return discharge("Zol", diagnosis=text)


def make_edge_case_files():
    """Return file contents by path, covering malformed input, duplicates and unusual layouts."""
    north_document = {
        "data": {
            "metaDetails": [{"key": "source_system", "value": " NORTH-2\t"}],
            "documentId": "ignored",
        },
        "tags": [{"key": "claimRef", "value": 77}, {"key": "origin", "value": None}],
        "packet": {
            "ref no": 12345678901234567890,
            "blocks": [
                {
                    "classifier": "lab_report",
                    "data": {
                        "report_details": [
                            {"analyte": "Hb", "result": 12, "Unit": "g/dl"}
                        ]
                    },
                },
                discharge(admissionDate="02/03/2025", dischargeDate="May 4, 2025"),
            ],
        },
    }
    malformed_tags = [
        None,
        "x",
        {"key": ""},
        {"value": 1},
        {"key": "k", "value": "a"},
        {"key": "K", "value": 2},
        {"key": "k"},
    ]
    malformed_lines = [
        None,
        3,
        [],
        {},
        {"page_no": "3"},
        {"page_no": 2.5},
        {"page_no": True, "test_name": 7},
    ]
    malformed_sections = [
        None,
        "text",
        {
            "classifier": "",
            "data": '{"looks": "like an object"}',
            "status": "bad",
            "errorMessage": "why",
        },
        {"classifier": "Lab_Report", "data": {"a": None, "b": [1]}},
        {
            "classifier": "lab_report",
            "data": {
                "basic_info": "none",
                "report_details": malformed_lines,
                "age": "5",
            },
        },
        {"classifier": "lab_report", "data": {"report_details": {"test_name": "Hb"}}},
        {
            "classifier": "discharge_summary",
            "data": {"dischargeMedications": [None, "Zol", {"medicine": "Zol"}]},
        },
        {
            "classifier": "discharge_summary",
            "data": {"dischargeMedications": "Zol", "basic_info": {"uhid": "u"}},
        },
    ]
    child_profile_line = {
        "analyte": "Hb",
        "result": "9",
        "Unit": "8-10",
        "unit": "no",
        "p.no": 4,
        "page_no": 9,
    }
    summary = discharge(
        *MEDICINES,
        *NON_MEDICINES,
        age=61,
        ward="",
        courseDuringHospitalisation=["a", None, "", " ", "b"],
    )
    pretty_json = document("D-pretty", note("pretty é"), indent=2)
    return {
        "a/full.json": document(
            "D-full",
            lab_report(*LAB_LINES, age="33Y", uhid=5, bill_date="LAB1"),
            summary,
        ),
        "a/merge.json": document(
            "D-merge",
            lab_report(
                ("Hb", "11"),
                page=2,
                age="40",
                gender="F",
                reports_date="4-Oct-2025",
                patient_name="A",
            ),
            lab_report(("Hb", "12"), page=None, age="redacted"),
            discharge(
                patientName="",
                medicineInjectionsInvestigation="one text",
                courseDuringHospitalisation=[],
            ),
            lab_report(
                ("AST", "0.5", "mU/L"),
                ("ALT", "3e1", "MU/L"),
                ("WBC", "1" + "0" * 16),
                ("Widal", " Nil "),
            ),
        ),
        "a/x (1) [2] #3 %20.json": pretty_json,
        "a-b/x.json": pretty_json.replace("\n", "\r\n"),
        "a/z/ü.json": pretty_json.replace("\n", "\r"),
        "a/spaced.json": pretty_json + " \n",
        "b/1.json": document("D-1", note("x")),
        "b/2.json": document("D-2", note("x")),
        "b/3.json": document("D-2", note("y")),
        "b/4.json": document("D-3", note("y")),
        "b/5.json": document("D-3", note("z"), note("z"), note("x")),
        "b/6.json": document("D-3", note("w")),
        "b/7.json": document("D-3", note("w")),
        "b/8.json": document("D-4", note("w"), claim="C-2"),
        "b/9.json": document("D-4"),
        "c/order-1.json": document(
            "D-5",
            {"classifier": "other", "data": {"a": {"p": 1, "q": "é"}, "b": [1, 2]}},
        ),
        "c/order-2.json": document(
            "D-6",
            {"data": {"b": [1, 2], "a": {"q": "é", "p": 1}}, "classifier": "other"},
        ),
        "c/order-3.json": document(
            "D-7",
            {"classifier": "other", "data": {"a": {"p": "1", "q": "é"}, "b": [1, 2]}},
        ),
        "c/no-id-1.json": document(
            None,
            lab_report(("Hb", "10"), uhid="first", age="1"),
            note("n1"),
            claim=None,
        ),
        "c/no-id-2.json": document(
            "", lab_report(("Hb", "10", "g/dl"), ("ALT", "5"), age="2"), note("n2")
        ),
        "c/no-id-3.json": document("", lab_report(("ALT", "6"))),
        "d/north.json": json.dumps(north_document),
        "d/heir.json": document(
            "D-8",
            {
                "classifier": "lab_report",
                "data": {"report_details": [child_profile_line]},
            },
            source="NORTH-3",
        ),
        "d/orphan.json": document(
            "D-9", discharge(admissionDate="02/03/2025"), source="ORPHAN"
        ),
        "d/lower.json": document("D-10", note("lower"), source="north"),
        "d/odd.json": json.dumps(
            {
                "data": {
                    "documentId": "D-odd",
                    "metaDetails": malformed_tags,
                    "responseDetails": malformed_sections,
                }
            }
        ),
        "d/stored-copy.json": document("S-1", note("stored")),
        "d/stored-id.json": document("S-2", note("fresh")),
        "d/stored-section.json": document(
            "D-11", note("stored"), lab_report(("Hb", "15"))
        ),
        "_e/.hidden.json": "{}",
        "e/data-is-text.json": '{"data": "x"}',
        "e/empty.json": "",
        "e/blank.json": " \r\n",
        "e/cut.json": pretty_json[:-9] + "é" * 600,
        "e/trailing.json": '{"a": 1} x',
        "e/two.json": '{"a": 1},"b"',
        "e/bracket.json": '{"a": 1}]',
        "e/quotes.json": "{'a': 1}",
        "e/marked.json": "\ufeff{}",
        "e/array.json": '[{"a": 1}]',
        "e/null.json": "null",
        "e/other.JSON": "{}",
        "e/folder.json/readme.txt": "text",
        "top.json": '"text"',
    }


def make_rule_tables():
    aliases = [(kind, *alias) for kind, pairs in ALIASES.items() for alias in pairs]
    catalogue_columns = (
        "test_name",
        "value_type",
        "canonical_unit",
        "low",
        "high",
        "outlier_low",
        "outlier_high",
    )
    tables = {
        "test_catalogue": (catalogue_columns, CATALOGUE),
        "term_aliases": (("kind", "spelling", "target_name"), aliases),
        "unit_conversions": (("from_unit", "to_unit", "factor"), UNIT_CONVERSIONS),
    }
    tables_with_ordinals = {
        name: [dict(zip(columns, row), ordinal=i) for i, row in enumerate(rows)][::-1]
        for name, (columns, rows) in tables.items()
    }
    return tables_with_ordinals | {"source_profiles": PROFILES}


def make_edge_case_tables():
    return make_rule_tables() | _make_raw_feeds() | _make_stored_tables()


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    schemas = INPUT_SCHEMAS | {
        name: StructType.fromDDL(ddl) for name, ddl in RULE_SCHEMAS.items()
    }
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_raw_feeds():
    files = [
        {"file_path": path, "source_folder": path.split("/")[0], "raw_text": text}
        | {"landed_at": START_TIME + timedelta(hours=8 * (i * 7 % 9))}
        for i, (path, text) in enumerate(make_edge_case_files().items())
    ]
    sources = cycle(
        [
            ("D-1", "SOUTH", "k1"),
            ("D-1", "SOUTH", None),
            (None, None, None),
            ("", "south", "k1"),
        ]
    )
    lab_items = [
        dict(zip(("test_name", "raw_result", "raw_unit", "raw_range"), line))
        | dict(zip(("document_id", "source_system", "consumer_client_id"), source))
        | {
            "item_id": i,
            "page_no": 1 if line[0] else None,
            "extracted_at": START_TIME + timedelta(days=i * 11 % 30),
        }
        for i, (line, source) in enumerate(zip(LAB_LINES * 3, sources))
    ]
    medicines = [
        None,
        *({"medicine": name, "dose": "1"} for name in NON_MEDICINES + MEDICINES),
    ]
    columns = {
        "admission_text": [text for text in DATES for _ in range(4)],
        "source_system": cycle([None, "NORTH", " NORTH-2 ", "NORTH-3"]),
        "discharge_text": cycle(DATES),
        "document_id": cycle(["S-1", "S-2", None, "", "N-1"]),
        "claim_no": cycle(["C-1", None, ""]),
        "age": cycle(AGES),
        "gender": cycle(GENDERS),
        "ward": cycle(["W", "", None, None]),
        "medications": cycle(
            [
                medicines,
                [],
                None,
                medicines[::-1],
                [{"medicine": "Zol"}],
                [{"medicine": "Zol", "dose": "2"}],
            ]
        ),
        "treatments": cycle([["a", None, "", " ", "a;b"], [], [None], None]),
    }
    summaries = [
        dict(zip(columns, row), section_id=i, extracted_at=START_TIME)
        for i, row in enumerate(zip(*columns.values()))
    ]
    return {
        "landing_files": files,
        "lab_items": lab_items + lab_items[::5],
        "discharge_sections": summaries,
    }


def _make_stored_tables():
    def make_row(row_id, document_id, source="SOUTH", days_ago=40, **columns):
        load_metadata = {
            "processed_at": START_TIME - timedelta(days=days_ago, microseconds=1),
            "file_gcs_path": f"old/{document_id}",
        }
        return (
            {"id": row_id, "document_id": document_id, "source_system": source}
            | load_metadata
            | columns
        )

    def make_lab_row(
        row_id, document_id, test_name, value, status, page=1, order=0, **columns
    ):
        result_fields = {
            "test_name_canonical": test_name,
            "result_value": value,
            "test_analytics": status,
            "unit_canonical": "g/dL",
        }
        match_fields = {
            "normalization_method": "alias",
            "normalization_confidence": 0.5,
        }
        return make_row(
            row_id,
            document_id,
            page_no=page,
            source_order=order,
            **result_fields | match_fields | columns,
        )

    def make_dead_letter(row_id, path, reason, document_id=None):
        return {
            "id": row_id,
            "file_path": path,
            "reason": reason,
            "document_id": document_id,
            "snippet": "",
            "created_at": START_TIME,
        }

    old_landed_at = START_TIME - timedelta(days=41)
    counters = dict.fromkeys(
        ("files_received", "files_failed", "files_duplicate", "records_flagged"), 1
    )
    return {
        "stored_claims": [
            make_row(
                digest("claim", "S-1"),
                "S-1",
                raw_json=document("S-1", note("stored")),
                claim_no="C\n3",
                uhid="u",
            ),
            make_row(
                digest("claim", "S-2"),
                "S-2",
                raw_json="{",
                claim_no="ç-3",
                diagnosis="kept",
                landed_at=old_landed_at,
            ),
            make_row(
                digest("claim", None),
                None,
                "EAST",
                raw_json="{}",
                claim_no="NA",
                ward="old",
                landed_at=START_TIME,
            ),
            make_row(
                "twin-1",
                "S-2",
                raw_json="[]",
                claim_no="NA",
                trace_id="t",
                correlation_id="",
                file_gcs_path="top.json",
            ),
            make_row("twin-2", "S-2", "WEST", raw_json="{}", claim_no="NA"),
            make_row("nameless", None, raw_json="{}", claim_no=""),
        ],
        "stored_labs": [
            make_lab_row("r1", "S-2", "Hemoglobin", 30.0, "Above Range", page=2),
            make_lab_row(
                "r3",
                "S-2",
                "Hemoglobin",
                None,
                "Invalid",
                page=None,
                result_text="",
                days_ago=10,
            ),
            make_lab_row(
                "r2",
                "S-2",
                "Hemoglobin",
                13.0,
                "Below Range",
                page=None,
                order=1,
                days_ago=11,
            ),
            make_lab_row("r4", "S-2", "ALT", 0.00005, "Outlier"),
            make_lab_row("r5", "S-2", None, 1.0, "Outlier"),
            make_lab_row("r6", "S-2", "Widal", 80.0, "Outlier", unit_canonical=""),
            make_lab_row("r7", "D-11", "RDW-CV", 20.0, "Within Range", range_high=15.0),
            make_lab_row(
                "r8", None, "UNMAPPED", 1.0, "Invalid", test_name_original="SGPT"
            ),
            make_lab_row("r9", "", "UNMAPPED", 1.0, "Invalid"),
            make_lab_row(
                digest("D-1", "lab", "ALT", "ALT", 1, "91"),
                "D-1",
                "ALT",
                9.0,
                "Within Range",
                range_low=1.0,
            ),
        ],
        "stored_medications": [
            make_row(
                digest("S-2", "med", 0, "Zol"),
                "S-2",
                medicine="Zol",
                medication_medicine="Zol",
                frequency="daily",
            ),
            make_row("lost", "nobody", medicine="Zol", medication_medicine="Zol"),
        ],
        "stored_dead_letters": [
            make_dead_letter(3, "e/empty.json", "malformed_json"),
            make_dead_letter(4, "e/null.json", "malformed_json"),
            make_dead_letter(9, "b/2.json", "root_not_object"),
            make_dead_letter(5, "b/2.json", "DUPLICATE_section", "S-2"),
            make_dead_letter(6, "d/stored-id.json", "duplicate_document_id", "S-2"),
            make_dead_letter(7, "e/other.JSON", "duplicate_file_content"),
        ],
        "stored_runs": [
            {"id": 2 * n, "started_at": START_TIME, "files_processed": n % 3} | counters
            for n in range(13)
        ],
    }
