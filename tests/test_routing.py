"""Tests for which stored facts a load reads. Files it must not read are corrupted beforehand."""

import pytest
from pyspark.sql import functions as F

from chartmill import DedupPolicy, Warehouse, ingest_files
from chartmill.operators.wide import build_wide_table
from chartmill.plans import maintenance
from chartmill.plans.routing import OWNED, ROW_KEYS, SHARED
from chartmill.sources.schemas import CLAIMS, LAB_RESULTS, MEDICATIONS, WIDE_TABLE
from chartmill.sources.warehouse import DEFAULT_ZONE
from tests.compare import corrupt_input_files, collect_tuples
from tests.samples import discharge, document, lab_report, note
from tests.test_ingest import assert_same_table, make_landing_df

INITIAL_FILES = {
    "1.json": document(
        "D-1", lab_report(("Hb", "12"), ("ALT", "20")), discharge("Zol")
    ),
    "2.json": document("D-2", lab_report(("Hb", "13")), discharge("Fevo", ward="A")),
    "3.json": document(
        "",
        lab_report(("Hb", "11"), ("WBC", "5000"), uhid="kept"),
        discharge("Zol", "Fevo"),
    ),
}


def read_zone(warehouse, table, zone):
    snapshot = warehouse.snapshot()
    return snapshot.read(table, snapshot.folders(table, zone))


def assert_consistent(warehouse, rules):
    for table, key in ROW_KEYS.items():
        keys = collect_tuples(warehouse.read(table), key)
        assert len(keys) == len(set(keys))
    rebuilt_df = build_wide_table(
        warehouse.read(CLAIMS), warehouse.read(LAB_RESULTS), rules.test_names
    )
    assert_same_table(warehouse.read(WIDE_TABLE), rebuilt_df)


@pytest.mark.parametrize(
    "policy",
    [DedupPolicy(), DedupPolicy(document_id=False)],
    ids=["id rule", "no id rule"],
)
def test_loading_file_without_id_does_not_read_facts_of_other_documents(
    spark, rules, warehouse, policy
):
    ingest_files(make_landing_df(spark, INITIAL_FILES), rules, warehouse)
    for table in (LAB_RESULTS, MEDICATIONS, WIDE_TABLE):
        corrupt_input_files(read_zone(warehouse, table, OWNED))
    new_files = {
        "4.json": document(
            "", lab_report(("Hb", "11"), ("AST", "9")), discharge("Zol", ward="B")
        ),
        "5.json": document("D-5", lab_report(("Hb", "5"))),
    }
    run = ingest_files(
        make_landing_df(spark, new_files), rules, warehouse, policy=policy
    )

    def collect_shared_rows(table, *columns):
        return sorted(collect_tuples(read_zone(warehouse, table, SHARED), *columns))

    assert (run.files_processed, run.records_flagged) == (2, 3)
    assert collect_shared_rows(CLAIMS, "file_gcs_path", "uhid", "ward") == [
        ("4.json", "kept", "B")
    ]
    results = collect_shared_rows(LAB_RESULTS, "file_gcs_path", "test_name_original")
    assert results == [("3.json", "WBC"), ("4.json", "AST"), ("4.json", "Hb")]
    assert collect_shared_rows(MEDICATIONS, "file_gcs_path", "medicine") == [
        ("3.json", "Fevanol"),
        ("4.json", "Zolazole"),
    ]
    assert collect_shared_rows(
        WIDE_TABLE, "Hemoglobin_Result", "WBC_Result", "AST_Result"
    ) == [("11.0", "5000.0", "9.0")]


def test_resent_document_upserts_its_facts(spark, rules, warehouse):
    ingest_files(make_landing_df(spark, INITIAL_FILES), rules, warehouse)
    new_files = {
        "4.json": document(
            "D-1", lab_report(("Hb", "12"), ("AST", "9")), discharge("Zol", ward="B")
        ),
        "5.json": document("D-5", note("new")),
    }
    run = ingest_files(
        make_landing_df(spark, new_files),
        rules,
        warehouse,
        policy=DedupPolicy(document_id=False),
    )
    results = collect_tuples(
        warehouse.read(LAB_RESULTS).filter("document_id = 'D-1'"),
        "test_name_original",
        "file_gcs_path",
    )
    assert (run.records_flagged, sorted(results)) == (
        2,
        [("ALT", "1.json"), ("AST", "4.json"), ("Hb", "4.json")],
    )
    assert_consistent(warehouse, rules)


def test_ambiguous_imported_rows_go_to_default_zone_and_are_still_upserted(
    spark, rules, warehouse, tmp_path
):
    def get_default_zone_paths():
        return [
            {
                path
                for (path,) in collect_tuples(
                    read_zone(warehouse, table, DEFAULT_ZONE), "file_gcs_path"
                )
            }
            for table in history
        ]

    source = Warehouse(spark, str(tmp_path / "source"))
    ingest_files(
        make_landing_df(
            spark, INITIAL_FILES | {"0.json": document("D-0", lab_report(("Hb", "15")))}
        ),
        rules,
        source,
    )
    # Simulate incomplete history: D-1 has no claim row, and all D-2 rows have a null document ID.
    history = {
        table: source.read(table).replace("D-2", None)
        for table in (CLAIMS, LAB_RESULTS, MEDICATIONS)
    }
    history[CLAIMS] = history[CLAIMS].filter("file_gcs_path != '1.json'")
    history[LAB_RESULTS] = history[LAB_RESULTS].withColumn(
        "source_order", F.col("source_order.item_idx")
    )
    maintenance.import_history(warehouse, history, rules)
    assert get_default_zone_paths() == [
        {"2.json"},
        {"1.json", "2.json"},
        {"1.json", "2.json"},
    ]

    ingest_files(make_landing_df(spark, {}), rules, warehouse)
    resent_files = {
        "4.json": document("D-1", lab_report(("Hb", "12"))),
        "5.json": document(
            "D-2", lab_report(("Hb", "13"), uhid="new"), discharge("Fevo")
        ),
    }
    assert (
        ingest_files(
            make_landing_df(spark, resent_files), rules, warehouse
        ).files_processed
        == 2
    )
    assert [warehouse.read(table).count() for table in history] == [4, 6, 4]
    assert collect_tuples(
        warehouse.read(CLAIMS).filter("document_id = 'D-2'"), "ward", "uhid"
    ) == [("A", "new")]
    assert_consistent(warehouse, rules)
    assert get_default_zone_paths() == [set(), {"1.json"}, {"1.json"}]
    maintenance.compact(warehouse)
    assert get_default_zone_paths() == [set(), set(), set()]
    assert_consistent(warehouse, rules)
