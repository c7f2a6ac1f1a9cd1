"""End-to-end ingestion tests on a few hand-built files."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import pytest

from chartmill import DedupPolicy, RuleSet, Warehouse, ingest_files
from chartmill.cli import REPORT_TABLES, main
from chartmill.cluster import skew
from chartmill.operators.documents import validate_documents
from chartmill.operators.wide import build_wide_table
from chartmill.plans import maintenance
from chartmill.plans.drills import ingest_and_abort
from chartmill.plans.sinks import read_wide_table
from chartmill.rules.ruleset import LOAD_SETTINGS, RULE_SCHEMAS
from chartmill.sources import schemas
from chartmill.sources.landing import (
    list_landing_folder,
    read_landing_folder,
    read_listed_files,
    write_landing_folder,
)
from tests.compare import (
    assert_same_rows,
    make_df,
    collect_dicts,
    corrupt_input_files,
    collect_tuples,
)
from tests.samples import START_TIME, discharge, document, lab_report, note

MONDAY_FILES = {
    "mon/1.json": document("D-1", lab_report(("Hb", "12"), ("ALT", "20")), note("x")),
    "mon/2.json": document(None, lab_report(("Hb", "14"), uhid="kept")),
    "mon/3.json": "{",
}
TUESDAY_FILES = {
    "tue/1.json": MONDAY_FILES["mon/1.json"],
    "tue/2.json": document("D-2", note("x"), lab_report(("WBC", "5"))),
    "tue/3.json": document("", lab_report(("Hb", "14", "g/l"), ("AST", "9"))),
    "tue/4.json": "[]",
}


def make_landing_df(spark, files):
    return make_df(spark, "file_path string, raw_text string", files.items())


def assert_same_table(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    assert sorted(map(repr, collect_dicts(actual_df))) == sorted(
        map(repr, collect_dicts(expected_df))
    )


@pytest.fixture(scope="module")
def two_days(spark, rules, tmp_path_factory):
    """Return a warehouse populated by two uninterrupted runs."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("two-days")))
    for files in (MONDAY_FILES, TUESDAY_FILES):
        ingest_files(
            make_landing_df(spark, files), rules, warehouse, loaded_at=START_TIME
        )
    return warehouse


def test_each_run_is_logged_with_counters(two_days):
    runs_df = (
        two_days.read(schemas.RUNS).filter("finished_at > started_at").orderBy("id")
    )
    assert collect_tuples(runs_df, "id", *schemas.RUN_COUNTERS) == [
        (1, 3, 2, 1, 0, 1),
        (2, 4, 2, 1, 1, 3),
    ]


def test_upsert_of_shared_claim_preserves_existing_fields(two_days):
    shared_claim_df = two_days.read(schemas.CLAIMS).filter(
        "coalesce(document_id, '') = ''"
    )
    ((path, uhid, metadata),) = collect_tuples(
        shared_claim_df, "file_gcs_path", "uhid", "metadetails"
    )
    assert (path, uhid, json.loads(metadata)) == (
        "tue/3.json",
        "kept",
        {"claim_no": "C-1", "source_system": "SOUTH"},
    )


def test_incremental_wide_table_refresh_matches_full_rebuild(two_days, rules):
    rebuilt_df = build_wide_table(
        two_days.read(schemas.CLAIMS),
        two_days.read(schemas.LAB_RESULTS),
        rules.test_names,
    )
    assert_same_table(two_days.read(schemas.WIDE_TABLE), rebuilt_df)


def test_all_reports_run_on_populated_warehouse(spark, two_days, capsys):
    for report in REPORT_TABLES:
        main(["report", report.__name__, "--warehouse", two_days.root], spark)
    assert (
        "|     3|       5|          1|      3|               4|"
        in capsys.readouterr().out
    )


def test_cli_passes_parameters(spark, two_days, awkward_dir, tmp_path):
    def run_cli(name, *args):
        main([*args, "--output", str(tmp_path / name)], spark)
        return spark.read.parquet(str(tmp_path / name))

    def run_report(name, setting):
        return run_cli(
            name,
            "report",
            name,
            "--warehouse",
            two_days.root,
            "--rules",
            awkward_dir,
            "--set",
            setting,
        )

    assert collect_tuples(run_report("search_claims", "text=d-2"), "document_id") == [
        ("D-2",)
    ]
    records = sorted(
        collect_tuples(run_report("inspect_document", "document_id=D-1"), "record_type")
    )
    assert records == [("claim",), ("lab_result",), ("lab_result",), ("medication",)]
    assert set(
        collect_tuples(
            run_report("flagged_queue", "classes=Below Range,none"), "test_analytics"
        )
    ) == {("Below Range",)}
    claims_df = run_cli(
        "claims",
        "run",
        "ingest_claims",
        "--data",
        awkward_dir,
        "--set",
        f"loaded_at={START_TIME.isoformat()}",
    )
    assert set(collect_tuples(claims_df, "processed_at")) == {(START_TIME,)}
    with pytest.raises(SystemExit, match="text"):
        run_report("search_claims", "txet=misspelt")


@pytest.mark.parametrize("broadcast_bound", [skew.MAX_BROADCAST_HASHES, 0])
def test_load_rebuilds_only_affected_wide_rows_regardless_of_batch_size(
    spark, rules, warehouse, two_days, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", broadcast_bound)
    first_file, *remaining_files = MONDAY_FILES.items()
    ingest_files(make_landing_df(spark, dict([first_file])), rules, warehouse)
    initial_data_files = set(warehouse.read(schemas.WIDE_TABLE).inputFiles())
    ingest_files(
        make_landing_df(spark, dict(remaining_files) | TUESDAY_FILES), rules, warehouse
    )
    assert initial_data_files < set(warehouse.read(schemas.WIDE_TABLE).inputFiles())
    assert_same_table(
        warehouse.read(schemas.WIDE_TABLE), two_days.read(schemas.WIDE_TABLE)
    )


def test_loading_new_documents_does_not_scan_stored_results_or_logs(
    spark, rules, warehouse
):
    ingest_files(
        make_landing_df(
            spark, MONDAY_FILES | {"mon/4.json": document("D-4", discharge("Zol"))}
        ),
        rules,
        warehouse,
    )
    for table in (
        schemas.LAB_RESULTS,
        schemas.MEDICATIONS,
        schemas.WIDE_TABLE,
        schemas.RUNS,
        schemas.FILE_OUTCOMES,
    ):
        corrupt_input_files(warehouse.read(table))
    new_files = {"5.json": document("D-5", lab_report(("Hb", "5")), discharge("Fevo"))}
    run = ingest_files(make_landing_df(spark, new_files), rules, warehouse)
    assert (run.id, run.files_processed, run.records_flagged) == (2, 1, 2)


def test_settings_table_overrides_match_threshold_and_dedup_policy(
    spark, rules, warehouse
):
    settings_df = make_df(
        spark, RULE_SCHEMAS[LOAD_SETTINGS], [(0.99, {"document_id": False})]
    )
    strict_rules = RuleSet.from_tables(
        **{name: rules.table(name) for name in RULE_SCHEMAS}
        | {LOAD_SETTINGS: settings_df}
    )
    files = {
        "1.json": document("D", note("x")),
        "2.json": document("D", lab_report(("Hemoglobn", "14"))),
    }
    assert (
        ingest_files(
            make_landing_df(spark, files), strict_rules, warehouse
        ).files_processed
        == 2
    )
    assert collect_tuples(
        warehouse.read(schemas.LAB_RESULTS), "test_name_canonical"
    ) == [("UNMAPPED",)]


def test_oversized_valid_json_is_not_reported_as_malformed(spark):
    # The oversized and malformed inputs are synthetic.
    deep_array = "[" * 1_001 + "]" * 1_001
    too_deep_array = "[" * 50_000 + "]" * 50_000
    long_key = json.dumps("n" * 60_000)
    expected_reasons = {
        f'{{"a": {deep_array}}}': None,
        f'{{"a": {"7" * 1_100}}}': None,
        deep_array: "root_not_object",
        too_deep_array: "root_not_object",
        f'{{"a": {too_deep_array}}}': "json_beyond_limits",
        f'{{{long_key}: "\\" \\u00e9"}}': "json_beyond_limits",
        f'{{{long_key}: "\\x"}}': "malformed_json",
        f'{{{long_key}: 1}}, "b": 2': "malformed_json",
        f"{{{long_key}: 1}}, 2": "malformed_json",
        f'{{"a": {too_deep_array[:-1]}}}': "malformed_json",
        f"{{'a': {deep_array}}}": "malformed_json",
    }
    validated_df = validate_documents(
        make_landing_df(
            spark, {f"{i:02d}.json": text for i, text in enumerate(expected_reasons)}
        )
    )
    assert [
        reason
        for _, reason in sorted(collect_tuples(validated_df, "file_path", "reason"))
    ] == list(expected_reasons.values())


def test_embedded_scan_loads_and_unreadable_file_does_not_fail_batch(
    spark, rules, warehouse, tmp_path
):
    document_with_scan = json.loads(document("D-1", lab_report(("Hb", "14")))) | {
        "scan": "A" * 21_000_000
    }
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "scan.json").write_text(json.dumps(document_with_scan))

    def add_missing_file(listing_df):
        return listing_df.union(listing_df.replace("scan.json", "vanished.json"))

    listing = list_landing_folder(spark, str(tmp_path / "landing"), add_missing_file)
    run = ingest_files(
        read_listed_files(listing, str(tmp_path / "landing")), rules, warehouse
    )

    assert (run.files_received, run.files_processed, run.files_failed) == (2, 1, 1)
    assert collect_tuples(warehouse.read(schemas.LAB_RESULTS), "result_value") == [
        (14,)
    ]
    dead_letters = collect_tuples(
        warehouse.read(schemas.DEAD_LETTERS), "file_path", "reason"
    )
    assert dead_letters == [("vanished.json", "unreadable_file")]


def test_aborted_run_commits_no_data_and_restart_matches_uninterrupted_run(
    spark, rules, warehouse, two_days
):
    ingest_files(
        make_landing_df(spark, MONDAY_FILES), rules, warehouse, loaded_at=START_TIME
    )
    monday_snapshot = warehouse.snapshot()
    for abort_before in (
        [schemas.LAB_RESULTS],
        [schemas.MEDICATIONS, schemas.WIDE_TABLE],
        [schemas.RUNS],
    ):
        ingest_and_abort(
            make_landing_df(spark, TUESDAY_FILES),
            rules,
            warehouse,
            abort_before,
            loaded_at=START_TIME,
        )
    assert len(list(Path(warehouse.root, schemas.FILE_HASHES, "parts").iterdir())) == 4
    for table in monday_snapshot.tables:
        assert set(warehouse.read(table).inputFiles()) == set(
            monday_snapshot.read(table).inputFiles()
        )

    ingest_files(
        make_landing_df(spark, TUESDAY_FILES),
        rules,
        Warehouse(spark, warehouse.root),
        loaded_at=START_TIME,
    )
    for table in set(monday_snapshot.tables) - {schemas.RUNS}:
        assert_same_table(
            warehouse.read(table).drop("run_id"), two_days.read(table).drop("run_id")
        )
    runs_df = (
        warehouse.read(schemas.RUNS)
        .orderBy("id")
        .selectExpr("id", "finished_at IS NULL AS stopped", "files_received")
    )
    assert collect_tuples(runs_df) == [
        (1, False, 3),
        (2, True, 0),
        (3, True, 0),
        (4, True, 0),
        (5, False, 4),
    ]


@contextmanager
def losing_shuffle_outputs(spark):
    """Simulate executor loss by unregistering all shuffle outputs once per second."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def remove_shuffle_outputs():
        while not stop_event.wait(1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def test_repeated_shuffle_output_loss_does_not_change_results(
    spark, rules, warehouse, two_days
):
    with losing_shuffle_outputs(spark):
        for files in (MONDAY_FILES, TUESDAY_FILES):
            ingest_files(
                make_landing_df(spark, files).repartition(3),
                rules,
                warehouse,
                loaded_at=START_TIME,
            )
    for table in two_days.snapshot().tables:
        assert_same_table(
            *(
                source.read(table).drop("started_at", "finished_at")
                for source in (warehouse, two_days)
            )
        )


def test_rule_changes_apply_to_previously_loaded_rows(spark, rules, warehouse):
    rule_tables = {
        name: rules.table(name)
        for name in ("source_profiles", "term_aliases", "unit_conversions")
    }
    old_catalogue_df = (
        rules.table("test_catalogue")
        .filter("test_name != 'Widal'")
        .replace(13.0, 10.0, "low")
    )
    ingest_files(
        make_landing_df(spark, MONDAY_FILES),
        RuleSet.from_tables(test_catalogue=old_catalogue_df, **rule_tables),
        warehouse,
    )
    assert "Widal" not in read_wide_table(warehouse.snapshot()).columns

    assert (
        ingest_files(make_landing_df(spark, {}), rules, warehouse).files_received == 0
    )
    assert "Widal" in read_wide_table(warehouse.snapshot()).columns
    reclassified_df = maintenance.reclassify_lab_results(warehouse, rules)
    assert collect_tuples(
        reclassified_df, "result_value", "old_class", "test_analytics"
    ) == [(12, "Within Range", "Below Range")]
    wide_df = read_wide_table(warehouse.snapshot()).filter("document_id = 'D-1'")
    assert collect_tuples(wide_df, "Hemoglobin_Result", "Hemoglobin_Analytics") == [
        ("12.0", "Below Range")
    ]


def test_corrections_upsert_claim_when_document_id_dedup_is_disabled(
    spark, rules, warehouse
):
    first_batch = {
        "1.json": document("D", discharge("Zol", ward="A", diagnosis="first")),
        "2.json": document("D", discharge(diagnosis="second", doctorName="Dr B")),
    }
    second_batch = {
        "3.json": document("D", discharge("Zol", "Fevo", ward="C"), claim="C-2")
    }
    for files in (first_batch, second_batch):
        ingest_files(
            make_landing_df(spark, files),
            rules,
            warehouse,
            policy=DedupPolicy(document_id=False),
        )
    claims = collect_tuples(
        warehouse.read(schemas.CLAIMS), "claim_no", "ward", "diagnosis", "doctor_name"
    )
    assert claims == [("C-2", "C", "second", "Dr B")]
    medicines = collect_tuples(
        warehouse.read(schemas.MEDICATIONS), "medicine", "file_gcs_path"
    )
    assert sorted(medicines) == [("Fevanol", "3.json"), ("Zolazole", "3.json")]


def test_deduplicates_files_within_batch(spark, rules, warehouse):
    run = ingest_files(
        make_landing_df(spark, MONDAY_FILES).union(
            make_landing_df(spark, MONDAY_FILES)
        ),
        rules,
        warehouse,
    )
    assert (run.files_processed, run.files_duplicate, run.files_failed) == (2, 2, 2)
    tables = (
        schemas.CLAIMS,
        schemas.FILE_HASHES,
        schemas.DEAD_LETTERS,
        schemas.QUARANTINE,
    )
    assert [warehouse.read(table).count() for table in tables] == [2, 2, 3, 1]


def test_cli_ingests_folder_and_quarantines_invalid_files(
    spark, awkward_dir, warehouse, tmp_path, capsys
):
    # The invalid file contents are synthetic.
    contents = {
        "a/b/c/d/e/f/good.json": document("D-1", note("é")).encode(),
        "_latin.json": document("D-2", note("?")).replace("?", "é").encode("latin-1"),
        "a/12:30 empty.json": b"",
        "a/notes.txt": b"skip",
    }
    folder = tmp_path / "landing é%20"
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)

    main(
        [
            "ingest",
            "--input",
            str(folder),
            "--rules",
            awkward_dir,
            "--warehouse",
            warehouse.root,
        ],
        spark,
    )

    run = json.loads(capsys.readouterr().out)
    assert (run["files_received"], run["files_processed"], run["files_failed"]) == (
        3,
        1,
        2,
    )
    assert sorted(
        collect_tuples(
            warehouse.read(schemas.QUARANTINE), "file_path", "reason", "content"
        )
    ) == [
        ("_latin.json", "invalid_encoding", contents["_latin.json"]),
        ("a/12:30 empty.json", "malformed_json", b""),
    ]
    snippets = dict(
        collect_tuples(warehouse.read(schemas.DEAD_LETTERS), "file_path", "snippet")
    )
    assert snippets["_latin.json"] == contents["_latin.json"].decode(errors="replace")


def test_landing_folder_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chartmill.sources.landing.BYTES_PER_BATCH", 100)
    monkeypatch.setattr("chartmill.sources.landing.ENTRIES_PER_BATCH", 3)
    files_df = make_landing_df(
        spark, {f"{'d/' * (n % 8)}{n}.json": "é\r\n" * n for n in range(60)}
    )
    write_landing_folder(files_df, str(tmp_path / "out"))
    assert_same_rows(
        collect_dicts(read_landing_folder(spark, str(tmp_path / "out"))),
        collect_dicts(files_df),
        files_df.columns,
    )


def test_export_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_landing_folder(make_landing_df(spark, MONDAY_FILES), str(tmp_path))
    with pytest.raises(Exception, match="Not a plain relative path"):
        write_landing_folder(
            make_landing_df(spark, {"../escape.json": "{}"}), str(tmp_path / "out")
        )
    with pytest.raises(FileNotFoundError):
        read_landing_folder(spark, str(tmp_path / "misspelt"))
