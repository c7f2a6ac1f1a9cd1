"""Tests for loads in which most files have already been ingested. All documents are synthetic."""

from chartmill import DedupPolicy, ingest_files
from chartmill.cluster import skew
from chartmill.operators.facts import dead_letter_rows
from chartmill.plans.batch import prepare_batch
from chartmill.sources.schemas import DEAD_LETTERS, LAB_RESULTS, QUARANTINE
from tests.compare import collect_tuples
from tests.samples import document, lab_report, note
from tests.test_ingest import assert_same_table, make_landing_df
from tests.test_load_balance import FILES, spy_on_parsing

OTHER_FILES = {
    "new.json": document("N", note("1"), lab_report(("Hb", "12"))),
    "resent.json": document("D-2", note("changed")),
    "broken.json": "{",
    "unread.json": None,
}
OUTCOME_COLUMNS = (
    "file_path",
    "document_id",
    "trace_id",
    "disposition",
    "reason",
    "sections_kept",
    "sections_dropped",
)


def test_already_ingested_files_skip_section_parsing_with_same_outcomes(
    spark, rules, warehouse, monkeypatch
):
    ingest_files(make_landing_df(spark, FILES), rules, warehouse)
    snapshot = warehouse.snapshot()
    reload_df = make_landing_df(
        spark, FILES | OTHER_FILES | {"copy.json": FILES["1.json"]}
    )
    parsed_counts = spy_on_parsing(monkeypatch, lambda files_df: files_df.count())

    run = ingest_files(reload_df, rules, warehouse)

    assert parsed_counts == [len(OTHER_FILES)]
    assert (run.files_processed, run.files_failed, run.files_duplicate) == (
        1,
        2,
        len(FILES) + 2,
    )
    assert collect_tuples(warehouse.read(LAB_RESULTS), "file_gcs_path") == [
        ("new.json",)
    ]
    assert collect_tuples(warehouse.read(QUARANTINE), "file_path") == [("broken.json",)]

    def get_dispositions(**options):
        return prepare_batch(
            reload_df,
            rules.profiles,
            history=snapshot,
            for_tables=[DEAD_LETTERS],
            **options
        ).judged

    # Collisions in an undersized bitmap cause some already ingested files to be fully parsed.
    monkeypatch.setattr(skew, "BIT_MAP_WORDS", 1)
    baseline_df = get_dispositions()
    prefiltered_df = get_dispositions(stage_files=True)
    assert len(OTHER_FILES) < parsed_counts[-1] < len(FILES)
    assert_same_table(
        baseline_df.select(*OUTCOME_COLUMNS), prefiltered_df.select(*OUTCOME_COLUMNS)
    )
    dead_letters_df = dead_letter_rows(baseline_df).drop("file_order")
    assert_same_table(
        dead_letters_df, warehouse.read(DEAD_LETTERS).select(*dead_letters_df.columns)
    )
    id_dedup_df = get_dispositions(
        stage_files=True, policy=DedupPolicy(file_content=False)
    )
    assert (
        id_dedup_df.filter("reason = 'duplicate_document_id'").count() == len(FILES) + 2
    )
