"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from chartmill import RuleSet
from chartmill.queries import (
    audit,
    curation,
    discharge,
    documents,
    lab_lines,
    operations,
    quality,
    table_updates,
)

PYTHON_OPERATOR_PATTERN = "ArrowEvalPython|BatchEvalPython|InArrow|InPandas"
KEYED_SHUFFLE_PATTERN = "Exchange (?:hash|range)partitioning"


@pytest.fixture
def plan_of(spark, generated_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(job, **options):
        job(session, generated_dir, **options).explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)
        return plan

    return explain


@pytest.mark.parametrize(
    "job",
    [
        documents.validate_documents,
        documents.metadata_to_map,
        documents.extract_lineage,
        documents.explode_sections,
        documents.explode_lab_items,
        documents.discharge_details,
    ],
)
def test_documents_are_parsed_once_in_the_jvm_without_a_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count("parseJson") == 1
    assert not re.search(f"{PYTHON_OPERATOR_PATTERN}|{KEYED_SHUFFLE_PATTERN}", plan)


@pytest.mark.parametrize(
    ("job", "python_steps", "shuffles"),
    [
        (lab_lines.match_test_names_exact, 0, 0),
        (lab_lines.classify_results, 1, 0),
        (lab_lines.standardise_lab_items, 1, 1),
        (curation.remap_unmapped_results, 1, 0),
        (curation.frequent_unmatched_names, 0, 2),
        (discharge.standardise_dates, 0, 0),
        (discharge.map_medicines, 1, 0),
        (table_updates.first_result_per_test, 0, 1),
    ],
)
def test_rules_add_no_shuffle_and_only_fuzzy_matching_uses_python(
    plan_of, job, python_steps, shuffles
):
    plan = plan_of(job)
    assert len(re.findall(PYTHON_OPERATOR_PATTERN, plan)) == python_steps
    assert len(re.findall(KEYED_SHUFFLE_PATTERN, plan)) == shuffles
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        operations.sweep_unprocessed_files,
        operations.warehouse_totals,
        quality.source_quality,
        table_updates.claim_tests_wide,
    ],
)
def test_reports_prune_raw_document_columns(plan_of, job):
    assert not re.search("raw_text|raw_json", plan_of(job))


def test_name_frequency_sketch_preserves_scan_parallelism(plan_of):
    assert (
        "Coalesce"
        not in plan_of(curation.frequent_unmatched_names).partition("FileScan")[0]
    )


def test_medicine_lookup_is_not_inlined_in_plan(spark, generated_dir, plan_of):
    plan = plan_of(discharge.map_medicines)
    brands = RuleSet.from_folder(spark, generated_dir).medicine_lookup.collect()
    assert not any(brand["generic"] in plan for brand in brands)


def test_document_id_filter_is_pushed_down_to_every_scan(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema",
        plan_of(audit.inspect_document, document_id="D-1"),
    )
    assert pushed_filters and all(
        "EqualTo(document_id,D-1)" in filters for filters in pushed_filters
    )
