"""Test that learned suggestions are accurate on held-out labels and free of label leakage."""

from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartmill import RuleSet
from chartmill.learning import aliases, measurements
from chartmill.learning.new_tests import judge_unknown_names, propose_new_tests
from chartmill.queries import curation
from chartmill.sources.tables import read_table
from tests.compare import (
    LazyTables,
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_tuples,
)
from tests.model.jobs import ExpectedResults, groups
from tests.model.values import normalise_key
from tests.samples import START_TIME

CUT_OFF = curation.LABEL_CUTOFF


@pytest.fixture(scope="module")
def model(generated_dir):
    return ExpectedResults(LazyTables(generated_dir))


@pytest.fixture(scope="module")
def items(model):
    return {line["item_id"]: line for line in model.tables["lab_items"]}


@pytest.fixture(scope="module")
def suggestions(spark, generated_dir):
    return collect_dicts(curation.suggest_test_aliases(spark, generated_dir))


@pytest.fixture(scope="module")
def inferences(spark, generated_dir):
    return collect_dicts(curation.infer_test_from_measurement(spark, generated_dir))


def assert_accurate_and_more_confident_when_correct(outcomes):
    correct, incorrect = (
        [confidence for is_correct, confidence in outcomes if is_correct == flag]
        for flag in (True, False)
    )
    assert len(outcomes) >= 100 and len(correct) >= 0.8 * len(outcomes)
    assert 0 <= sum(incorrect) / len(incorrect) < sum(correct) / len(correct) <= 1


def test_each_unmatched_name_gets_one_valid_suggestion(suggestions, model, items):
    assert sorted(map(itemgetter("name_key", "n"), suggestions)) == sorted(
        model.unmatched_counts(items.values()).items()
    )
    assert {row["suggested_test"] for row in suggestions} <= {
        "NONE",
        *model.rules.tests,
    }


def test_suggestions_match_held_out_labels(suggestions, items):
    suggestions_by_key = {row["name_key"]: row for row in suggestions}
    held_out_lines = (
        line
        for line in items.values()
        if line["reviewed_test"] and line["extracted_at"] >= CUT_OFF
    )
    pairs = (
        (line, suggestions_by_key.get(normalise_key(line["test_name"])))
        for line in held_out_lines
    )
    outcomes = [
        (row["suggested_test"] == line["reviewed_test"], row["confidence"])
        for line, row in pairs
        if row
    ]
    assert_accurate_and_more_confident_when_correct(outcomes)


def test_each_unmatched_line_gets_prediction_based_only_on_measurement(
    inferences, model, items
):
    unmatched_lines = (
        line
        for line in items.values()
        if not model.rules.exact(normalise_key(line["test_name"]))[
            "test_name_canonical"
        ]
    )
    expected = [
        (line["item_id"], line["extracted_at"] >= CUT_OFF) for line in unmatched_lines
    ]
    assert sorted(map(itemgetter("item_id", "held_out"), inferences)) == sorted(
        expected
    )
    for rows in groups(
        inferences,
        lambda row: itemgetter(*measurements.MEASUREMENT_COLUMNS)(
            items[row["item_id"]]
        ),
    ).values():
        ((predicted_test, confidence),) = set(
            map(itemgetter("predicted_test", "confidence"), rows)
        )
        assert predicted_test in model.rules.tests and 0 <= confidence <= 1


def test_inferences_match_held_out_labels(inferences, items):
    pairs = (
        (items[row["item_id"]]["reviewed_test"], row)
        for row in inferences
        if row["held_out"]
    )
    outcomes = [
        (row["predicted_test"] == label, row["confidence"])
        for label, row in pairs
        if label not in (None, "NONE")
    ]
    assert_accurate_and_more_confident_when_correct(outcomes)


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (aliases.suggest_test_aliases, "suggestions"),
        (measurements.infer_test_from_measurement, "inferences"),
    ],
)
def test_results_are_invariant_to_held_out_labels_duplicates_and_partitioning(
    spark, generated_dir, request, job, result
):
    corrupted_label = F.when(
        F.col("extracted_at") < CUT_OFF, F.col("reviewed_test")
    ).otherwise("Glyvose")
    lines_df = read_table(spark, generated_dir, "lab_items").withColumn(
        "reviewed_test", corrupted_label
    )
    rerun_df = job(
        lines_df.union(lines_df.filter("page_no = 1")).repartition(5),
        RuleSet.from_folder(spark, generated_dir),
        CUT_OFF,
    )
    assert_same_rows(
        collect_dicts(rerun_df), request.getfixturevalue(result), rerun_df.columns
    )


def test_cold_start_needs_only_rule_tables(spark, awkward_dir):
    suggestions_by_key = dict(
        collect_tuples(
            curation.suggest_test_aliases(spark, awkward_dir),
            "name_key",
            "suggested_test",
        )
    )
    assert (suggestions_by_key["hemoglobn"], suggestions_by_key["count platelet"]) == (
        "Hemoglobin",
        "Platelet Count",
    )
    inferred_df = curation.infer_test_from_measurement(
        spark, awkward_dir, labels_before=START_TIME
    )
    assert collect_tuples(inferred_df.filter("item_id = 3"), "predicted_test") == [
        ("Hemoglobin",)
    ]


def test_removed_catalogue_entry_is_proposed_as_new_test(spark, generated_dir, model):
    removed_test = model.rules.tests["Kelphatase"]
    rules = RuleSet.from_folder(spark, generated_dir)
    reduced_rules = RuleSet.from_tables(
        test_catalogue=rules.table("test_catalogue").filter(
            F.col("test_name") != removed_test["test_name"]
        ),
        term_aliases=rules.table("term_aliases").filter(
            F.col("target_name") != removed_test["test_name"]
        ),
    )
    lines_df = read_table(spark, generated_dir, "lab_items").replace(
        removed_test["test_name"], "NONE", "reviewed_test"
    )
    proposals = groups(
        collect_dicts(propose_new_tests(lines_df, reduced_rules)),
        itemgetter("test_name"),
    )
    top_proposal = max(
        proposals.values(),
        key=lambda rows: (rows[0]["is_consistent"], rows[0]["lab_lines"]),
    )
    get_catalogue_fields = itemgetter(
        "test_name", "value_type", "canonical_unit", "low", "high"
    )
    assert get_catalogue_fields(top_proposal[0]) == get_catalogue_fields(removed_test)
    assert (
        top_proposal[0]["outlier_low"] <= removed_test["low"]
        and removed_test["high"] <= top_proposal[0]["outlier_high"]
    )
    assert (
        len(top_proposal) > 1
        and sum(row["spelling_lines"] for row in top_proposal)
        == top_proposal[0]["lab_lines"]
    )


def test_proposals_have_few_false_positives_on_held_out_labels_and_exclude_boilerplate(
    spark, generated_dir
):
    larger_dir = str(Path(generated_dir).with_name("sf0.1"))
    lines_df = read_table(spark, larger_dir, "lab_items")
    is_before_cutoff = F.col("extracted_at") < CUT_OFF
    masked_df = lines_df.withColumn(
        "reviewed_test", F.when(is_before_cutoff, F.col("reviewed_test"))
    )
    verdicts_df = judge_unknown_names(masked_df, RuleSet.from_folder(spark, larger_dir))
    verdicts_by_spelling = {row["spelling"]: row for row in collect_dicts(verdicts_df)}
    proposed_names = {
        spelling: row["test_name"]
        for spelling, row in verdicts_by_spelling.items()
        if row["verdict"] == "new_test"
    }

    held_out_lines = collect_tuples(
        lines_df.filter(~is_before_cutoff & F.isnotnull("reviewed_test")),
        "test_name",
        "reviewed_test",
    )
    proposal_lines = (
        line for line in held_out_lines if normalise_key(line[0]) in proposed_names
    )
    lines_by_proposal = groups(
        proposal_lines, lambda line: proposed_names[normalise_key(line[0])]
    )
    false_positives = [
        name
        for name, lines in lines_by_proposal.items()
        if 2 * sum(label != "NONE" for _, label in lines) > len(lines)
    ]
    assert len(lines_by_proposal) >= 100 and len(false_positives) <= 0.05 * len(
        lines_by_proposal
    ), false_positives
    assert "rixtuv factor" in proposed_names and "qc" not in proposed_names
    assert {
        verdicts_by_spelling[name]["verdict"]
        for name in ("remarks", "sample received", "end of sheet")
    } == {"page_furniture"}


def test_misspellings_multi_result_lines_and_rare_names_are_not_proposed(spark, rules):
    raw_lines = [
        *[("Zinc Quotient", value, "g/dl", "1-3") for value in ("1", "2", "3")],
        ("Zinc Qvotient", "200", "mg", "100-300"),
        *[
            ("Mystery Screen", word, None, None)
            for word in ("Positive", "negative", "nil")
        ],
        *[("Hemoglobn", "14", "g/dl", "13-17")] * 3,
        *[("Panel", "SGPT: 9, SGOT: 8", None, None)] * 3,
        ("Once Only", "1", None, None),
    ]
    schema = "item_id long, document_id string, test_name string, raw_result string, raw_unit string, raw_range string"
    lines_df = make_df(
        spark, schema, [(i, f"D-{i}", *line) for i, line in enumerate(raw_lines)]
    )
    proposals_df = propose_new_tests(
        lines_df.withColumn("reviewed_test", F.lit(None).cast("string")), rules
    )
    assert sorted(
        collect_tuples(
            proposals_df,
            "spelling",
            "test_name",
            "value_type",
            "canonical_unit",
            "low",
            "high",
        )
    ) == [
        ("mystery screen", "Mystery Screen", "qualitative", "", None, None),
        ("zinc quotient", "Zinc Quotient", "numeric", "g/dL", 1, 3),
        ("zinc qvotient", "Zinc Quotient", "numeric", "g/dL", 1, 3),
    ]
