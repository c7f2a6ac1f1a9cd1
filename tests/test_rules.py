import json
from datetime import datetime
from pathlib import Path

import pytest

from chartmill import DedupPolicy, RuleSet
from chartmill.functions.dates import parse_date_with_formats
from chartmill.operators.labs import interpret_lines
from chartmill.operators.medicines import map_medicines
from chartmill.operators.name_matching import resolve_names
from chartmill.operators.wide import column_stems
from chartmill.rules import SourceProfiles, ruleset
from tests import samples
from tests.compare import make_df, collect_tuples


def test_profile_inherits_from_parent_and_default_but_not_grandparent():
    resolved = SourceProfiles(samples.PROFILES).resolved
    settings = (
        "envelope.document_id",
        "test_fields.test_name",
        "test_fields.raw_result",
    )
    assert [resolved["NORTH-2"][setting] for setting in settings] == [
        "packet.ref no",
        "analyte",
        "result",
    ]
    assert [resolved["NORTH-3"][setting] for setting in settings] == [
        "data.documentId",
        "analyte",
        "result",
    ]
    assert resolved["ORPHAN"] == resolved["default"] | {"date_formats": ()}


def test_profiles_differing_in_one_setting_are_distinct_cache_keys():
    modified_profiles = [
        *samples.PROFILES[:-1],
        samples.PROFILES[-1] | {"date_formats": ["%m/%d/%Y"]},
    ]
    assert SourceProfiles(samples.PROFILES) == SourceProfiles(samples.PROFILES[::-1])
    assert SourceProfiles(samples.PROFILES) != SourceProfiles(modified_profiles)


def test_rejects_incomplete_default_profile():
    with pytest.raises(ValueError, match="meta_keys.claim_no"):
        SourceProfiles([samples.PROFILES[0] | {"meta_keys": None}])


def test_loads_rules_from_json_lines(spark, rules, tmp_path):
    for name, rows in samples.make_rule_tables().items():
        (tmp_path / f"{name}.json").write_text("\n".join(map(json.dumps, rows)))
    json_rules = RuleSet.from_folder(spark, str(tmp_path), "json")
    assert json_rules.profiles == rules.profiles
    assert json_rules.tests == rules.tests
    assert sorted(collect_tuples(json_rules.medicine_lookup)) == sorted(
        collect_tuples(rules.medicine_lookup)
    )


def test_empty_rules_leave_names_unmapped_and_pass_brands_through(spark, tmp_path):
    empty_rules = RuleSet.from_folder(spark, samples.write_tables(tmp_path, {}))
    line_df = make_df(spark, "test_name string, medicine string", [("Hb", "Zol")])
    assert collect_tuples(
        resolve_names(line_df, empty_rules),
        "test_name_canonical",
        "normalization_method",
    ) == [(None, "unmapped")]
    assert collect_tuples(
        map_medicines(line_df, empty_rules), "medicine", "match_method"
    ) == [("Zol", "passthrough")]


def test_rejects_oversized_rule_table(rules, monkeypatch):
    monkeypatch.setattr(ruleset, "MAX_RULE_ROWS", 3)
    with pytest.raises(ValueError, match="more than 3 rows"):
        len(RuleSet.from_tables(test_catalogue=rules.table("test_catalogue")).tests)


def test_alias_table_too_large_to_collect_yields_same_lookups(rules, monkeypatch):
    lookups = ("name_lookup", "unit_lookup", "medicine_lookup")
    expected = [sorted(collect_tuples(getattr(rules, name))) for name in lookups]
    monkeypatch.setattr(ruleset, "MAX_RULE_ROWS", len(rules.tests) + 2)
    oversized_rules = RuleSet(rules.spark, rules.table)
    assert oversized_rules.table("term_aliases").count() > ruleset.MAX_RULE_ROWS
    assert [
        sorted(collect_tuples(getattr(oversized_rules, name))) for name in lookups
    ] == expected
    assert oversized_rules.fuzzy_candidates == rules.fuzzy_candidates


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        ("%d/%m/%y", "3/2/68"),
        ("%y-%b-%d", "69-feb-03"),
        ("%Y-%m-%dT%H:%M:%S.%f%z", "2026-02-03T23:59:01.5+05:30"),
        ("%A, %B %d %Y %I:%M %p", "Tuesday, February 3 2026 9:05 PM"),
    ],
)
def test_date_formats_support_two_digit_years_and_times(spark, date_format, text):
    text_df = make_df(spark, "text string", [(text,), (f"{text}x",)])
    dates = collect_tuples(
        text_df.select(
            parse_date_with_formats(text_df["text"], [date_format]).alias("date")
        )
    )
    assert dates == [(datetime.strptime(text, date_format).date(),), (None,)]
    with pytest.raises(ValueError, match="%j"):
        parse_date_with_formats(text_df["text"], [f"{date_format} %j"])


def test_column_stems_keep_last_duplicate_and_suffix_other_collisions():
    assert column_stems(
        ["RDW-CV", "rdw cv", "RDW CV Result", "Claim No", "Fe²⁺", "RDW/CV"]
    ) == {
        "RDW_CV": "RDW/CV",
        "rdw_cv_2": "rdw cv",
        "RDW_CV_Result_2": "RDW CV Result",
        "Claim_No_2": "Claim No",
        "Fe²_": "Fe²⁺",
    }


def test_rejects_unknown_section_field():
    with pytest.raises(ValueError, match="claim_number"):
        DedupPolicy(section_fields=("diagnosis", "claim_number"))


def test_example_rules_standardise_lab_line(spark):
    example_rules = RuleSet.from_folder(
        spark, str(Path(__file__).parents[1] / "examples" / "rules"), "json"
    )
    schema = "test_name string, raw_result string, raw_unit string, raw_range string"
    line_df = resolve_names(
        make_df(spark, schema, [("PLATELETS", "1.90", "lakhs/cumm")]), example_rules
    )
    assert collect_tuples(
        interpret_lines(line_df, example_rules), "result_value", "test_analytics"
    ) == [(190000, "Within Range")]
    assert (
        example_rules.profiles.resolved["LAKESIDE-US"]["test_fields.test_name"]
        == "analyte"
    )
    assert DedupPolicy.from_rules(example_rules) == DedupPolicy()
