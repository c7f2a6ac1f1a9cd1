"""Example-based tests for each standardisation step, with explicit expected values."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from chartmill.functions.demographics import normalize_age, normalize_gender
from chartmill.functions.similarity import find_best_match
from chartmill.functions.text import normalize_match_key, format_double
from chartmill.operators.labs import standardise_lab_lines
from chartmill.operators.measurements import standardise_ranges, standardise_results
from chartmill.operators.medicines import map_medicines
from chartmill.operators.name_matching import resolve_names
from chartmill.rules.ruleset import rule_key
from tests.compare import make_df, collect_tuples
from tests.model.values import token_set_similarity

LAB_LINE_SCHEMA = (
    "item_id bigint, test_name string, raw_result string, raw_unit string, raw_range string, "
    "page_no int, document_id string"
)


def texts(spark, column_name, values):
    return make_df(spark, f"{column_name} string", [(value,) for value in values])


def collect_by_key(df, *columns):
    return {row[0]: row[1:] for row in collect_tuples(df, *columns)}


def test_names_resolve_by_alias_then_canonical_name_then_fuzzy_match(spark, rules):
    cases = {
        "HAEMOGLOBIN": ("Hemoglobin", "alias", 1.0),
        "(hb)": ("Hemoglobin", "alias", 1.0),
        "rdw/cv": ("RDW-CV", "canonical", 1.0),
        "Hemoglobn": ("Hemoglobin", "fuzzy", 0.9474),
        "Urine Albumin": ("Albumin", "fuzzy", 1.0),
        "serum irn": ("Serum Iron", "fuzzy", 0.9474),
        "zzzz": ("UNMAPPED", "unmapped", 0.0),
        "--": (None, "empty", 0.0),
        None: (None, "empty", 0.0),
    }
    resolved_df = resolve_names(texts(spark, "test_name", cases), rules)
    columns = (
        "test_name_canonical",
        "normalization_method",
        "normalization_confidence",
    )
    assert collect_by_key(resolved_df, "test_name", *columns) == cases


def test_similarity_matches_reference_implementation_on_random_names(spark):
    rng = random.Random(7)

    def generate_name(max_words):
        return " ".join(
            "".join(rng.choices("abc1", k=rng.randint(1, 6)))
            for _ in range(rng.randint(1, max_words))
        )

    candidates = ["", *(generate_name(3) for _ in range(12)), generate_name(40)]
    keys = {generate_name(max_words) for max_words in [3] * 300 + [60] * 10}
    scored_df = texts(spark, "key", keys).withColumn(
        "best", find_best_match(F.col("key"), candidates)
    )
    for key, (index, score, confidence) in collect_by_key(
        scored_df, "key", "best.*"
    ).items():
        scores = [token_set_similarity(key, candidate) for candidate in candidates]
        best_score = max(scores)
        assert (index, score, confidence) == (
            scores.index(best_score),
            float(best_score),
            float(round(best_score, 4)),
        ), key


def test_rule_keys_and_match_keys_use_same_normalization(spark):
    names = ["A/G  Ratio.", "İK Kelvin", "straße", "ＡＢＣ x", "", "\tΑΣ 1"]
    keyed_df = texts(spark, "name", names).withColumn(
        "key", normalize_match_key("name")
    )
    assert collect_tuples(keyed_df) == [(name, rule_key(name)) for name in names]


def test_result_value_is_parsed_from_first_number(spark):
    cases = {
        "120000 cells/cu.mm": (120000, "numeric", 1, False),
        "4,290 cells/cu.mm": (4290, "numeric", 1, False),
        "1,50,000": (1, "numeric", 2, False),
        "<0.5": (0.5, "numeric", 1, False),
        ".5": (5, "numeric", 1, False),
        "1.5-4.5": (1.5, "numeric", 2, False),
        "1-2, 3-4": (1, "numeric", 4, True),
        "1-2, at 08:15": (1, "numeric", 4, False),
        " POSITIVE ": (None, "qualitative", 0, False),
        "Non Reactive": (None, "non_numeric", 0, False),
        "\xa0": (None, "missing", 0, False),
        None: (None, "missing", 0, False),
    }
    parsed_df = standardise_results(texts(spark, "raw_result", cases))
    assert (
        collect_by_key(
            parsed_df,
            "raw_result",
            "result_value",
            "parse_status",
            "number_count",
            "contradictory",
        )
        == cases
    )


def test_ranges_are_parsed_from_intervals_or_unitless_inequalities(spark):
    cases = {
        "4000-10000": (4000, 10000),
        "Adult: 10 to 20": (10, 20),
        "9–3": (9, 3),
        "1,5-4,5": (15, 45),
        "<50": (None, 50),
        "Less than 5": (None, 5),
        ">= 60": (60, None),
        "<50 mg/dL": (None, None),
        "N/A": (None, None),
    }
    parsed_df = standardise_ranges(texts(spark, "raw_range", cases))
    assert collect_by_key(parsed_df, "raw_range", "range_low", "range_high") == cases


def test_results_are_classified_after_unit_conversion(spark, rules):
    cases = {
        ("Hb", "0.1"): (0.1, "g/dL", "Outlier"),
        ("Hb", "12"): (12, "g/dL", "Below Range"),
        ("Hb", "13"): (13, "g/dL", "Within Range"),
        ("Hb", "25"): (25, "g/dL", "Above Range"),
        ("Hb", "999"): (999, "g/dL", "Outlier"),
        ("Hb", "140", "g/l"): (14, "g/dL", "Within Range"),
        ("Hb", "14", "mg/dl"): (14, "mg/dl", "Within Range"),
        ("Hb", "POSITIVE"): (None, "g/dL", "Invalid"),
        ("Hb", "14-15, 16"): (14, "g/dL", "Invalid"),
        ("Platelet Count", "1.90", "lakhs/cumm"): (
            190000,
            "cells/cu.mm",
            "Within Range",
        ),
        ("ALT", "91000", "mU/L"): (91, "U/L", "Above Range"),
        ("RDW-CV", "14.2", "%", "11.6-14.0"): (14.2, "%", "Above Range"),
        ("Widal", "POSITIVE", "titre"): (None, None, "Within Range"),
        ("zzzz", "1.0"): (1, None, "Invalid"),
    }
    results_df = standardise_lab_lines(
        make_df(spark, LAB_LINE_SCHEMA, [(i, *line) for i, line in enumerate(cases)]),
        rules,
    )
    actual = collect_by_key(
        results_df, "item_id", "result_value", "unit_canonical", "test_analytics"
    )
    assert actual == dict(enumerate(cases.values()))


def test_multi_result_lines_are_split_and_duplicates_keep_latest(spark, rules):
    lines = [
        (1, "LFT", "SGPT: 91, SGOT = 40", "U/L"),
        (2, "Hb", "14", "g/dl"),
        (3, "Hb", "14", "g/l"),
    ]
    results_df = standardise_lab_lines(make_df(spark, LAB_LINE_SCHEMA, lines), rules)
    columns = (
        "result_text",
        "result_text_original",
        "unit_original",
        "normalization_method",
    )
    assert collect_by_key(results_df, "test_name_canonical", *columns) == {
        "ALT": ("91", "SGPT: 91, SGOT = 40", "U/L", "alias+split"),
        "AST": ("40", "SGPT: 91, SGOT = 40", "U/L", "alias+split"),
        "Hemoglobin": ("14", "14", "g/l", "alias"),
    }


def test_ages_are_normalized_to_fractional_years(spark):
    cases = {
        "42": (42, None, None),
        "33Y11M265D": (34.6427, 11, 265),
        "33 years 6 months": (33, 0, 0),
        "6 months": (0.5, 6, 0),
        "12000000000 M": (1e9, None, 0),
        "Age 33Y": (None, None, None),
        "4Y [REDACTED]": (None, None, None),
    }
    ages_df = texts(spark, "printed", cases).withColumn("age", normalize_age("printed"))
    assert (
        collect_by_key(
            ages_df, "printed", "age.age_years", "age.age_months", "age.age_days"
        )
        == cases
    )


def test_gender_normalization_requires_full_string_match(spark):
    cases = {
        "M": ("male",),
        " Woman\n": ("female",),
        "o": ("other",),
        "M/F": (None,),
        None: (None,),
    }
    assert (
        collect_by_key(
            texts(spark, "printed", cases).withColumn(
                "gender", normalize_gender("printed")
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    ("profile", "ambiguous"),
    [("default", date(2025, 3, 2)), ("NORTH", date(2025, 2, 3))],
)
def test_ambiguous_dates_use_source_profile_and_other_dates_use_fallback(
    spark, rules, profile, ambiguous
):
    cases = {
        "02/03/2025": (ambiguous,),
        "07-Oct-2025": (date(2025, 10, 7),),
        "2025/10/07": (date(2025, 10, 7),),
        "10.13.2025 09:30": (date(2025, 10, 13),),
        "31-02-2025": (None,),
        "Oct 2025": (None,),
        "DD/MM/YYYY": (None,),
    }
    raw_dates_df = texts(spark, "printed", cases).withColumn(
        "profile_name", F.lit(profile)
    )
    assert (
        collect_by_key(
            raw_dates_df.select(
                "printed", rules.profiles.parse_date("printed").alias("date")
            )
        )
        == cases
    )


def test_brands_map_by_exact_alias_or_first_substring_match(spark, rules):
    cases = {
        "Inj. Zol": ("Zolazole", "alias"),
        "Cap. Zol D": ("Zolazole + Domrex", "alias"),
        "Zol D 40": ("Zolazole", "contains"),
        "Benzolin": ("Zolazole", "contains"),
        "TAB FEVO 500 MG": ("Fevanol", "contains"),
        "Tab. Xyz": ("Tab. Xyz", "passthrough"),
    }
    mapped_df = map_medicines(
        texts(spark, "medicine", [*cases, "N/A", "n.a.", "IF", "Tab. nil", None]), rules
    )
    assert (
        collect_by_key(mapped_df, "medication_medicine", "medicine", "match_method")
        == cases
    )


def test_format_double_matches_python_repr(spark):
    values = [
        0.0,
        14.0,
        -0.5,
        0.1 * 14.3,
        5450000.0,
        1.2e7,
        -123456789.125,
        5e-4,
        1e-4,
        5e-5,
        9.5e15,
        1e16,
        1.5e120,
    ]
    formatted_df = make_df(
        spark, "value double", [(value,) for value in values]
    ).select(format_double(F.col("value")).alias("text"))
    assert collect_tuples(formatted_df) == [(repr(value),) for value in values]
