"""Tests for the canonical JSON used to compute a section's ledger hash. All documents are synthetic."""

import json

from pyspark.sql import functions as F

from chartmill.functions import json_values
from chartmill.operators.documents import parse_documents
from chartmill.operators.sections import printed_sections
from tests.compare import make_df, collect_tuples
from tests.samples import document
from tests.test_ingest import make_landing_df

COMMON_JSON_VALUES = [
    *(
        "0",
        "-0",
        "-0.0",
        "100.0",
        "1.50",
        "-0.25",
        "0.0001",
        "9" * 38,
        "1" + "0" * 30,
        "true",
        "null",
        "[]",
        "{}",
    ),
    *(
        r'"a\"\\\/\b\f\n\r\t"',
        r'"é\u007f  µ"',
        '[{"b": 1, "B": [2.10, "2.10"], "": {"é": 0, "z": 0}}]',
    ),
]
EDGE_CASE_JSON_VALUES = [
    *("1e3", "1.0E0", "1e999", "0.00001", "0.1234567890123456789", "9" * 39),
    *(r'"\u001f"', r'"\ud800"', r'{"😀": 1, "￮": 2}'),
]


def test_fast_path_matches_variant_for_common_values_and_returns_null_for_edge_cases(
    spark,
):
    texts = [
        f'{{"a": {{"list": [7, {{"data": {{"v": {value}}}}}]}}}}'
        for value in COMMON_JSON_VALUES + EDGE_CASE_JSON_VALUES
    ]
    fast_path_col = json_values.extract_fields_as_json(
        F.col("text"), F.lit("a.list"), "data"
    ).alias("quick")
    variant_col = json_values.get_json_field(
        F.parse_json("text"), "a", "list", 1, "data"
    ).alias("by_variant")
    actual, expected = zip(
        *collect_tuples(
            make_df(spark, "text string", zip(texts)), fast_path_col, variant_col
        )
    )
    assert list(actual) == [[text] for text in expected[: len(COMMON_JSON_VALUES)]] + [
        None
    ] * len(EDGE_CASE_JSON_VALUES)


def test_serialised_sections_keep_index_and_body_and_are_empty_for_rejected_files(
    spark, rules
):
    template = document("D", 5, {"data": [1]}, None, {"data": {"z": "VALUE", "a": 1}})
    valid_values = COMMON_JSON_VALUES + EDGE_CASE_JSON_VALUES
    invalid_values = ["NaN", '{"twice": 1, "twice": 2}']
    files = {
        f"{idx}.json": template.replace(json.dumps("VALUE"), value)
        for idx, value in enumerate(valid_values + invalid_values)
    }
    documents_df = parse_documents(
        make_landing_df(spark, files), rules.profiles
    ).withColumn("s", printed_sections(rules.profiles))
    actual = {
        path: rest
        for path, *rest in collect_tuples(
            documents_df, "file_path", "s.section_idx", "s.body"
        )
    }
    canonical_values = collect_tuples(
        make_df(spark, "value string", zip(valid_values)),
        F.to_json(F.parse_json("value")),
    )
    expected = [
        [[1, 3], ["{}", f'{{"a":1,"z":{text}}}']] for (text,) in canonical_values
    ] + [[[], []]] * len(invalid_values)
    assert [actual[path] for path in files] == expected
