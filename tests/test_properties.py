"""Property-based tests that compare Spark with the row-by-row reference model on fuzzed input. All text is synthetic."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from chartmill.queries import all_jobs
from tests import samples
from tests.compare import LazyTables, assert_same_rows, collect_dicts
from tests.model.jobs import ExpectedResults

SPACES = [" ", "\t", "\n", "\r", "\xa0", "\x85", "\u2028", "\u200b"]
DIGITS = ["0", "1", "5", "12", "140", "000", "2025", "٣"]
SYMBOLS = [*"-–.,:=<>/%'()|\\$", "\x00", "\U0001f600", "\u212a", "İ"]


def junk(*words):
    """Return a strategy for nulls and concatenated tokens that exercise the parsers' edge cases."""
    tokens = st.one_of(*map(st.sampled_from, (words, DIGITS, SPACES, SYMBOLS)))
    return st.lists(tokens, min_size=1, max_size=7).map("".join) | st.sampled_from(
        [None, "", *words]
    )


def text_from_parts(*parts):
    return st.tuples(*map(st.sampled_from, parts)).map("".join)


NUMBERS = ["1", "-2", "3.5", "4,5", "1,200", "1,2345", ".5", "7."]
PAIR_PARTS = (
    ["Hb", "a", "SGPT x", "9"],
    ["", *SPACES],
    "-:=",
    ["", " "],
    NUMBERS,
    [", ", "", " "],
)
DATE_PARTS = [
    "1",
    "02",
    "13",
    "31",
    "2024",
    "0001",
    "25",
    "feb",
    "MAY",
    "Sept",
    "march",
]

LAB_LINES = st.fixed_dictionaries(
    {
        "test_name": junk("Hb", "ALT", "count", "Platelet", "Widal", "hemoglobn")
        | text_from_parts(*PAIR_PARTS),
        "raw_result": junk("na", "Not Detected", *NUMBERS)
        | text_from_parts(*PAIR_PARTS)
        | text_from_parts(*PAIR_PARTS, *PAIR_PARTS),
        "raw_unit": junk("g/dl", "G/L", "mu/l", "titre"),
        "raw_range": junk("less than", "Less than", "to", "<=")
        | text_from_parts(
            ["", "<", ">=", "less than", *NUMBERS],
            ["", *SPACES],
            ["", "-", "--", "TO", "–"],
            NUMBERS,
        ),
        "page_no": st.none() | st.integers(-1, 2),
    }
)
SUMMARIES = st.fixed_dictionaries(
    {
        "source_system": st.sampled_from([None, "NORTH", "ORPHAN"]),
        "age": junk("Y", "m", "d", "Redacted")
        | text_from_parts(*(DIGITS, ["", *SPACES], "YMd.", ["", "\t"]) * 2),
        "gender": junk("m", "FEMALE"),
        "admission_text": text_from_parts(
            DATE_PARTS,
            "-/. ",
            DATE_PARTS,
            "-/. ",
            ["2024", "2023"],
            ["", " 10:30", "\n", "x"],
        ),
        "discharge_text": text_from_parts(
            ["2024", "0001"], "-/. ", DATE_PARTS, "-/. ", DATE_PARTS
        )
        | junk("feb"),
        "medications": st.lists(
            st.none()
            | st.fixed_dictionaries({"medicine": junk("Tab", "syrup.", "zol", "n")})
        ),
    }
)

SCALARS = st.none() | st.integers() | junk("x", '"', "{}")
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children)
    | st.dictionaries(st.sampled_from("abé"), children),
    max_leaves=4,
)
TAGS = st.fixed_dictionaries(
    {},
    optional={"key": st.sampled_from(["claim_no", "k", "", None, 0]), "value": SCALARS},
)
SECTIONS = st.fixed_dictionaries(
    {}, optional={"classifier": st.sampled_from(["a", "", None]), "data": VALUES}
)
DATA = {
    "documentId": SCALARS,
    "metaDetails": st.lists(TAGS | VALUES),
    "responseDetails": st.lists(SECTIONS | VALUES),
}
DOCUMENTS = st.builds(
    json.dumps,
    st.fixed_dictionaries({"data": st.fixed_dictionaries(DATA)}) | VALUES,
    ensure_ascii=st.booleans(),
    indent=st.sampled_from([None, 1]),
)
CORRUPTING_AFFIXES = st.sampled_from(
    [
        "",
        "",
        "",
        " ",
        "\r\n",
        "\x0c",
        "\xa0",
        "]",
        "[",
        ",",
        '"',
        "\\",
        "1",
        "//",
        "\x00",
    ]
)
FILES = st.fixed_dictionaries(
    {
        "raw_text": DOCUMENTS
        | st.tuples(CORRUPTING_AFFIXES, DOCUMENTS, CORRUPTING_AFFIXES).map("".join)
    }
)


def examples(strategy, count):
    """Return deterministic (index, example) pairs, collected up front so Spark can process them as one table."""
    collected = []

    @settings(
        max_examples=count,
        derandomize=True,
        deadline=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def gather(example):
        collected.append(example)

    gather()
    return enumerate(collected)


@pytest.fixture(scope="module")
def junk_dir(spark, tmp_path_factory):
    input_tables = {
        "lab_items": [
            line | {"item_id": idx} for idx, line in examples(LAB_LINES, 1500)
        ],
        "discharge_sections": [
            summary | {"section_id": idx} for idx, summary in examples(SUMMARIES, 800)
        ],
        "landing_files": [
            file | {"file_path": f"{idx}.json"} for idx, file in examples(FILES, 600)
        ],
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("junk"), samples.make_rule_tables() | input_tables
    )


@pytest.fixture(scope="module")
def expected(junk_dir):
    return ExpectedResults(LazyTables(junk_dir))


@pytest.mark.parametrize(
    "job",
    [
        *(
            "split_composite_results",
            "standardise_results",
            "standardise_ranges",
            "convert_units",
        ),
        *(
            "standardise_lab_items",
            "standardise_ages",
            "standardise_genders",
            "standardise_dates",
            "map_medicines",
        ),
        *(
            "validate_documents",
            "metadata_to_map",
            "extract_lineage",
            "explode_sections",
            "dedup_sections",
        ),
    ],
)
def test_job_matches_reference_model_on_fuzzed_input(spark, junk_dir, expected, job):
    result_df = all_jobs()[job](spark, junk_dir).drop("section_hash")
    assert_same_rows(
        collect_dicts(result_df), getattr(expected, job)(), result_df.columns
    )
