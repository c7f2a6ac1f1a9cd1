import duckdb
import pytest

from chartmill.llm import queries
from chartmill.llm.quality_rules import (
    LineFrequencyLimits,
    remove_frequent_lines,
    add_text_metrics,
)
from tests.compare import assert_same_rows, make_df, collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    make_document_rows,
    prose,
)

PAGE_BODIES = [
    prose(seed, 24).translate(str.maketrans("0123456789", "abcdefghij"))
    for seed in range(8)
]
SITE_ROWS = [
    *make_document_rows(
        f"Page {number} of  the MENU\r\n\n{body}\nthe footer"
        for number, body in enumerate(PAGE_BODIES[:6])
    ),
    (
        200,
        "page 12 of the menu\n" * 5 + "nothing but a few words of its own",
        "en",
        "web",
    ),
    (201, f"the footer\n{PAGE_BODIES[6]}", "en", "elsewhere"),
    *make_document_rows([PAGE_BODIES[7]] * 10, first_id=300),
    *make_document_rows(
        (f"a shared line\n{body}" for body in PAGE_BODIES), source=None, first_id=400
    ),
]


@pytest.fixture(scope="module")
def site_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("site")
    make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS + SITE_ROWS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def large_site_dir(spark, tmp_path_factory):
    """Write 6,000 synthetic documents for one host. One line occurs in 51 of them and another in 50, both under 1%."""
    shared_lines = ["\nthe footer"] * 51 + ["\na common saying"] * 50 + [""] * 5_899
    names = (
        str(number).translate(str.maketrans("0123456789", "abcdefghij"))
        for number in range(len(shared_lines))
    )
    texts = (
        f"nine words that only the page called {name} has{line}"
        for name, line in zip(names, shared_lines)
    )
    data_dir = tmp_path_factory.mktemp("large-site")
    make_df(
        spark, DOCUMENT_SCHEMA, make_document_rows(texts, first_id=0)
    ).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_text_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "a b c d e f a b c d e": (11, 11, 0, 0, 10, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "#é😀 <b>\n \n \nA\na\nA\n1 2 3 4 5 6": (10, 16, 3, 1, 0, False),
    }
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_tuples(
        add_text_metrics(documents(spark, make_document_rows(expected))),
        "text",
        *metric_columns,
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_removes_frequent_lines_per_host_counting_duplicate_texts_once(spark):
    rows = EDGE_CASE_ROWS + SITE_ROWS
    cleaned = collect_and_check_rows(
        remove_frequent_lines(documents(spark, rows).selectExpr("*", "0 AS depleted")),
        rows,
    )
    changed = {
        row["doc_id"]: (row["clean_text"], row["depleted"])
        for row in cleaned
        if row["removed_lines"]
    }
    assert changed == {
        **{
            100 + number: (f"\n{body}", False)
            for number, body in enumerate(PAGE_BODIES[:6])
        },
        200: ("nothing but a few words of its own", True),
        **{400 + number: (body, False) for number, body in enumerate(PAGE_BODIES)},
    }
    for row in cleaned:
        assert row["doc_id"] in changed or (row["clean_text"], row["depleted"]) == (
            row["text"] or "",
            False,
        )


def test_removes_high_frequency_line_regardless_of_host_size(spark, large_site_dir):
    cleaned = remove_frequent_lines(
        spark.read.parquet(f"{large_site_dir}/documents.parquet")
    )
    changed = collect_tuples(cleaned.filter("clean_text != text"), "doc_id", "depleted")
    assert sorted(changed) == [(number, True) for number in range(51)]


def test_empty_table(spark):
    assert (
        collect_and_check_rows(
            remove_frequent_lines(add_text_metrics(documents(spark, []))), []
        )
        == []
    )


@pytest.mark.parametrize("data", ["site_dir", "large_site_dir", "generated_dir"])
def test_quality_verdicts_job_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = queries.quality_verdicts(spark, data_dir)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = connection.sql(queries.QUALITY_VERDICTS_SQL)
        assert expected.columns == result.columns
        assert_same_rows(
            collect_dicts(result),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
            expected.columns,
        )


def test_line_removal_matches_brute_force_at_limit_boundaries(spark):
    def make_page(number):
        shared_lines = (
            f"Line {'x' * doc_count} No. {number}"
            for doc_count in range(1, 10)
            if number < doc_count
        )
        return "\n".join(
            [*shared_lines, " ".join(["y" * (number + 1)] * (3 + 2 * number % 11))]
        )

    rows = [
        row
        for size in (12, 45, 90)
        for row in make_document_rows(
            map(make_page, range(size)), source=f"host of {size}"
        )
    ]
    rows = EDGE_CASE_ROWS + SITE_ROWS + rows
    limits = LineFrequencyLimits(
        max_documents=2, max_share=0.1, min_words=5, share_ceiling=6
    )
    expected = brute_force.frequent_lines(rows, limits)
    assert [
        len(expected[f"host of {size}", make_page(0)][0]) for size in (12, 45, 90)
    ] == [7, 5, 3]
    for row in collect_and_check_rows(
        remove_frequent_lines(documents(spark, rows), limits=limits), rows
    ):
        assert (row["removed_lines"], row["depleted"]) == expected[
            row["source"], row["text"] or ""
        ]
