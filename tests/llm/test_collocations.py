import duckdb
import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm import collocations, queries, stripes
from chartmill.llm.collocations import mine_collocations, top_collocations
from tests.compare import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_document_rows, prose

PHRASES = [
    *["New York City. new\tYORK  city,new york\rcity"] * 3,
    *["one two three four five six seven"] * 4,
    *["ÉCOLE normale; école normale!a b c"] * 3,
    "ha ha ha ha ha ha ha",
]


def assert_matches_brute_force(spark, rows, *options):
    expected = brute_force.collocations(
        [(lang, text) for _, text, lang, _ in rows], *options
    )
    assert (
        sorted(collect_tuples(mine_collocations(documents(spark, rows), *options)))
        == expected
    )
    return {phrase for _, phrase, *_ in expected}


def test_handles_delimiters_overlaps_subsumed_phrases_and_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(PHRASES),
        *make_document_rows(PHRASES[:2], None),
        *make_document_rows(PHRASES[:1], "und"),
    ]
    phrases = assert_matches_brute_force(spark, rows, 3)
    assert {
        "new york",
        "new york city",
        "ha ha ha ha ha",
        "École normale",
        "two three four five six",
    } <= phrases
    assert not {"york city", "two three", "city new"} & phrases


def test_saturated_filter_and_segmented_stripes_do_not_change_results(
    spark, monkeypatch
):
    monkeypatch.setattr(collocations, "MAX_FILTER_CELLS", 2)
    monkeypatch.setattr(collocations, "OCCURRENCES_PER_SEGMENT", 10)
    monkeypatch.setattr(collocations, "MAX_HOT_PREFIXES", 20)
    monkeypatch.setattr(collocations, "OCCURRENCES_PER_SHARD", 300)
    monkeypatch.setattr(collocations, "MAX_MERGE_TASKS", 3)
    monkeypatch.setattr(stripes, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(stripes, "ENTRIES_PER_MERGE", 40)
    rows = make_document_rows(prose(seed, 300, vocabulary=12) for seed in range(40))
    assert assert_matches_brute_force(spark, rows, 5, 4, 40)


def test_hot_prefix_is_split_into_segments_that_sum_to_total(monkeypatch):
    monkeypatch.setattr(stripes, "CHUNK_BYTES", 3_000)
    monkeypatch.setattr(stripes, "ENTRIES_PER_MERGE", 50)
    texts = [f"hot w{i % 500}. hot" for i in range(2_000)] + ["hot w7"]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    hot_hashes = stripes.TokenizedBatch.of(batch).hashes(1)[:1]
    prefix_index = stripes.FrequentPrefixIndex(
        1, 20, ~np.zeros(1, np.uint64), hot_hashes, np.array([8], np.uint64)
    )
    partial_counts = pa.Table.from_batches(stripes.count_stripes(prefix_index, [batch]))
    shuffled = partial_counts.sort_by("shard").to_batches(7)
    merged = pa.Table.from_batches(stripes.merge_stripes(4, shuffled)).to_pylist()
    segments = [row for row in merged if row["prefix"] == "hot"]
    assert len(segments) == 8 and max(len(row["extensions"]) for row in segments) < 100
    assert (
        sum(row["total"] for row in segments),
        max(row["strongest"] for row in segments),
    ) == (4_001, 5)
    assert sorted(entry for row in segments for entry in row["extensions"]) == sorted(
        (f"w{i}", 4 + (i == 7)) for i in range(500)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**13 + 1
    left_count = 10**15 + 7
    right_count = 9 * 10**14 + 30
    total_words = 3 * 10**17 + 2_099
    phrases_df = make_df(
        spark, "lang string, phrase string, count long", [("en", "a b", count)]
    )
    totals = [
        ("en", "a", left_count),
        ("en", "b", right_count),
        ("en", "", total_words),
    ]
    scored_df = collocations._with_weakest_split(
        phrases_df, make_df(spark, "lang string, phrase string, total long", totals)
    )
    assert (
        collect_tuples(scored_df, "score")
        == [(1000 * count * total_words // (left_count * right_count),)]
        == [(9_999,)]
    )


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    rows = [
        ("en", "\U0001f600 a", 5, 7),
        ("en", "￮ a", 5, 7),
        ("en", "z z", 6, 7),
        ("en", "a a", 9, 1),
    ]
    scored_df = make_df(
        spark,
        "lang string, phrase string, count long, score long",
        [*rows, ("de", "b b", 1, 0)],
    )
    ranked = sorted(
        collect_tuples(top_collocations(scored_df, 3), "lang", "rank", "phrase")
    )
    assert ranked == [
        ("de", 1, "b b"),
        ("en", 1, "z z"),
        ("en", 2, "￮ a"),
        ("en", 3, "\U0001f600 a"),
    ]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:4]], ids=["no rows", "no phrases"]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert not assert_matches_brute_force(spark, rows, 1)


def test_query_matches_duckdb_on_generated_documents(spark, generated_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{generated_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.STRONGEST_COLLOCATIONS_SQL).fetchall()
    assert expected and sorted(
        collect_tuples(queries.strongest_collocations(spark, generated_dir))
    ) == sorted(expected)
