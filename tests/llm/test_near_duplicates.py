import random

import numpy as np
import pyarrow as pa
import pytest

from chartmill.llm import near_duplicates, queries
from chartmill.llm.odd_sketch import (
    JaccardSimilarity,
    estimate_similarity,
    compute_minhash_samples,
    compute_odd_sketches,
)
from tests.compare import LazyTables, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    make_document_rows,
)


def stretch(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def assert_matches_brute_force(spark, rows, shingle_size):
    expected = brute_force.near_duplicate_groups(rows, shingle_size)
    for row in collect_and_check_rows(
        near_duplicates.group_near_duplicates(
            documents(spark, rows), JaccardSimilarity(shingle_size)
        ),
        rows,
    ):
        doc_key = row["doc_id"], row["text"] or ""
        assert row["n_shingles"] == len(brute_force.shingles(row["text"], shingle_size))
        assert (row["component_id"], row["is_first"]) == (
            expected[doc_key][0],
            expected[doc_key] == doc_key,
        )


@pytest.mark.parametrize(("shift", "similarity"), [(10, 0.8), (2, 88 / 92)])
def test_similar_pairs_have_accurate_odd_sketch_estimates_and_share_an_lsh_band(
    shift, similarity
):
    texts = [
        stretch(f"pair{pair}-", start, start + 94)
        for start in (0, shift)
        for pair in range(500)
    ]
    samples = compute_minhash_samples(JaccardSimilarity().shingle_sets(pa.array(texts)))
    estimates = estimate_similarity(*np.split(compute_odd_sketches(samples), 2))
    assert estimates.mean() == pytest.approx(
        similarity, abs=0.005
    ) and estimates.std() < 0.3 * (1 - similarity)
    assert estimates.min() >= JaccardSimilarity().lowest_estimate
    assert (
        np.equal(*np.split(JaccardSimilarity().band_keys(samples), 2)).any(axis=1).all()
    )


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    texts = [
        *(stretch("at", 0, 93), stretch("at", 10, 103)),
        *(stretch("under", 0, 93), stretch("under", 10, 104)),
        *(stretch("chain", start, start + 100) for start in (40, 0, 16, 32, 8, 24)),
        *("One two", " one\tTWO\n", "one two three", "É", "é", "", None),
    ]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *make_document_rows(texts), (None, texts[0], "en", "web")],
        4,
    )


def test_large_groups_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    monkeypatch.setattr(near_duplicates, "FIRST_PARTNERS", 1)
    monkeypatch.setattr(near_duplicates, "FIRST_BUCKETS_ONE_IN", 12)
    rng = random.Random(2)

    def make_variant():
        words = stretch("word", 0, 150).split()
        for position in rng.sample(range(150), rng.randint(1, 5)):
            words[position] = "edited"
        return " ".join(words)

    assert_matches_brute_force(
        spark, make_document_rows(make_variant() for _ in range(120)), 4
    )


def test_templated_pages_match_brute_force_without_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirm = near_duplicates._confirm
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 32)
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirm(*args),
    )
    template = stretch("template", 0, 174)
    pages = [f"{template} {stretch(f'own{i}-', 0, 30)}" for i in range(400)]
    shorter_pages = [
        f"{template} {stretch(f'few{size}-', 0, size)}" for size in (13, 21, 22, 29)
    ]
    assert_matches_brute_force(
        spark, make_document_rows([*pages, *shorter_pages, pages[0] + " more"]), 5
    )
    assert sum(candidate_counts) < 10 * len(pages)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = stretch("word", 0, 100)
    rows = [
        (2, text, "en", "a"),
        (2, text, "en", "a"),
        (2, text, "fr", "a"),
        (3, text + " more", "en", "b"),
    ]
    null_text_rows = [(4, None, None, None), (5, None, None, None)]
    collect_and_check_rows(
        near_duplicates.drop_near_duplicates(documents(spark, rows + null_text_rows)),
        [rows[0], *null_text_rows],
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 5)


def test_near_duplicate_groups_query_on_generated_documents(spark, generated_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in LazyTables(generated_dir)["documents"]
    ]
    assert sorted(
        collect_tuples(queries.near_duplicate_groups(spark, generated_dir))
    ) == [
        (
            doc_id,
            len(brute_force.shingles(text, 4)),
            component_id,
            doc_id == component_id,
        )
        for (doc_id, text), (component_id, _) in brute_force.near_duplicate_groups(
            texts, 4
        ).items()
    ]
