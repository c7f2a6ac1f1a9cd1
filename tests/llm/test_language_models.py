import math
import zlib
from collections import Counter
from dataclasses import replace
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from chartmill.cluster.scratch import scratch_scope
from chartmill.llm import (
    language_model,
    mapped_files,
    ngram_scores,
    quality_classifier,
    queries,
)
from chartmill.llm.batches import hash_words
from tests.compare import LazyTables, collect_dicts
from tests.llm.brute_force import END, START, KneserNey
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    lowercase_words,
    make_document_rows,
    prose,
)

TRAINING_ROWS = make_document_rows(prose(seed, 150) for seed in range(30))
HELD_OUT_ROWS = make_document_rows(
    (prose(seed, 150).upper() for seed in range(30, 50)), first_id=200
)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00 \t\n\x1f ", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in lowercase_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(lowercase_words(text)) for text in texts
    ]
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


@pytest.mark.parametrize(
    "context",
    [(START, START), (START, "w1"), ("w1", "w2"), ("unknown", "w1"), ("w1", "unknown")],
)
def test_reference_model_probabilities_sum_to_one(context):
    model = KneserNey([row[1] for row in TRAINING_ROWS], 3)
    assert sum(
        model.probability((*context, word)) for word in (*model.words, "unknown")
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_saved_model_scores_match_reference(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 5_000)
    monkeypatch.setattr(language_model, "RECORDS_PER_MERGE", 2_000)
    training_rows = EDGE_CASE_ROWS + TRAINING_ROWS
    model_dir = str(tmp_path / "a model")
    language_model.train_ngram_model(documents(spark, training_rows), order, model_dir)
    model = language_model.load_ngram_model(spark, model_dir)
    reference = KneserNey([row[1] for row in training_rows], order)
    for row in collect_and_check_rows(
        ngram_scores.score_texts(
            documents(spark, EDGE_CASE_ROWS + HELD_OUT_ROWS), model
        ),
        EDGE_CASE_ROWS + HELD_OUT_ROWS,
    ):
        assert row["n_tokens"] == len(lowercase_words(row["text"])) + 1
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )


@pytest.mark.parametrize(
    ("limit", "order"), [("MAX_OPEN_MAPS", 3), ("MAX_MAPPED_BYTES", 1)]
)
def test_model_too_large_to_mmap_falls_back_to_join_with_same_scores(
    spark, monkeypatch, limit, order
):
    monkeypatch.setattr(ngram_scores, limit, 2)
    monkeypatch.setattr(ngram_scores, "JOINED_SLICE_BYTES", 20_000)
    monkeypatch.delattr(ngram_scores, "MappedModel")
    model = language_model.train_ngram_model(
        documents(spark, TRAINING_ROWS), order, shards=40
    )
    reference = KneserNey([row[1] for row in TRAINING_ROWS], order)
    rows = EDGE_CASE_ROWS + HELD_OUT_ROWS
    for row in collect_and_check_rows(
        ngram_scores.score_texts(documents(spark, rows), model), rows
    ):
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-9)


def test_file_count_scales_with_distinct_ngrams_and_open_mmaps_are_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 500)
    monkeypatch.setattr(mapped_files, "MAX_OPEN_MAPS", 2)
    model, repeated_model = (
        language_model.train_ngram_model(documents(spark, TRAINING_ROWS * repeats))
        for repeats in (1, 30)
    )
    assert list(map(len, model.files)) == list(map(len, repeated_model.files))
    assert model.ngrams / 700 < sum(map(len, model.files)) < model.ngrams / 300
    folder = mapped_files.MemoryMappedFolder(spark, model.folder)
    assert (
        sum(folder.batch(name)["count"].sum().as_py() for name in model.files[1])
        == model.tokens
    )
    assert len(folder._mapped) == 2


def test_model_outlives_scratch_scope_and_executor_copies_give_same_scores(spark):
    with scratch_scope(spark):
        mounted_model = language_model.train_ngram_model(
            documents(spark, TRAINING_ROWS)
        )
    # Without the "file" URI scheme, the directory is treated as not mounted.
    copied_model = replace(mounted_model, folder=urlsplit(mounted_model.folder).path)
    mounted_scores, copied_scores = (
        collect_dicts(ngram_scores.score_texts(documents(spark, HELD_OUT_ROWS), model))
        for model in (mounted_model, copied_model)
    )
    assert mounted_scores == copied_scores


def test_scoring_with_empty_model_and_empty_input(spark):
    model = language_model.train_ngram_model(documents(spark, []))
    assert (
        collect_and_check_rows(
            ngram_scores.score_texts(documents(spark, []), model), []
        )
        == []
    )
    for row in collect_and_check_rows(
        ngram_scores.score_texts(documents(spark, EDGE_CASE_ROWS), model),
        EDGE_CASE_ROWS,
    ):
        assert (row["n_known"], row["score"], row["base_score"]) == (0, 0, 0)


def test_language_model_scores_query_on_generated_documents(spark, generated_dir):
    texts = {
        row["doc_id"]: row["text"] for row in LazyTables(generated_dir)["documents"]
    }
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    counts = Counter(
        token
        for text in training_texts.values()
        for token in (*lowercase_words(text), END)
    )
    total = counts.total()
    reference = KneserNey(training_texts.values(), 2)
    rows = collect_dicts(queries.language_model_scores(spark, generated_dir))
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [
            counts[token] for token in (*lowercase_words(texts[row["doc_id"]]), END)
        ]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row["held_out"] == (row["doc_id"] not in training_texts)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (unigram_score, reference.score(texts[row["doc_id"]]))
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_joined_perplexities_match_reference_and_thresholds_are_per_language(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "HOT_NGRAMS", 50)
    monkeypatch.setattr(quality_classifier, "BIT_MAP_WORDS", 256)
    monkeypatch.setattr(quality_classifier, "NGRAMS_PER_SHARD", 3_000)
    monkeypatch.setattr(quality_classifier, "TEXT_BYTES_PER_TASK", 30_000)
    foreign_rows = make_document_rows(
        (prose(seed, 150).replace("w", "v") for seed in range(5)),
        lang="xx",
        first_id=300,
    )
    junk_row = (400, foreign_rows[0][1], "en", "web")
    rows = [
        *EDGE_CASE_ROWS,
        *TRAINING_ROWS,
        *HELD_OUT_ROWS,
        *foreign_rows,
        junk_row,
        (400, junk_row[1], "xx", "web"),
    ]
    model = quality_classifier.train_trusted_model(
        documents(spark, [*TRAINING_ROWS, TRAINING_ROWS[0], EDGE_CASE_ROWS[0]])
    )
    reference = KneserNey([row[1] for row in TRAINING_ROWS], 3)

    actual = collect_and_check_rows(
        quality_classifier.classify_by_perplexity(documents(spark, rows), model), rows
    )

    for row in actual:
        assert row["n_tokens"] == len(lowercase_words(row["text"])) + 1
        assert row["perplexity"] == pytest.approx(
            10 ** (-reference.score(row["text"]) / row["n_tokens"])
        )
    is_kept = {(row["doc_id"], row["lang"]): row["kept"] for row in actual}
    assert (
        all(
            is_kept[row[0], row[2]]
            for row in TRAINING_ROWS + HELD_OUT_ROWS + foreign_rows
        )
        and is_kept[400, "xx"]
    )
    assert not any(
        is_kept[key] for key in [(400, "en"), (1, "en"), (2, "en"), (3, None)]
    )


def test_classification_is_unaffected_when_a_third_of_rows_are_duplicates(spark):
    # All texts are synthetic; junk is prose with deliberately corrupted words.
    clean_texts = [row[1] for row in HELD_OUT_ROWS]
    junk_texts = [prose(seed, 150).replace("w", "v") for seed in range(2)]
    simple_text = prose("plain", 150, vocabulary=5)
    training_text = TRAINING_ROWS[0][1]
    duplicate_groups = {
        "none": [],
        "single": [simple_text],
        "exact": [simple_text] * 11,
        "near": [f"{simple_text} w{i}" for i in range(1, 12)],
        "near trained": [f"{training_text} w{i}" for i in range(1, 12)],
    }
    rows = [
        row
        for lang, duplicates in duplicate_groups.items()
        for row in make_document_rows(clean_texts + junk_texts + duplicates, lang=lang)
    ]
    model = quality_classifier.train_trusted_model(documents(spark, TRAINING_ROWS))

    actual = collect_and_check_rows(
        quality_classifier.classify_by_perplexity(documents(spark, rows), model), rows
    )

    assert {
        row["lang"] for row in actual if row["kept"] == (row["text"] in junk_texts)
    } == set()
    thresholds = {row["lang"]: row["threshold"] for row in actual}
    assert thresholds["exact"] == thresholds["near"] == thresholds["single"]
    assert thresholds["near trained"] == thresholds["none"]


def test_thresholds_and_classification_match_exact_quantiles(spark):
    texts = [prose(seed, 150, vocabulary=20 * seed) for seed in range(30, 90)]
    rows = make_document_rows(texts[:20], lang="de") + make_document_rows(
        texts[20:], lang=None
    )
    model = quality_classifier.train_trusted_model(documents(spark, TRAINING_ROWS))
    reference = KneserNey([row[1] for row in TRAINING_ROWS], 3)
    log_perplexities = {text: -reference.score(text) / 151 for text in texts}
    classified_df = quality_classifier.classify_by_perplexity(
        documents(spark, rows), model, fence=0.25, min_ratio=1
    )
    actual = collect_and_check_rows(classified_df, rows)
    for row in actual:
        q1, median = np.quantile(
            [
                log_perplexities[text]
                for _, text, lang, _ in rows
                if lang == row["lang"]
            ],
            [0.25, 0.5],
        )
        log_threshold = median + 1.5 * (median - q1)
        log_perplexity = log_perplexities[row["text"]]
        assert math.log10(row["threshold"]) == pytest.approx(log_threshold, abs=0.003)
        assert (
            row["kept"] == (log_perplexity <= log_threshold)
            or abs(log_perplexity - log_threshold) < 0.003
        )
    assert {row["kept"] for row in actual} == {True, False}


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    model = quality_classifier.train_trusted_model(documents(spark, []))
    for rows in (HELD_OUT_ROWS, []):
        classified_df = quality_classifier.classify_by_perplexity(
            documents(spark, rows), model, min_ratio=1
        )
        assert all(
            row["perplexity"] == row["threshold"] and row["kept"]
            for row in collect_and_check_rows(classified_df, rows)
        )


def test_empty_trusted_corpus_keeps_all_non_blank_documents(spark):
    model = quality_classifier.train_trusted_model(documents(spark, []))
    for row in collect_and_check_rows(
        quality_classifier.classify_by_perplexity(
            documents(spark, EDGE_CASE_ROWS), model
        ),
        EDGE_CASE_ROWS,
    ):
        assert (row["perplexity"], row["kept"]) == (
            1,
            bool(lowercase_words(row["text"])),
        )


def test_classifier_query_separates_held_out_documents_by_quality(
    spark, generated_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{generated_dir}/labels.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{generated_dir}/documents.parquet")
    is_kept = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(queries.perplexity_verdicts(spark, str(tmp_path)))
    }
    held_out = collect_dicts(labels_df.filter("doc_id % 2 = 1"))
    low_quality_kept, high_quality_kept = (
        [is_kept[row["doc_id"]] for row in held_out if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.97 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.5 * len(low_quality_kept)


def test_multi_pass_training_uses_all_trusted_documents(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "HOT_NGRAMS", 50)
    monkeypatch.setattr(quality_classifier, "NGRAMS_PER_SHARD", 10_000)
    monkeypatch.setattr(quality_classifier, "TEXT_BYTES_PER_PASS", 50_000)
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 8_000)
    rows = make_document_rows(f"{prose(seed, 5)} own{seed}" for seed in range(3_200))
    model = quality_classifier.train_trusted_model(documents(spark, rows))
    assert model.seen_texts.count() == len(rows)

    reference = KneserNey([row[1] for row in rows], 3)
    actual = collect_and_check_rows(
        quality_classifier.classify_by_perplexity(documents(spark, rows), model), rows
    )
    for row in actual[::100]:
        assert row["perplexity"] == pytest.approx(
            10 ** (-reference.score(row["text"]) / row["n_tokens"])
        )


def test_trusted_model_tables_are_not_serialized_into_task_closures(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    closure_sizes = []
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        closure_sizes.append(len(cloudpickle.dumps(func)))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    model = quality_classifier.train_trusted_model(documents(spark, TRAINING_ROWS))
    collect_and_check_rows(
        quality_classifier.classify_by_perplexity(
            documents(spark, HELD_OUT_ROWS), model
        ),
        HELD_OUT_ROWS,
    )
    assert max(closure_sizes) < 2**18
