import dataclasses
import hashlib
import os
import random
import re

import numpy as np
import pytest

from chartmill.llm import bwt, queries, repeated_spans
from chartmill.llm.batches import sizes_to_offsets
from tests.compare import LazyTables, collect_dicts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    make_document_rows,
    prose,
)


def expected_spans_and_remainder(flags, text):
    spans = [
        {"start": run.start(), "stop": run.end()}
        for run in re.finditer(b"\x01+", flags)
    ]
    return spans, bytes(
        byte for byte, removed in zip(text.encode(), flags) if not removed
    )


def assert_matches_brute_force(spark, rows, window):
    expected = brute_force.removed_byte_flags(rows, window)
    for row in collect_and_check_rows(
        repeated_spans.remove_repeated_spans(documents(spark, rows), window), rows
    ):
        text = row["text"] or ""
        assert (
            row["removed_spans"],
            row["kept_bytes"],
        ) == expected_spans_and_remainder(expected[row["doc_id"], text], text)


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_bwt_matches_naive_suffix_sort(tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(bwt, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    strings = [
        bytes(rng.choices(b"\x00ab\xf4", [1, 6, 3, 1], k=rng.randrange(12)))
        for _ in range(25)
    ] * 2
    lengths = np.array([len(string) for string in strings])

    transform = bwt.build_transform(
        np.frombuffer(b"".join(strings), np.uint8),
        sizes_to_offsets(lengths),
        tmp_path.as_uri(),
    )

    positions = [
        (string, start) for string in strings for start in range(len(string) + 1)
    ]
    positions_by_row = [
        position
        for _, position in sorted(zip(transform.suffix_rows(lengths + 1), positions))
    ]
    suffixes = [string[start:] for string, start in positions_by_row]
    assert sorted(transform.suffix_rows(lengths + 1)) == list(
        range(len(positions))
    ) and suffixes == sorted(suffixes)
    assert list(transform.symbols) == [
        string[start - 1] + 1 if start else 0 for string, start in positions_by_row
    ]
    assert list(transform.prefixes) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert not list(tmp_path.iterdir())


def test_shared_passage_is_kept_exactly_once_when_doc_ids_collide(spark):
    passage = prose("passage", 80)
    rows = [(5, f"<{passage}>", "en", "web"), (5, f"[{passage}]", "en", "web")]
    results = (
        repeated_spans.remove_repeated_spans(documents(spark, ordered_rows), 100)
        for ordered_rows in (rows, rows[::-1])
    )
    forward, backward = (
        sorted(
            (row["kept_bytes"] for row in collect_and_check_rows(result, rows)), key=len
        )
        for result in results
    )
    assert forward == backward and list(map(len, forward)) == [2, len(passage) + 2]


def test_duplicates_passages_overlaps_and_edge_cases_match_brute_force(spark):
    passage = prose("passage", 80)
    text = prose("text", 300)
    texts = [
        text,
        text,
        text[:500] + "changed" + text[507:],
        f"{prose(1, 40)} {passage} {prose(2, 40)} {passage}",
        f"<{passage[:99]}>",
        f"[{passage[5:105]}]",
        "é" * 49 + "è" + "é" * 300,
        "ab" * 200,
        "first half of a string that only exists across two texts",
        ", and its second half, which is as long as the first",
        "first half of a string that only exists across two texts, and its second half, which is as long as the first",
    ]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *make_document_rows(texts), (None, text, "en", "web")],
        100,
    )


def test_low_frequency_passage_is_detected_only_by_bwt(spark, monkeypatch):
    def build_with_zeroed_prefixes(*args, original_build=bwt.build_transform):
        transform = original_build(*args)
        return dataclasses.replace(transform, prefixes=0 * transform.prefixes)

    monkeypatch.setattr(repeated_spans, "build_transform", build_with_zeroed_prefixes)
    rows = make_document_rows(
        f"{prose(seed, 30)} {prose('passage', 200)} {prose('passage', 200)}"
        for seed in range(5)
    )
    result = repeated_spans.remove_repeated_spans(documents(spark, rows))
    assert not any(row["removed_spans"] for row in collect_and_check_rows(result, rows))


def test_bytes_shared_by_all_windows_in_group_are_encoded_as_number_in_bwt_input(
    spark, monkeypatch
):
    def build_with_length_check(
        data, offsets, scratch_dir, original_build=bwt.build_transform
    ):
        # Strings must stay short: building the BWT scans all rows once per byte of the longest string.
        if np.diff(offsets).max() > 40:
            raise AssertionError("The strings of the transform are too long.")
        return original_build(data, offsets, scratch_dir)

    monkeypatch.setattr(repeated_spans, "build_transform", build_with_length_check)
    texts = (
        f"{prose(seed, 30)} {prose('passage', 4_000)} {prose(-seed, 30)}"
        for seed in range(1, 4)
    )
    assert_matches_brute_force(spark, make_document_rows(texts), 100)


@pytest.mark.parametrize("window", [1, 12, 100])
def test_detects_repeat_of_exact_window_length_at_any_anchor_position(spark, window):
    rng = random.Random(window)
    passages = [rng.randbytes(window).hex()[:window] for _ in range(400)]
    assert_matches_brute_force(
        spark,
        make_document_rows(separator.join(passages) for separator in "<>"),
        window,
    )


@pytest.mark.parametrize("crowded_above", [3, repeated_spans.CROWDED_ABOVE])
def test_skewed_anchors_are_split_without_losing_matches(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(repeated_spans, "CROWDED_ABOVE", crowded_above)
    monkeypatch.setattr(repeated_spans, "MAX_PIECES_PER_ANCHOR", 3)
    monkeypatch.setattr(repeated_spans, "PIECES_PER_COLLECTION", 50)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, make_document_rows(texts), 24)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 100)


def test_repeated_passages_job_on_generated_documents(spark, generated_dir):
    texts = {
        row["doc_id"]: row["text"] for row in LazyTables(generated_dir)["documents"]
    }
    expected = brute_force.removed_byte_flags(texts.items(), 100)
    rows = collect_dicts(queries.repeated_passages(spark, generated_dir))
    assert len(rows) == len(texts)
    for doc_id, *summary in (row.values() for row in rows):
        flags = expected[doc_id, texts[doc_id]]
        spans, remainder = expected_spans_and_remainder(flags, texts[doc_id])
        assert summary == [
            len(flags),
            sum(flags),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        ]
