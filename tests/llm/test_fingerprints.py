import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartmill.llm.batches import GOLDEN_RATIO_64, hash_words, mix64
from chartmill.llm.fingerprints import (
    FingerprintScheme,
    fingerprint_to_hex,
    fingerprint_texts,
    build_probe_sequences,
)
from tests.compare import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    make_document_rows,
)


def mix_hash(value):
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(text, scheme):
    """Compute the fingerprint without vectorization, one shingle and one bin at a time."""
    word_hashes = hash_words(pa.array([text or ""]))[0].tolist()
    bin_minima = {}
    for start in range(
        max(len(word_hashes) - scheme.words + 1, 1) if word_hashes else 0
    ):
        terms = enumerate(word_hashes[start : start + scheme.words], 1)
        shingle_hash = mix_hash(
            sum(
                word_hash * int(GOLDEN_RATIO_64) ** (scheme.words - pos)
                for pos, word_hash in terms
            )
        )
        bin_index = (shingle_hash >> 32) * scheme.bins >> 32
        bin_minima[bin_index] = min(
            shingle_hash, bin_minima.get(bin_index, shingle_hash)
        )
    packed = 0
    for bin_index, probes in enumerate(
        build_probe_sequences(scheme.bins).T.tolist() if bin_minima else []
    ):
        source_bin = next(probe for probe in probes if probe in bin_minima)
        value = (
            bin_minima[bin_index]
            if bin_index in bin_minima
            else mix_hash(bin_minima[source_bin] + bin_index * int(GOLDEN_RATIO_64))
        )
        packed |= value % 2**scheme.bits << scheme.bits * bin_index
    return np.frombuffer(
        packed.to_bytes(scheme.bins * scheme.bits // 8, "little"), "<i8"
    ).tolist()


def compute_similarities(spark, pairs, scheme=FingerprintScheme()):
    pairs_df = make_df(spark, "text string, other string", pairs).coalesce(2)
    fingerprints_df = fingerprint_texts(
        fingerprint_texts(pairs_df, scheme), scheme, "other", "theirs"
    )
    return [
        value
        for (value,) in collect_tuples(
            fingerprints_df, scheme.likeness(F.col("fingerprint"), F.col("theirs"))
        )
    ]


@pytest.mark.parametrize(
    "scheme", [FingerprintScheme(), FingerprintScheme(words=2, bins=192, bits=1)]
)
def test_fingerprints_match_reference_on_edge_cases(spark, scheme):
    rows = EDGE_CASE_ROWS + make_document_rows(
        ["One two", " one\tTWO\n", "a b c d e", "a b c d e f"]
    )
    docs_df = documents(spark, rows).withColumn("fingerprint", F.lit("old"))
    for row in collect_and_check_rows(fingerprint_texts(docs_df, scheme), rows):
        assert row["fingerprint"] == reference_fingerprint(row["text"], scheme)
    assert (
        collect_and_check_rows(fingerprint_texts(documents(spark, []), scheme), [])
        == []
    )


@pytest.mark.parametrize("bits", [1, 4, 32])
def test_similarity_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits):
    cases = [
        (length, length * tenths // 10)
        for length in (14, 104, 1_004)
        for tenths in (1, 3, 4)
    ]
    pairs = [
        tuple(
            " ".join(f"p{pair}w{i}" for i in range(start, start + length))
            for start in (0, shift)
        )
        for length, shift in cases
        for pair in range(150)
    ]
    shingle_sets = [
        [brute_force.shingles(text, 5) for text in pair] for pair in pairs[::150]
    ]
    exact_jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_sets]
    )
    errors = (
        np.reshape(
            compute_similarities(spark, pairs, FingerprintScheme(bits=bits)), (-1, 150)
        )
        - exact_jaccard[:, None]
    )
    assert np.abs(errors.mean(axis=1)).max() < 0.015
    assert errors.std(axis=1).max() < (0.075 if bits == 1 else 0.045)


def test_similarity_of_short_blank_and_null_texts(spark):
    pairs = [
        ("Same words", "same  WORDS"),
        (None, " \n"),
        ("", "words"),
        *((f"a{n}", f"b{n}") for n in range(200)),
    ]
    equal, both_blank, one_blank, *unrelated = compute_similarities(spark, pairs)
    assert (equal, both_blank, one_blank) == (1, 1, 0) and 0 <= min(unrelated) <= max(
        unrelated
    ) < 0.08
    fingerprints_df = make_df(
        spark, "one array<long>, other array<long>", [([-1, 171], None)]
    )
    similarity = FingerprintScheme(bins=32).likeness(F.col("one"), F.col("other"))
    assert collect_tuples(
        fingerprints_df, similarity, fingerprint_to_hex(F.col("one"))
    ) == [(None, "f" * 16 + "0" * 14 + "ab")]


def test_rejects_scheme_not_aligned_to_64_bits():
    with pytest.raises(ValueError):
        FingerprintScheme(bins=100, bits=3)
