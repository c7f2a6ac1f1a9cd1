"""Group exact and near-duplicate texts, for statistics in which a heavily duplicated text must count only once.

Each text is compared with the representative (lowest ``variant``) of each of its MinHash buckets, using only odd
sketches. The texts themselves are never shuffled, and the cost is linear in the group size. Pairs near the similarity
threshold may be misclassified, which is acceptable for quantiles. To drop documents, use
:mod:`chartmill.llm.near_duplicates`, which verifies each pair against the full texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.llm.batches import flatten_to_bytes, rebatch_by_bytes
from chartmill.llm.corpus import materialise
from chartmill.llm.odd_sketch import (
    JaccardSimilarity,
    estimate_similarity,
    compute_minhash_samples,
    compute_odd_sketches,
)
from chartmill.operators.components import connected_components

# Lower bound on the similarity of two texts that each share 80% of their shingles with the same original.
MIN_SIMILARITY = 0.6
# A text with 80% overlap misses all of its original's LSH buckets with a probability of about 1 in 14,000.
BANDS, BAND_ROWS = 24, 5
_SLICE_BYTES = 1 << 19


def sketch_texts(texts: DataFrame) -> DataFrame:
    """Return the ``variant``, LSH buckets and sketch that :func:`group_copies` needs, skipping texts without words."""
    return texts.mapInArrow(
        _sketch_batches, "variant long, buckets array<long>, sketch binary"
    )


def group_copies(texts: DataFrame, sketches: DataFrame | None = None) -> DataFrame:
    """Assign a ``copy_group`` to each distinct ``variant``, the hash of a non-null ``text``.

    Texts without words are omitted. Additional texts can be supplied as precomputed ``sketches``.
    """
    spark = texts.sparkSession
    result_path = new_scratch_path(spark, "copy-groups")
    with scratch_scope(spark):
        all_sketches = (
            sketch_texts(texts)
            if sketches is None
            else sketch_texts(texts).union(sketches)
        )
        nodes = materialise(all_sketches.distinct(), "sketches").frame
        edges = _build_candidate_pairs(nodes).mapInArrow(
            _filter_similar_pairs, "node long, neighbour long"
        )
        components = connected_components(
            materialise(edges, "links").frame
        ).withColumnRenamed("node", "variant")
        labelled = nodes.select("variant").join(components, "variant", "left")
        groups = labelled.select(
            "variant", F.coalesce("component", "variant").alias("copy_group")
        )
        return materialise(groups, "groups", result_path).frame


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        shingle_sets = JaccardSimilarity().shingle_sets(batch["text"])
        samples = compute_minhash_samples(shingle_sets)
        buckets = (
            samples[:, : BANDS * BAND_ROWS]
            .reshape(-1, BANDS, BAND_ROWS)
            .sum(axis=2)
            .view(np.int64)
        )
        columns = [
            batch["variant"],
            list(buckets),
            [sketch.tobytes() for sketch in compute_odd_sketches(samples)],
        ]
        yield pa.record_batch(columns, ["variant", "buckets", "sketch"]).filter(
            [len(shingles) > 0 for shingles in shingle_sets]
        )


def _build_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each text with the representative of each of its buckets, and attach both sketches."""
    members = nodes.select("variant", F.explode("buckets").alias("bucket"))
    sketches = nodes.select("variant", "sketch")
    buckets = members.groupBy("bucket").agg(
        F.min("variant").alias("first"), F.count("*").alias("texts")
    )
    # Materialise first: Spark can only split a skewed join partition if the other side isn't a direct aggregation.
    shared_buckets = materialise(
        buckets.filter("texts > 1").drop("texts"), "shared-buckets"
    ).frame
    pairs = (
        members.join(shared_buckets, "bucket")
        .filter("variant != first")
        .select("variant", "first")
        .distinct()
    )
    pairs = materialise(pairs, "pairs").frame
    return pairs.join(sketches, "variant").join(
        sketches.toDF("first", "first_sketch"), "first"
    )


def _filter_similar_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        sketches = (
            flatten_to_bytes(pairs[name])[0].reshape(pairs.num_rows, -1)
            for name in ("sketch", "first_sketch")
        )
        edges = pairs.select(["variant", "first"]).filter(
            estimate_similarity(*sketches) >= MIN_SIMILARITY
        )
        yield edges.rename_columns(["node", "neighbour"])
