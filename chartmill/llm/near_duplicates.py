"""Near-duplicate clustering: MinHash LSH generates candidates, odd sketches filter them, and exact Jaccard verifies them.

Documents with identical shingle sets collapse into one node. A cluster of thousands of near-duplicates needs only a
spanning tree rather than all its pairs, so edges are found in two passes. The first compares small blocks from a
sample of the buckets and verifies each node's top candidates, which connects most of each cluster. The second is
exhaustive: it compares the sketches of all bucket members that are still in different components, and verifies each
node against every component in which it has a candidate. Both passes compare within tiles of bounded size, so the
pairs in a tile are never shuffled.

Pages generated from the same template create hot buckets without being near-duplicates. Those with too many unique
shingles to match each other are detected by counting, and are never compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.cluster.skew import semi_join_on_keys, skew_join
from chartmill.llm.batches import (
    flatten_to_bytes,
    map_text_batches,
    ranges,
    find_run_offsets,
    slices,
    rebatch_by_bytes,
    rebatch_by_group,
)
from chartmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise,
    text_hash,
    sanitize_text,
    with_passthrough_columns,
    join_results,
)
from chartmill.llm.odd_sketch import (
    JaccardSimilarity,
    estimate_similarity,
    compute_minhash_samples,
    compute_odd_sketches,
)
from chartmill.operators.components import connected_components

BLOCK_NODES = 128
BLOCK_SHINGLES = 500_000
FIRST_PARTNERS = 2
FIRST_BUCKETS_ONE_IN = 4
_PAIRS_PER_STEP = 100_000
_SLICE_BYTES = 1 << 19


def group_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the component) and ``is_first``, which flags that document.

    Edges are verified on full shingle sets, so there are no false positives. A pair exactly at the threshold is missed
    about once in 50,000, and more similar pairs far less often. Null text or text without words matches nothing.
    Exactly one document per component is first, even with duplicate or null ids, but all its duplicate rows are flagged.
    """
    spark = docs.sparkSession
    texts = docs.select(
        *key_columns(), F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    result_path = new_scratch_path(spark, "near-duplicates")
    with scratch_scope(spark):
        schema = "n_shingles long, node binary, buckets array<long>, sketch binary"
        sketch_columns = map_text_batches(
            partial(_compute_sketches, similarity), F.col("text"), schema, _SLICE_BYTES
        )
        doc_sketches = materialise(
            texts.withColumns(sketch_columns).drop("text"), "sketches"
        ).frame
        labels = _link_candidates(
            _find_candidate_nodes(doc_sketches, texts), similarity
        )
        groups = materialise(
            _label_documents(doc_sketches, labels), "groups", result_path
        ).frame
    return join_results(docs, groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one unmodified row for the first document of each group found by :func:`group_near_duplicates`."""

    def deduplicate(df: DataFrame) -> DataFrame:
        first_docs = group_near_duplicates(df, similarity).filter("is_first")
        tie_breaker = F.to_json(F.struct(*df.drop("text").columns))
        # Spark keeps only one row per key in each task before the shuffle for this window.
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", text_hash()).orderBy(tie_breaker)
        )
        return first_docs.withColumn("number", row_number).filter("number = 1")

    return with_passthrough_columns(docs, deduplicate)


def _compute_sketches(similarity: JaccardSimilarity, texts: pa.Array) -> list[pa.Array]:
    shingle_sets = similarity.shingle_sets(texts)
    samples = compute_minhash_samples(shingle_sets)
    return [
        pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
        pa.array([xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]),
        pa.array(list(similarity.band_keys(samples))),
        pa.array([sketch.tobytes() for sketch in compute_odd_sketches(samples)]),
    ]


def _find_candidate_nodes(doc_sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, each with its sketch, its shared buckets and their sizes, and one text."""
    representative = F.min(
        F.struct(*DOC_KEY_COLUMNS, "n_shingles", "sketch", "buckets")
    ).alias("one")
    nodes = (
        doc_sketches.filter("n_shingles > 0")
        .groupBy("node")
        .agg(representative)
        .select("node", "one.*")
    )
    nodes = materialise(nodes, "nodes").frame
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    # Spark can split a skewed bucket in this join only if the counts don't come directly from the same shuffle.
    shared_buckets = materialise(
        members.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    ).frame
    collisions = members.join(shared_buckets, "bucket")
    node_buckets = collisions.groupBy("node").agg(
        F.collect_list(F.struct("bucket", "count")).alias("buckets")
    )
    candidates = materialise(
        nodes.drop("buckets").join(node_buckets, "node"), "suspect-nodes"
    )
    with_texts = (
        semi_join_on_keys(texts, candidates.frame, DOC_KEY_COLUMNS, candidates.count)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidates.frame, DOC_KEY_COLUMNS)
    )
    return materialise(
        with_texts.select("node", "n_shingles", "sketch", "buckets", "text"), "suspects"
    ).frame


def _link_candidates(candidates: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one verified edge."""
    singletons = candidates.withColumn("component", F.col("node"))
    first_pass_pairs = (
        _find_candidate_components(
            _assign_bucket_tiles(singletons), similarity, FIRST_PARTNERS
        )
        .repartition("node")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("estimate"), "component")
    )
    top_pairs = first_pass_pairs.withColumn("rank", rank).filter(
        F.col("rank") <= FIRST_PARTNERS
    )
    labels = connected_components(_confirm(top_pairs, singletons, similarity))

    labelled_nodes = candidates.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    hot_bucket_nodes = candidates.filter(
        F.array_max("buckets.count") > BLOCK_NODES
    ).join(labels, "node", "left_anti")
    dissimilar_nodes = _filter_dissimilar_nodes(
        hot_bucket_nodes, similarity
    ).withColumn("camp", F.lit(b""))
    clustered_nodes = labelled_nodes.join(dissimilar_nodes, "node", "left").withColumn(
        "camp", F.coalesce("camp", "component")
    )
    second_pass_pairs = (
        _find_candidate_components(
            _build_cross_cluster_tiles(clustered_nodes), similarity
        )
        .select("node", "component")
        .distinct()
    )
    first_pass_edges = labels.select("node", F.col("component").alias("neighbour"))
    return connected_components(
        _confirm(second_pass_pairs, labelled_nodes, similarity).unionByName(
            first_pass_edges
        )
    )


def _filter_dissimilar_nodes(
    nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a subset of ``nodes`` in which no pair can reach the similarity threshold.

    Two sets that reach threshold ``t`` overlap in at least ``2t / (1 + t)`` of their mean size, and therefore in at
    least that fraction of the smaller set. A node that shares less than that with all other nodes combined cannot be
    the smaller set of a matching pair.
    """

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            yield pa.record_batch([batch["node"], shingle_sets], ["node", "shingles"])

    node_shingles = nodes.select("node", "text").mapInArrow(
        compute_shingles, "node binary, shingles array<long>"
    )
    node_shingles = materialise(node_shingles, "crowded-sets").frame.withColumn(
        "owner", F.xxhash64("node")
    )
    occurrences = node_shingles.select("owner", F.explode("shingles").alias("shingle"))
    shingle_counts = occurrences.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.count("*").alias("uses")
    )
    with_unique_counts = node_shingles.join(
        shingle_counts.filter("uses = 1")
        .groupBy("owner")
        .agg(F.count("*").alias("own")),
        "owner",
    )
    size = F.size("shingles").cast("long")
    threshold_percent = similarity.percent
    dissimilar_nodes = with_unique_counts.filter(
        (size - F.col("own")) * (100 + threshold_percent) < 2 * threshold_percent * size
    )
    return materialise(dissimilar_nodes.select("node"), "unlike").frame


def _num_blocks(nodes: Column) -> Column:
    return F.ceil(nodes / BLOCK_NODES)


def _assign_bucket_tiles(nodes: DataFrame) -> DataFrame:
    """Sample the buckets and hash-partition the members of each into blocks, with one tile per block."""
    members = nodes.select("*", F.inline("buckets")).filter(
        F.col("bucket") % FIRST_BUCKETS_ONE_IN == 0
    )
    block = F.pmod(F.xxhash64("node", "bucket"), _num_blocks(F.col("count")))
    return members.withColumns(
        {
            "tile": F.xxhash64("bucket", block),
            "asks": F.lit(True),
            "answers": F.lit(True),
        }
    )


def _build_cross_cluster_tiles(nodes: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest cluster (``camp``), which need no edges.

    Members outside that cluster fill the first blocks. Each of those blocks queries itself and every later block.
    """
    members = nodes.select(
        "node",
        "component",
        "camp",
        "sketch",
        F.explode("buckets.bucket").alias("bucket"),
    )
    cluster_sizes = members.groupBy("bucket", "camp").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "camp"))["camp"].alias("largest"),
        _num_blocks(F.sum("count") - F.max("count")).alias("outer_blocks"),
        _num_blocks(F.max("count")).alias("inner_blocks"),
    )
    unresolved_members = skew_join(
        members, bucket_stats.filter("outer_blocks > 0"), ["bucket"], ["node"]
    )
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    member_hash = F.xxhash64("node", "bucket")
    in_largest_cluster = F.col("camp") == F.col("largest")
    assigned_block = F.when(
        in_largest_cluster, outer_blocks + F.pmod(member_hash, inner_blocks)
    ).otherwise(F.pmod(member_hash, outer_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        outer_blocks - 1 + F.when(in_largest_cluster, 0).otherwise(inner_blocks),
    )
    replicated = unresolved_members.select(
        "*", assigned_block.alias("own"), F.explode(paired_blocks).alias("met")
    )
    block, paired_block = F.col("own"), F.col("met")
    tile = F.xxhash64(
        "bucket", F.least(block, paired_block), F.greatest(block, paired_block)
    )
    return replicated.withColumns(
        {"tile": tile, "asks": block <= paired_block, "answers": block >= paired_block}
    )


def _find_candidate_components(
    tiles: DataFrame, similarity: JaccardSimilarity, most: float = np.inf
) -> DataFrame:
    """Return up to ``most`` other components per query node (``asks``) and tile, ranked by odd sketch similarity."""
    partitioned = tiles.select(
        "tile", "node", "component", "sketch", "asks", "answers"
    ).repartition("tile")
    compare = partial(_compare_sketches, similarity.lowest_estimate, most)
    sorted_tiles = partitioned.sortWithinPartitions("tile", "answers", "component")
    return sorted_tiles.mapInArrow(
        compare, "node binary, component binary, estimate double"
    )


def _compare_sketches(
    lowest: float, most: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, "tile", 10_000):
        sketches = flatten_to_bytes(tiles["sketch"])[0].reshape(tiles.num_rows, -1)
        components = tiles["component"].dictionary_encode().indices.to_numpy()
        is_query, is_target = (
            tiles[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
        )
        tile_offsets = find_run_offsets(tiles["tile"].to_numpy())
        target_counts = (
            np.repeat(
                np.add.reduceat(is_target, tile_offsets[:-1], dtype=np.int64),
                np.diff(tile_offsets),
            )
            * is_query
        )
        target_starts = (
            np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - target_counts
        )
        for chunk in slices(target_counts, _PAIRS_PER_STEP):
            query_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), target_counts[chunk]
            )
            target_idx = ranges(target_starts[chunk], target_counts[chunk])
            is_cross_component = components[query_idx] != components[target_idx]
            query_idx = query_idx[is_cross_component]
            target_idx = target_idx[is_cross_component]
            estimates = estimate_similarity(
                sketches.take(query_idx, axis=0), sketches.take(target_idx, axis=0)
            )
            run_starts = find_run_offsets(query_idx, components[target_idx])[:-1]
            query_idx = query_idx[run_starts]
            target_idx = target_idx[run_starts]
            estimates = np.maximum.reduceat(estimates, run_starts)
            candidates = np.flatnonzero(estimates >= lowest)
            candidates = candidates[
                np.lexsort([-estimates[candidates], query_idx[candidates]])
            ]
            top_k = candidates[
                np.arange(len(candidates))
                - np.searchsorted(query_idx[candidates], query_idx[candidates])
                < most
            ]
            columns = [
                tiles["node"].take(query_idx[top_k]),
                tiles["component"].take(target_idx[top_k]),
                estimates[top_k],
            ]
            yield pa.record_batch(columns, ["node", "component", "estimate"])


def _confirm(
    doubts: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify the candidate (``node``, ``component``) pairs in ``doubts``, emitting an edge if the node matches any member.

    Matching uses full shingle sets. Every block of a component's query nodes is paired with every block of its
    members, so each text is shuffled once per block rather than once per pair.
    """
    doubts = materialise(doubts.select("node", "component"), "doubts").frame
    members = nodes.select(
        "node", "component", "n_shingles", "sketch", "text", F.lit(False).alias("asks")
    )
    members_and_queries = members.unionByName(
        doubts.join(members.drop("component"), "node").withColumn("asks", F.lit(True))
    )
    is_query = F.col("asks")
    weight = F.greatest(
        F.col("n_shingles") * BLOCK_NODES / BLOCK_SHINGLES, F.lit(1)
    ).cast("long")
    block_counts = members_and_queries.groupBy("component").agg(
        _num_blocks(F.sum(F.when(is_query, weight))).alias("asking"),
        _num_blocks(F.sum(F.when(~is_query, weight))).alias("answering"),
    )
    block = F.pmod(F.xxhash64("node"), F.expr("if(asks, asking, answering)"))
    replicated = skew_join(
        members_and_queries, block_counts.filter("asking > 0"), ["component"], ["node"]
    ).withColumn(
        "met", F.explode(F.expr("sequence(0, if(asks, answering, asking) - 1)"))
    )
    tile = F.when(is_query, F.xxhash64("component", block, "met")).otherwise(
        F.xxhash64("component", "met", block)
    )
    partitioned = replicated.select(
        tile.alias("tile"), "node", "asks", "sketch", "text"
    ).repartition("tile")
    compare = partial(_compare_shingle_sets, similarity)
    return partitioned.sortWithinPartitions("tile", "asks", "node").mapInArrow(
        compare, "node binary, neighbour binary"
    )


def _compare_shingle_sets(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each query node to its first verified match, trying members that pass the sketch filter, best estimate first."""
    min_estimate = similarity.lowest_estimate
    for tiles in rebatch_by_group(batches, "tile", 1):
        sketches = flatten_to_bytes(tiles["sketch"])[0].reshape(tiles.num_rows, -1)
        is_query = tiles["asks"].to_numpy(zero_copy_only=False)
        edges = []
        for start, stop in pairwise(
            find_run_offsets(tiles["tile"].to_numpy()).tolist()
        ):
            shingle_sets, query_start = (
                similarity.shingle_sets(tiles["text"][start:stop]),
                stop - is_query[start:stop].sum(),
            )
            for query in range(query_start, stop):
                estimates = estimate_similarity(
                    sketches[start:query_start], sketches[query]
                )
                candidates = np.argsort(-estimates)[
                    : np.count_nonzero(estimates >= min_estimate)
                ]
                matches = (
                    start + member
                    for member in candidates
                    if similarity.holds(
                        shingle_sets[query - start], shingle_sets[member]
                    )
                )
                edges += [(query, member) for member in islice(matches, 1)]
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [tiles["node"].take(rows) for rows in endpoints], ["node", "neighbour"]
        )


def _label_documents(doc_sketches: DataFrame, labels: DataFrame) -> DataFrame:
    singleton_id = F.concat_ws(":", *DOC_KEY_COLUMNS).cast("binary")
    component = F.when(
        F.col("n_shingles") > 0, F.coalesce("component", "node")
    ).otherwise(singleton_id)
    documents = (
        doc_sketches.select(*DOC_KEY_COLUMNS, "doc_id", "n_shingles", "node")
        .distinct()
        .join(labels, "node", "left")
    )
    documents = materialise(
        documents.withColumn("component", component).drop("node"), "members"
    ).frame
    first_docs = documents.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    )
    is_first = (F.col("id") == F.col("first.id")) & (
        F.col("variant") == F.col("first.variant")
    )
    return skew_join(documents, first_docs, ["component"], DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_first.alias("is_first"),
    )
