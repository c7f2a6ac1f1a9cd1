"""Perplexity-based quality filter: reject documents with outlier perplexity under a Kneser-Ney model of trusted text.

A word's probability depends on the counts of the n-grams ending at that word and at the previous one, so scoring is a
join between the texts' n-grams and the model's sharded tables (:mod:`chartmill.llm.ngram_tables`). The most frequent
n-grams would be hot keys in that join and are looked up map-side instead. A Bloom filter drops most unseen n-grams
before the shuffle.

N-grams are several times larger than their source texts, so they are shuffled as compressed packets. A large corpus is
processed in multiple passes, each of which frees its disk space before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.cluster.skew import skew_join
from chartmill.cluster.storage import HadoopPath, TemporaryFolder
from chartmill.llm.batches import sizes_to_offsets, lookup_sorted, rebatch_by_bytes
from chartmill.llm.copy_groups import group_copies, sketch_texts
from chartmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise,
    text_hash,
    sanitize_text,
    join_results,
)
from chartmill.llm.kneser_ney import Tokens
from chartmill.llm.ngram_tables import (
    NUM_COUNT_FIELDS,
    SmoothingParams,
    ShardLayout,
    MemoryMappedShards,
    NgramTables,
    compute_bitmap_positions,
    write_lower_order_tables,
    plan_shard_layout,
    load_table,
    write_long_ngrams,
)
from chartmill.llm.packets import (
    iter_rows,
    delta_encode,
    load_packet,
    pack,
    group_indices_by_shard,
    write_packet,
    unpack,
)

HOT_NGRAMS = 1 << 18
BIT_MAP_WORDS = 1 << 28
NGRAMS_PER_SHARD = 1 << 19
TEXT_BYTES_PER_TASK = 32 << 20
TEXT_BYTES_PER_PASS = 64 << 20
MAX_PASSES = 8
_SLICE_BYTES = 2 << 20
_QUANTILE_STEP = 0.001
_SCORE_SCHEMA = "id long, variant long, n_tokens long, perplexity double"
_PACKET_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "task": pa.int64(),
        "is_head": pa.bool_(),
        "packet": pa.binary(),
    }
)


@dataclass(frozen=True)
class TrustedModel:
    """A model's n-gram tables, a sketch of each training text that has words, and the directory that stores both."""

    tables: NgramTables
    seen_texts: DataFrame
    home: TemporaryFolder

    def discard(self) -> None:
        """Delete the model's files. DataFrames already returned by :func:`classify_by_perplexity` remain valid."""
        self.home.remove()


def train_trusted_model(trusted_docs: DataFrame, order: int = 3) -> TrustedModel:
    """Train a model on the distinct non-null texts of the given documents."""
    spark = trusted_docs.sparkSession
    texts = trusted_docs.where("text IS NOT NULL").select(
        text_hash().alias("variant"), sanitize_text().alias("text")
    )
    model_dir = HadoopPath(spark, new_scratch_path(spark, "trusted")).new_folder(
        "model"
    )
    with scratch_scope(spark):
        counts_path = new_scratch_path(spark, "counts")
        with scratch_scope(spark):
            deduped = materialise(
                texts.distinct(), "trusted-texts", bytes=F.sum(F.octet_length("text"))
            )
            sketches = materialise(
                sketch_texts(deduped.frame), "sketches", f"{model_dir.path}/sketches"
            ).frame
            layout = plan_shard_layout(
                deduped.frame,
                order,
                f"{model_dir.path}/tables",
                NGRAMS_PER_SHARD,
                HOT_NGRAMS,
                BIT_MAP_WORDS,
            )
            long_ngrams = write_long_ngrams(
                deduped.frame,
                layout,
                counts_path,
                _num_passes(deduped.totals["bytes"] or 0),
            )
        return TrustedModel(
            write_lower_order_tables(long_ngrams, layout, f"{model_dir.path}/files"),
            sketches,
            model_dir,
        )


def classify_by_perplexity(
    docs: DataFrame,
    model: TrustedModel,
    language_col: str = "lang",
    fence: float = 3.0,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Add ``n_tokens``, ``perplexity``, ``threshold`` (the maximum allowed perplexity) and ``kept`` columns.

    The threshold is computed per language from log perplexity, as ``fence`` interquartile ranges above the upper
    quartile. Because low-quality text distorts the upper tail, the upper quartile is estimated by reflecting the lower
    quartile about the median. The threshold is at least ``min_ratio`` times the median, so a language with no
    low-quality text loses almost no documents.

    Each group of exact and near duplicates counts once towards a language's quantiles, regardless of its size; every
    row is still classified by its own perplexity. Groups that contain a training text are excluded from the quantiles
    because their perplexity is biased low. A language with only such groups has no threshold and is not filtered by
    perplexity.

    A null language is treated as a separate language. Null texts and texts without words are rejected. A model trained
    on no text assigns every text a perplexity of 1.
    """
    unseen_groups = _unseen_copy_groups(docs, model)
    language_variant = text_hash(language_col).alias("language_variant")
    text_bytes = F.octet_length("text").alias("bytes")
    doc_metadata = docs.select(
        *key_columns(),
        F.xxhash64(language_col).alias("language"),
        language_variant,
        text_bytes,
    ).distinct()
    doc_languages = materialise(doc_metadata, "languages", bytes=F.sum("bytes"))
    scores = _compute_perplexities(
        docs, model.tables, doc_languages.totals["bytes"] or 0
    )
    scored = materialise(
        doc_languages.frame.join(scores, DOC_KEY_COLUMNS), "perplexities"
    ).frame

    bucket = F.round(F.log10(F.min("perplexity")) / _QUANTILE_STEP).alias("level")
    unseen_buckets = (
        scored.groupBy("language", "variant").agg(bucket).join(unseen_groups, "variant")
    )
    group_buckets = unseen_buckets.groupBy("language", "copy_group").agg(
        F.round(F.avg("level")).alias("level")
    )
    histogram = group_buckets.groupBy("language", "level").count()
    q1, median = (
        F.percentile("level", quantile, F.col("count")) * _QUANTILE_STEP
        for quantile in (0.25, 0.5)
    )
    margin = F.greatest((1 + 2 * fence) * (median - q1), F.lit(math.log10(min_ratio)))
    thresholds = histogram.groupBy("language").agg(
        F.pow(10.0, median + margin).alias("threshold")
    )

    is_kept = (F.col("n_tokens") > 1) & F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(True)
    )
    results = skew_join(
        scored, thresholds, ["language"], DOC_KEY_COLUMNS, "left"
    ).select(
        "id",
        F.col("language_variant").alias("variant"),
        "n_tokens",
        "perplexity",
        "threshold",
        is_kept.alias("kept"),
    )
    return join_results(docs, results, language_col)


def _unseen_copy_groups(docs: DataFrame, model: TrustedModel) -> DataFrame:
    """Return ``variant`` and ``copy_group`` for texts with words, excluding exact and near duplicates of training texts."""
    texts = docs.select(text_hash().alias("variant"), sanitize_text().alias("text"))
    groups = group_copies(texts, model.seen_texts)
    seen_groups = (
        groups.join(model.seen_texts, "variant", "left_semi")
        .select("copy_group")
        .distinct()
    )
    return groups.join(
        materialise(seen_groups, "seen-groups").frame, "copy_group", "left_anti"
    )


def _num_passes(text_bytes: int) -> int:
    return min(text_bytes // TEXT_BYTES_PER_PASS + 1, MAX_PASSES)


def _compute_perplexities(
    docs: DataFrame, tables: NgramTables, text_bytes: int
) -> DataFrame:
    """Compute ``n_tokens`` and ``perplexity`` for each document key.

    Each slice of texts sends a shard one request packet with its distinct keys for that shard, and receives one
    response with their counts. Shards are replicated in proportion to the corpus size and each slice picks a replica
    by hash, which keeps tasks small even for a large model or corpus.
    """
    spark = docs.sparkSession
    num_passes = _num_passes(text_bytes)
    num_shards = tables.screens.count
    num_replicas = text_bytes // (num_shards * TEXT_BYTES_PER_TASK) + 1
    schema = from_arrow_schema(_PACKET_SCHEMA)
    build_requests = partial(
        _build_shard_requests, tables.layout, tables.screens, num_replicas
    )
    serve_requests = partial(_answers, tables.layout.folder)
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    task_ids = F.sequence(
        "shard", F.lit(num_shards * num_replicas - 1), F.lit(num_shards)
    )
    shard_files = tables.files.select(F.explode(task_ids).alias("task"), "file")
    num_partitions = max(
        text_bytes // (num_passes * TEXT_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )

    def score_pass(pass_index: int) -> DataFrame:
        result_path = new_scratch_path(spark, "scores")
        with scratch_scope(spark):
            header_dir = HadoopPath(spark, new_scratch_path(spark, "heads"))
            header_dir.make_folder()
            # Sort so that a retried task produces the same slices.
            pass_texts = texts.where(
                F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(num_passes)) == pass_index
            ).sortWithinPartitions(*DOC_KEY_COLUMNS)
            indexed_texts = pass_texts.withColumn(
                "row", F.monotonically_increasing_id()
            )
            requests = indexed_texts.mapInArrow(
                partial(build_requests, header_dir.uri), schema
            ).unionByName(shard_files, allowMissingColumns=True)
            requests_by_task = requests.repartitionById(
                min(num_partitions, num_shards * num_replicas),
                F.col("task").cast("int"),
            )
            responses = requests_by_task.sortWithinPartitions(
                "task", F.isnull("file")
            ).mapInArrow(serve_requests, schema)
            responses_by_slice = responses.repartition(
                num_partitions, "slice"
            ).sortWithinPartitions("slice", F.desc("is_head"), "task")
            scores = responses_by_slice.mapInArrow(
                partial(_scores, tables.estimator, header_dir.uri), _SCORE_SCHEMA
            )
            return materialise(
                scores.dropDuplicates(DOC_KEY_COLUMNS), "scores", result_path
            ).frame

    return reduce(DataFrame.union, map(score_pass, range(num_passes)))


def _build_shard_requests(
    layout: ShardLayout,
    screens: MemoryMappedShards,
    copies: int,
    heads: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield one request per queried shard and the name of a header file written to ``heads``.

    Distinct keys that pass the Bloom filter get sequential IDs starting at 1, in shard order. The header stores the
    document keys, token counts and positions, each n-gram's key ID (0 if filtered out), and the IDs and counts of the
    hot keys.
    """
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        tokens = Tokens.of(batch["text"], layout.order)
        ids, variants = (
            batch[name].to_numpy().view(np.uint64) for name in DOC_KEY_COLUMNS
        )
        header_task = int(variants[0]) % (screens.count * copies)
        first_task, (keys, shard_ids), packets = (
            header_task - header_task % screens.count,
            layout.locate(tokens),
            [],
        )
        key_ids = np.zeros(len(keys), np.uint32)
        next_key_id = 1
        hot_entries = [np.zeros((1 + NUM_COUNT_FIELDS, 1), np.int64)]
        for shard, indices in group_indices_by_shard(shard_ids):
            if shard not in screens.files:
                continue
            hot_keys, hot_counts, bitmap = (
                column.values.to_numpy() for column in screens.batch(shard).columns
            )
            word_indices, bit_masks = compute_bitmap_positions(
                shard_keys := keys[indices], len(bitmap)
            )
            maybe_seen = np.flatnonzero((bit_masks & ~bitmap[word_indices]) == 0)
            distinct_keys, inverse = np.unique(
                shard_keys[maybe_seen], return_inverse=True
            )
            key_ids[indices[maybe_seen]] = next_key_id + inverse
            hot_indices, table_indices = lookup_sorted(hot_keys, distinct_keys)
            hot_entries.append(
                np.vstack(
                    [
                        next_key_id + hot_indices,
                        hot_counts.reshape(NUM_COUNT_FIELDS, -1)[:, table_indices],
                    ],
                    dtype=np.int64,
                )
            )
            next_key_id += len(distinct_keys)
            if len(cold_keys := np.delete(distinct_keys, hot_indices)):
                packets.append(
                    (first_task + shard, False, pack(delta_encode(cold_keys)))
                )
        hot_key_ids, *hot_counts = np.hstack(hot_entries)
        text_metadata = (
            ids,
            variants,
            np.diff(tokens.bounds),
            delta_encode(tokens.places),
        )
        header = pack(
            *text_metadata,
            delta_encode(hot_key_ids),
            *hot_counts,
            *key_ids.reshape(layout.order, -1),
        )
        packets.append(
            (header_task, True, write_packet(heads, "head", header).encode())
        )
        slice_ids = [batch["row"][0].as_py()] * len(packets)
        yield pa.record_batch(
            [slice_ids, *map(list, zip(*packets, strict=True))], schema=_PACKET_SCHEMA
        )


def _answers(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each request's keys with their counts. A task's shard file row, if any, must precede its requests."""
    table = ()
    for batch in batches:
        responses = []
        for row in iter_rows([batch]):
            if row["file"]:
                table = load_table(folder, row["file"])
            else:
                responses.append(
                    row
                    if row["is_head"]
                    else row | {"packet": _look_up(row["packet"], *table)}
                )
        yield pa.RecordBatch.from_pylist(responses, _PACKET_SCHEMA)


def _look_up(
    request: bytes, keys: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> bytes:
    """Return the requested keys' counts, dictionary-encoded: a code per key (0 if unseen) and the distinct count columns."""
    (key_deltas,) = unpack(request)
    matched_indices, table_indices = lookup_sorted(keys, key_deltas.cumsum())
    encoded = pa.array(columns[table_indices]).dictionary_encode()
    codes = np.zeros(len(key_deltas), np.int32)
    codes[matched_indices] = encoded.indices.to_numpy() + 1
    return pack(codes, counts.take(encoded.dictionary.to_numpy(), axis=1).ravel())


def _scores(
    estimator: SmoothingParams, heads: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one score row per text. Each slice's header must come first, followed by its responses in shard order."""
    zero_counts = np.zeros((NUM_COUNT_FIELDS, 1), np.uint64)
    for _, packets in groupby(iter_rows(batches), itemgetter("slice")):
        header = load_packet(heads, next(packets)["packet"].decode())
        ids, variants, token_counts, position_deltas, hot_id_deltas, *rest = (
            column.view(np.int64) for column in unpack(header)
        )
        hot_key_ids, key_ids_by_order = hot_id_deltas.cumsum(), rest[NUM_COUNT_FIELDS:]
        counts = [np.stack(rest[:NUM_COUNT_FIELDS])]
        cold_columns = [hot_key_ids[:0]]
        next_column = len(hot_key_ids)
        for response in packets:
            codes, distinct_counts = unpack(response["packet"])
            cold_columns.append(next_column + codes.view(np.int64))
            counts.append(
                np.hstack(
                    [zero_counts, distinct_counts.reshape(NUM_COUNT_FIELDS, -1)]
                ).view(np.int64)
            )
            next_column += counts[-1].shape[1]
        columns = np.insert(
            np.concatenate(cold_columns),
            hot_key_ids - np.arange(len(hot_key_ids)),
            np.arange(len(hot_key_ids)),
        )
        probabilities = estimator.probabilities(
            np.hstack(counts),
            [columns[key_ids] for key_ids in key_ids_by_order],
            position_deltas.cumsum(),
        )
        perplexities = 10 ** -(
            np.add.reduceat(
                np.log10(probabilities), sizes_to_offsets(token_counts)[:-1]
            )
            / token_counts
        )
        yield pa.record_batch(
            [ids, variants, token_counts, perplexities],
            [*DOC_KEY_COLUMNS, "n_tokens", "perplexity"],
        )
