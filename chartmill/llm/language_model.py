"""A corpus-wide Kneser-Ney model, counted with Spark, stored as sorted hash arrays and memory-mapped for scoring.

Counting takes one shuffle per order, starting from the highest. Each task aggregates the n-grams in one key range,
writes them to one file, and emits two lower-order records per n-gram: the suffix gains one distinct preceding word,
and the prefix gains one distinct following word. Tasks pre-aggregate their output on the map side, so frequent n-grams
cause no skew, and send it as one compressed packet per key range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.cluster.scratch import new_app_scratch_path, scratch_scope
from chartmill.cluster.storage import HadoopPath
from chartmill.llm.batches import find_run_offsets, rebatch_by_bytes
from chartmill.llm.corpus import materialise, sanitize_text
from chartmill.llm.kneser_ney import START, Tokens, discounts, hash_ngrams
from chartmill.llm.mapped_files import split_keys_by_shard, write_batch

NGRAMS_PER_SHARD = 500_000
RECORDS_PER_MERGE = 1_000_000
_SKETCH_SIZE = 128
_MANIFEST_FILE = "model.json"
# An n-gram's raw and adjusted counts, then its statistics as a context: the total adjusted count of its extensions
# and how many of them have an adjusted count of 1, 2 and 3+. Highest-order n-grams store only the raw count.
COUNT_FIELDS = ("count", "adjusted", "total", "ones", "twos", "more")
_OUTPUT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "records": pa.int64(),
        "packet": pa.binary(),
        "file": pa.string(),
        "file_bytes": pa.int64(),
        "summary": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """Metadata of a stored model: its folder, the file for each n-gram length and shard, and global statistics."""

    folder: str
    files: list[list[str | None]]
    ngrams: int
    stored_bytes: int
    discounts: list[list[float]]
    tokens: int
    empty_context: list[int]

    @property
    def order(self) -> int:
        return len(self.files)

    @property
    def vocabulary_size(self) -> int:
        return sum(self.empty_context[1:])

    @property
    def uniform(self) -> float:
        return 1 / (self.vocabulary_size + 1)


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by :func:`train_ngram_model`. The folder may have been moved since training."""
    metadata = json.loads(HadoopPath(spark, f"{folder}/{_MANIFEST_FILE}").read_text())
    return NgramModel(**{**metadata, "folder": HadoopPath(spark, folder).uri})


def train_ngram_model(
    docs: DataFrame,
    order: int = 2,
    folder: str | None = None,
    shards: int | None = None,
    passes: int = 1,
) -> NgramModel:
    """Count the n-grams of all rows, including duplicates, and write the unpruned model to a shared ``folder``.

    If ``folder`` is omitted, the model is kept until the application ends. A null or empty text contributes one end
    token. A model trained on empty input contains only the unknown word, so it assigns probability 1 to every text.

    Each task holds the distinct n-grams of one of the ``shards`` in memory and writes them to one file. By default,
    each length gets one shard per ``NGRAMS_PER_SHARD`` distinct n-grams; estimating that costs an extra scan of the
    texts. Lower-order shards are shuffled in ``passes`` passes, each of which frees its disk space for the next.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    folder = folder or new_app_scratch_path(spark, "ngram-model")
    model_dir = HadoopPath(spark, folder)
    model_dir.make_folder()
    texts_df = docs.select(sanitize_text().alias("text"))
    shard_counts = (
        [shards] * order if shards else _compute_shard_counts(texts_df, order)
    )

    packets_df = texts_df.mapInArrow(
        partial(_count_ngrams, order, shard_counts[-1]),
        from_arrow_schema(_OUTPUT_SCHEMA),
    )
    files = [[None] * count for count in shard_counts]
    summaries = np.zeros((order, 7), np.int64)
    stored_bytes = 0
    with scratch_scope(spark):
        for length in range(order, 0, -1):
            write_shard = partial(
                _write_shard,
                model_dir.uri,
                length,
                length == order,
                shard_counts[length - 2],
            )
            num_passes, pass_dfs = (
                1 if length == order else min(passes, shard_counts[length - 1])
            ), []
            for pass_idx in range(num_passes):
                sharded_df = repartition_by_shard(
                    packets_df.select("shard", "records", "packet"),
                    shard_counts[length - 1],
                    pass_idx,
                    num_passes,
                )
                pass_dfs.append(
                    materialise(
                        sharded_df.mapInArrow(
                            write_shard, from_arrow_schema(_OUTPUT_SCHEMA)
                        ),
                        "ngrams",
                    ).frame
                )
            output_df = reduce(DataFrame.union, pass_dfs)
            for row in output_df.where("file IS NOT NULL").drop("packet").collect():
                files[length - 1][row["shard"]] = row["file"]
                summaries[length - 1] += row["summary"]
                stored_bytes += row["file_bytes"]
            packets_df = output_df.where("file IS NULL")

    ones, twos, _, _, vocab_size, num_tokens, total = summaries[0].tolist()
    order_discounts = [list(discounts(summary[:4])) for summary in summaries.tolist()]
    empty_context = [total, ones, twos, vocab_size - ones - twos]
    model = NgramModel(
        model_dir.uri,
        files,
        int(summaries[:, 4].sum()),
        stored_bytes,
        order_discounts,
        num_tokens,
        empty_context,
    )
    HadoopPath(spark, f"{folder}/{_MANIFEST_FILE}").publish_text(
        json.dumps(asdict(model))
    )
    return model


def repartition_by_shard(
    packets_df: DataFrame, shards: int, pass_idx: int, num_passes: int
) -> DataFrame:
    """Select the packets that belong to the given pass and repartition them to one ``shard`` per partition."""
    pass_df = packets_df.where(F.col("shard") % num_passes == pass_idx)
    return pass_df.repartitionById(
        math.ceil(shards / num_passes), F.expr(f"int(shard div {num_passes})")
    )


def estimate_distinct_ngrams(texts_df: DataFrame, order: int) -> list[float]:
    """Estimate the number of distinct n-grams of each length with a k-minimum-values (KMV) sketch."""
    min_keys_df = texts_df.mapInArrow(
        partial(_sketch_min_keys, order), "length long, key double"
    ).distinct()
    ranked_df = min_keys_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length").orderBy("key"))
    )
    kth_min_keys = dict(
        ranked_df.where(F.col("rank") == _SKETCH_SIZE).select("length", "key").collect()
    )
    return [
        _SKETCH_SIZE / kth_min_keys.get(length, 1) for length in range(1, order + 1)
    ]


def _compute_shard_counts(texts_df: DataFrame, order: int) -> list[int]:
    """Return the number of shards for each n-gram length, based on its estimated cardinality.

    Above order 2, the lower-order n-grams that a task emits have few duplicates to merge, so shards must be smaller.
    """
    capacity = NGRAMS_PER_SHARD / (2 if order > 2 else 1)
    return [
        math.ceil(num_ngrams / capacity)
        for num_ngrams in estimate_distinct_ngrams(texts_df, order)
    ]


def _sketch_min_keys(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's smallest distinct keys for each n-gram length, normalised to the unit interval."""
    sketches = dict.fromkeys(range(1, order + 1), np.zeros(0, np.uint64))
    for batch in rebatch_by_bytes(batches):
        tokens = Tokens.of(batch["text"], order)
        for length, min_keys in sketches.items():
            keys = tokens.keys(length)
            candidates = (
                keys[keys < min_keys[-1]] if len(min_keys) == _SKETCH_SIZE else keys
            )
            sketches[length] = np.union1d(min_keys, candidates)[:_SKETCH_SIZE]
    for length, min_keys in sketches.items():
        yield pa.record_batch(
            {"length": np.full(len(min_keys), length), "key": min_keys / 2.0**64}
        )


def _count_ngrams(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams in a partition and yield them as per-shard packets.

    Records are matrices with one column per n-gram: its words followed by its count fields.
    """
    buffer: list[np.ndarray] = []
    for batch in rebatch_by_bytes(batches):
        ngrams = Tokens.of(batch["text"], order).ngrams()
        buffer.append(np.vstack([ngrams, np.ones(ngrams.shape[1], np.uint64)]))
        if sum(chunk.shape[1] for chunk in buffer) >= RECORDS_PER_MERGE:
            yield _build_packets(buffer, order, shards)
            buffer = []
    if buffer:
        yield _build_packets(buffer, order, shards)


def _write_shard(
    folder: str,
    length: int,
    longest: bool,
    shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write one shard, then emit its lower-order records, partitioned into ``shards`` key ranges."""
    record_size = length + (1 if longest else len(COUNT_FIELDS))
    buffer, num_unmerged, shard = [], 0, None
    for row in (row for batch in batches for row in batch.to_pylist()):
        payload = pa.decompress(row["packet"], 8 * record_size * row["records"], "zstd")
        buffer.append(np.frombuffer(payload, np.uint64).reshape(record_size, -1))
        shard = row["shard"]
        num_unmerged = num_unmerged + row["records"]
        if num_unmerged >= RECORDS_PER_MERGE:
            buffer = [sum_by_ngram(buffer, length)[1]]
            num_unmerged = 0
    if shard is None:
        return
    keys, records = sum_by_ngram(buffer, length)
    words, fields = records[:length], records[length:]
    counts = fields[0]
    adjusted = fields[0 if longest else 1]

    downcast_fields = (
        field.astype(np.min_scalar_type(field.max())) for field in fields
    )
    table = pa.record_batch(
        [keys, *downcast_fields], ["key", *COUNT_FIELDS[: len(fields)]]
    )
    file_name = write_batch(folder, f"{length}-grams-{shard:06d}", table)
    summary = [
        *(adjusted == count for count in (1, 2, 3, 4)),
        counts > 0,
        counts,
        adjusted,
    ]
    metadata = {
        "shard": shard,
        "file": file_name,
        "file_bytes": table.nbytes,
        "summary": [int(row.sum()) for row in summary],
    }
    yield pa.RecordBatch.from_pylist([metadata], _OUTPUT_SCHEMA)
    if length > 1:
        yield _build_packets(
            [
                build_suffix_records(words, counts),
                build_context_records(words, adjusted),
            ],
            length - 1,
            shards,
        )


def build_suffix_records(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Aggregate the contributions of distinct n-grams to the raw and adjusted counts of their suffixes.

    An n-gram made up entirely of start tokens occurs only as a context, so its count is 0 and it contributes zeros.
    """
    _, suffixes = sum_by_ngram(
        [np.vstack([words[1:], counts, np.where(words[1] == START, counts, 1)])],
        len(words) - 1,
    )
    return np.pad(suffixes, ((0, 4), (0, 0)))


def build_context_records(words: np.ndarray, adjusted: np.ndarray) -> np.ndarray:
    """Aggregate the contributions of distinct n-grams to the context statistics of their prefixes."""
    context_len = len(words) - 1
    _, contexts = sum_by_ngram(
        [np.vstack([words[:-1], adjusted, adjusted == 1, adjusted == 2, adjusted > 2])],
        context_len,
    )
    return np.insert(contexts, [context_len, context_len], 0, axis=0)


def sum_by_ngram(
    chunks: list[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group records by n-gram and sum their count fields. Return the keys and records, sorted by key."""
    records = np.hstack(chunks)
    keys = hash_ngrams(records[:length])
    sort_idx = np.argsort(keys)
    group_starts = find_run_offsets(keys[sort_idx])[:-1]
    sums = (
        np.add.reduceat(field[sort_idx], group_starts) for field in records[length:]
    )
    return keys[sort_idx[group_starts]], np.vstack(
        [records[:length].take(sort_idx[group_starts], axis=1), *sums]
    )


def _build_packets(
    chunks: list[np.ndarray], length: int, shards: int
) -> pa.RecordBatch:
    keys, records = sum_by_ngram(chunks, length)
    rows = [
        {
            "shard": shard,
            "records": span.stop - span.start,
            "packet": pa.compress(records[:, span].tobytes(), "zstd", asbytes=True),
        }
        for shard, span in split_keys_by_shard(keys, shards)
    ]
    return pa.RecordBatch.from_pylist(rows, _OUTPUT_SCHEMA)
