"""Build an unpruned Kneser-Ney model as sharded count tables, using little disk space beyond the tables themselves.

Most n-grams share the same few small counts, so a table is barely larger than its keys.

Each n-gram of length ``order - 1`` is shuffled to its shard together with the preceding and following word. That shard
then has all of its counts, plus those of the highest-order n-grams that extend it, of which there is at most one per
vocabulary word. The two orders with the most n-grams are therefore written from a single shuffle. Each lower order is
aggregated from the records emitted by the order above.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.cluster.scratch import new_app_scratch_path, new_scratch_path
from chartmill.cluster.storage import HadoopPath
from chartmill.llm.batches import sizes_to_offsets, hash_to_partition, rebatch_by_bytes
from chartmill.llm.corpus import materialise
from chartmill.llm.kneser_ney import START, Tokens, discounts, hash_ngrams
from chartmill.llm.language_model import (
    COUNT_FIELDS,
    sum_by_ngram,
    build_context_records,
    estimate_distinct_ngrams,
    build_suffix_records,
)
from chartmill.llm.mapped_files import MemoryMappedFolder, write_batch
from chartmill.llm.packets import (
    iter_rows,
    delta_encode,
    load_packet,
    pack,
    group_indices_by_shard,
    write_packet,
    unpack,
)

# Tables store every count field except the first, which is the raw count.
NUM_COUNT_FIELDS = len(COUNT_FIELDS) - 1
_RECORDS_PER_MERGE = 1 << 19
_NGRAMS_PER_BITMAP_WORD = 8
_SLICE_BYTES = 1 << 18
# Each pass handles this fraction of the previous pass's shard count, leaving disk space for the tables written so far.
_PASS_RATIO = 0.6
# The number of n-grams with an adjusted count of 1 to 4, the number with a nonzero one, and the sum of adjusted counts.
_SUMMARY_FIELDS = ("ones", "twos", "threes", "fours", "ngrams", "total")
_PACKET_SCHEMA = pa.schema({"shard": pa.int32(), "packet": pa.binary()})
_SHARD_OUTPUT_SCHEMA = pa.schema(
    [
        *_PACKET_SCHEMA,
        ("file", pa.string()),
        ("screen", pa.string()),
        ("summary", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class ShardLayout:
    """The shard ID range for each n-gram length, the table and screen folders, and the screens' size limits.

    Highest-order n-grams are partitioned by their context's key, if they have a context, and all others by their own
    key. A screen is a prefilter that is a fraction of its shard's size: it holds the keys and counts of the most
    frequent n-grams, and a Bloom filter over all keys in the shard.
    """

    order: int
    shards: list[range]
    folder: str
    screens: str
    hot_ngrams: int
    bit_map_words: int

    def shards_of(self, keys: np.ndarray, length: int) -> np.ndarray:
        shards = self.shards[length - 1]
        return (shards.start + hash_to_partition(keys, len(shards))).astype(np.int32)

    def locate(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and shard ID of the n-gram ending at each stream position, concatenated by n-gram length."""
        keys = [tokens.keys(length) for length in range(1, self.order + 1)]
        shard_ids = [
            self.shards_of(ngram_keys, length)
            for length, ngram_keys in enumerate(keys[: len(self.shards)], 1)
        ]
        if self.order > 1:
            shard_ids.append(np.roll(shard_ids[-1], 1))
        return np.concatenate(keys), np.concatenate(shard_ids)


@dataclass(frozen=True)
class MemoryMappedShards:
    """One file per non-empty shard, which any task can memory-map."""

    folder: MemoryMappedFolder
    count: int
    files: dict[int, str]

    def batch(self, shard: int) -> pa.RecordBatch:
        return self.folder.batch(self.files[shard])


@dataclass(frozen=True)
class SmoothingParams:
    """The Kneser-Ney discounts for each n-gram length, and the counts for the empty context."""

    discounts: list[tuple[float, ...]]
    empty_context: list[int]

    def probabilities(
        self,
        counts: np.ndarray,
        column_indices: list[np.ndarray],
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the smoothed probabilities of the tokens at ``positions``.

        For each n-gram length, ``column_indices`` maps each position to its column in ``counts``.
        """
        probs = np.full(len(positions), 1 / (sum(self.empty_context[1:]) + 1))
        for context_len, order_discounts in enumerate(self.discounts):
            total, *extension_counts = (
                counts[1:].take(column_indices[context_len - 1][positions - 1], axis=1)
                if context_len
                else self.empty_context
            )
            backoff_mass = sum(
                discount * count
                for discount, count in zip(
                    order_discounts, extension_counts, strict=True
                )
            )
            adjusted = counts[0].take(column_indices[context_len][positions])
            discounted = adjusted - np.array([0.0, *order_discounts]).take(
                adjusted, mode="clip"
            )
            probs = np.where(
                total > 0,
                (discounted + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
        return probs


@dataclass(frozen=True)
class NgramTables:
    """A complete model. ``files`` has one row per non-empty ``shard``, with the name of its table ``file``."""

    layout: ShardLayout
    files: DataFrame
    screens: MemoryMappedShards
    estimator: SmoothingParams


def plan_shard_layout(
    texts_df: DataFrame,
    order: int,
    path: str,
    ngrams_per_shard: int,
    hot_ngrams: int,
    bitmap_words: int,
) -> ShardLayout:
    """Plan enough shards under ``path`` to hold the n-grams of every non-null ``text``.

    Across all shards, the screens hold ``hot_ngrams`` n-grams and one bitmap byte per n-gram, up to ``bitmap_words``.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    ngram_counts = estimate_distinct_ngrams(texts_df.select("text"), order)
    # Lower-order n-grams have wider records, so they count double.
    loads = [*(2 * count for count in ngram_counts[:-2]), sum(ngram_counts[-2:])]
    offsets = sizes_to_offsets(
        [int(load) // ngrams_per_shard + 1 for load in loads]
    ).tolist()
    tables_folder = HadoopPath(texts_df.sparkSession, path)
    tables_folder.make_folder()
    screens_uri = _create_mmap_folder(texts_df.sparkSession, f"{path}/screens")
    return ShardLayout(
        order,
        [range(*bounds) for bounds in pairwise(offsets)],
        tables_folder.uri,
        screens_uri,
        hot_ngrams,
        bitmap_words,
    )


def write_long_ngrams(
    texts_df: DataFrame, layout: ShardLayout, path: str, max_passes: int
) -> DataFrame:
    """Write the highest-order tables and, under ``path``, the input rows for :func:`write_lower_order_tables`.

    The n-grams are shuffled in at most ``max_passes`` passes, each of which frees its disk space for the next.
    """
    shards, pass_dfs = layout.shards[-1], []
    cumulative_weights = np.cumsum([0, *_PASS_RATIO ** np.arange(max_passes)])
    for start, stop in pairwise(
        np.unique(
            np.rint(cumulative_weights / cumulative_weights[-1] * len(shards)).astype(
                int
            )
        ).tolist()
    ):
        pass_shards = shards[start:stop]
        packets_df = texts_df.select("text").mapInArrow(
            partial(_count_ngrams, layout, pass_shards),
            from_arrow_schema(_PACKET_SCHEMA),
        )
        pass_dfs.append(
            _write_shards(
                packets_df,
                layout,
                len(layout.shards),
                pass_shards,
                f"{path}/from-{start}",
            )
        )
    return reduce(DataFrame.union, pass_dfs)


def write_lower_order_tables(
    long_ngrams_df: DataFrame, layout: ShardLayout, path: str
) -> NgramTables:
    """Write the lower-order tables, and a manifest of all tables at ``path``."""
    spark = long_ngrams_df.sparkSession
    level_dfs = [long_ngrams_df]
    for length in range(len(layout.shards) - 1, 0, -1):
        packets_df = level_dfs[-1].where("file IS NULL").select(*_PACKET_SCHEMA.names)
        level_dfs.append(
            _write_shards(
                packets_df,
                layout,
                length,
                layout.shards[length - 1],
                new_scratch_path(spark, "ngrams"),
            )
        )
    metadata_df = (
        reduce(DataFrame.union, level_dfs).where("file IS NOT NULL").drop("packet")
    )
    manifest_df = materialise(metadata_df.repartition(1), "files", path).frame
    summaries, screen_files = (
        np.zeros((layout.order, len(_SUMMARY_FIELDS)), np.int64),
        {},
    )
    for shard, screen_file, summary in manifest_df.drop("file").collect():
        screen_files[shard] = screen_file
        summaries += np.reshape(summary, summaries.shape)
    ones, twos, _, _, vocab_size, total = summaries[0].tolist()
    discounts_by_order = [discounts(summary[:4]) for summary in summaries.tolist()]
    smoothing = SmoothingParams(
        discounts_by_order, [total, ones, twos, vocab_size - ones - twos]
    )
    screens = MemoryMappedShards(
        MemoryMappedFolder(spark, layout.screens), layout.shards[-1].stop, screen_files
    )
    return NgramTables(layout, manifest_df.select("shard", "file"), screens, smoothing)


def load_table(folder: str, file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted keys, each key's column index in the count matrix, and the count matrix."""
    key_deltas, column_indices, counts = unpack(load_packet(folder, file))
    return (
        key_deltas.cumsum(),
        column_indices.view(np.int64),
        counts.reshape(NUM_COUNT_FIELDS, -1),
    )


def compute_bitmap_positions(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bitmap word index and bit mask. The high bits, which select the shard, are ignored."""
    return hash_to_partition(keys << 20, num_words), (np.uint64(1) << (keys & 63)) | (
        np.uint64(1) << ((keys >> 6) & 63)
    )


def _create_mmap_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for memory-mapped files, at ``path`` if it is locally mounted, and return its URI.

    Otherwise use application scratch space, because a folder that Spark has to copy must exist until the application ends.
    """
    folder = HadoopPath(spark, path)
    if not folder.uri.startswith("file:"):
        folder = HadoopPath(spark, new_app_scratch_path(spark, "mapped"))
    folder.make_folder()
    return folder.uri


def _write_shards(
    packets_df: DataFrame, layout: ShardLayout, length: int, due: range, path: str
) -> DataFrame:
    partitioned_df = packets_df.repartitionById(len(due), F.col("shard") - due.start)
    output_df = partitioned_df.mapInArrow(
        partial(_write_shard, layout, length), from_arrow_schema(_SHARD_OUTPUT_SCHEMA)
    )
    return materialise(output_df, "ngrams", path).frame


def _count_ngrams(
    layout: ShardLayout, due: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packets of pre-aggregated n-gram records for the shards in ``due``.

    Records are matrices with one column per n-gram: its words, between its two neighbours if any, then its count.
    """
    length, margin, buffered = len(layout.shards), int(layout.order > 1), []
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        tokens = Tokens.of(batch["text"], layout.order)
        # Include each text's start tokens, which form its first context.
        end_positions = (
            np.append(tokens.places, tokens.places[tokens.bounds[:-1]] - 1)
            if margin
            else tokens.places
        )
        shard_ids = layout.shards_of(tokens.keys(length)[end_positions], length)
        end_positions = end_positions[(due.start <= shard_ids) & (shard_ids < due.stop)]
        words = tokens.stream.take(
            end_positions + np.arange(1 - length - margin, 1 + margin)[:, None],
            mode="wrap",
        )
        buffered.append(np.vstack([words, np.ones(len(end_positions), np.uint64)]))
        if sum(chunk.shape[1] for chunk in buffered) >= _RECORDS_PER_MERGE:
            yield pa.RecordBatch.from_pylist(
                _build_packets(layout, buffered, length, margin), _PACKET_SCHEMA
            )
            buffered = []
    if buffered:
        yield pa.RecordBatch.from_pylist(
            _build_packets(layout, buffered, length, margin), _PACKET_SCHEMA
        )


def _build_packets(
    layout: ShardLayout, chunks: list[np.ndarray], length: int, margin: int = 0
) -> list[dict]:
    num_words = length + 2 * margin
    _, records = sum_by_ngram(chunks, num_words)
    shard_groups = group_indices_by_shard(
        layout.shards_of(hash_ngrams(records[margin : margin + length]), length)
    )
    return [
        {
            "shard": shard,
            "packet": _pack_records(records.take(indices, axis=1), num_words),
        }
        for shard, indices in shard_groups
    ]


def _pack_records(records: np.ndarray, length: int) -> bytes:
    """Serialize records, dictionary-encoding the word hashes because hashes don't compress."""
    encoded_words = pa.array(records[:length].ravel()).dictionary_encode()
    return pack(
        encoded_words.dictionary.to_numpy(),
        encoded_words.indices.to_numpy(),
        *records[length:],
    )


def _unpack_records(packet: bytes) -> np.ndarray:
    vocabulary, word_indices, *fields = unpack(packet)
    return np.vstack(
        [
            vocabulary.take(word_indices.view(np.int64)).reshape(-1, len(fields[0])),
            *fields,
        ]
    )


class _CountAccumulator:
    """Incrementally sums records by n-gram, using memory proportional to the number of distinct n-grams."""

    def __init__(self, length: int):
        self._length = length
        self._held = []
        self._unmerged = 0

    def add(self, records: np.ndarray) -> None:
        self._held.append(records)
        self._unmerged += records.shape[1]
        if self._unmerged >= max(_RECORDS_PER_MERGE, self._held[0].shape[1]):
            self._held = [self.drain()[1]]

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        buffered, self._held, self._unmerged = self._held, [], 0
        return sum_by_ngram(buffered, self._length)


def _write_shard(
    layout: ShardLayout, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard, then yield its metadata row and the packets for the shards of the next lower order."""
    ngram_acc = _CountAccumulator(length)
    highest_order_acc = _CountAccumulator(length + 1)
    left_extension_acc = _CountAccumulator(length + 1)
    has_highest_order = length == layout.order - 1
    shard = None
    for row in iter_rows(batches):
        shard = row["shard"]
        records = _unpack_records(row["packet"])
        if has_highest_order:
            # No n-gram ends in a start token.
            highest_order_acc.add(records[1:].compress(records[-2] != START, axis=1))
            left_extension_acc.add(
                np.delete(records, -2, axis=0).compress(records[-3] != START, axis=1)
            )
        elif length == layout.order:
            ngram_acc.add(np.vstack([records, _pad_extension_counts(records[-1])]))
        else:
            ngram_acc.add(records)
    if shard is None:
        return
    entries = {}
    if has_highest_order:
        _, records = left_extension_acc.drain()
        ngram_acc.add(build_suffix_records(records[:-1], records[-1]))
        keys, records = highest_order_acc.drain()
        ngram_acc.add(build_context_records(records[:-1], records[-1]))
        entries[length + 1] = keys, _pad_extension_counts(_downcast(records[-1]))
    keys, records = ngram_acc.drain()
    entries[length] = keys, _downcast(records[-NUM_COUNT_FIELDS:])
    yield pa.RecordBatch.from_pylist(
        [_write_table(layout, shard, entries)], _SHARD_OUTPUT_SCHEMA
    )
    if length > 1:
        words = records[:length]
        counts = records[length]
        adjusted = records[length + 1]
        lower_order_records = [
            build_suffix_records(words, counts),
            build_context_records(words, adjusted),
        ]
        yield pa.RecordBatch.from_pylist(
            _build_packets(layout, lower_order_records, length - 1),
            _SHARD_OUTPUT_SCHEMA,
        )


def _pad_extension_counts(adjusted: np.ndarray) -> np.ndarray:
    return np.pad(adjusted[None], ((0, NUM_COUNT_FIELDS - 1), (0, 0)))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _write_table(
    layout: ShardLayout, shard: int, entries: dict[int, tuple[np.ndarray, np.ndarray]]
) -> dict:
    """Write the keys and counts of each n-gram length as one table and its screen, deduplicating count columns."""
    summary = np.zeros((layout.order, len(_SUMMARY_FIELDS)), np.int64)
    for length, (_, (adjusted, *_)) in entries.items():
        terms = (*(adjusted == count for count in (1, 2, 3, 4)), adjusted > 0, adjusted)
        summary[length - 1] = [int(row.sum()) for row in terms]
    keys, counts = map(np.hstack, zip(*entries.values(), strict=True))
    binary_type = pa.binary(NUM_COUNT_FIELDS * counts.itemsize)
    buffers = [None, pa.py_buffer(counts.T.tobytes())]
    encoded = pa.Array.from_buffers(binary_type, len(keys), buffers).dictionary_encode()
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    column_indices = encoded.indices.to_numpy()[sort_order]
    distinct_counts = (
        np.frombuffer(b"".join(encoded.dictionary.to_pylist()), counts.dtype)
        .reshape(-1, NUM_COUNT_FIELDS)
        .T
    )

    max_hot_ngrams = math.ceil(
        layout.hot_ngrams / len(layout.shards) / len(layout.shards[min(entries) - 1])
    )
    hot_indices = np.sort(
        np.argsort(distinct_counts.max(axis=0)[column_indices], kind="stable")[::-1][
            :max_hot_ngrams
        ]
    )
    bitmap_words = min(
        len(keys) // _NGRAMS_PER_BITMAP_WORD + 1,
        math.ceil(layout.bit_map_words / layout.shards[-1].stop),
    )
    bitmap = np.zeros(bitmap_words, np.uint64)
    np.bitwise_or.at(bitmap, *compute_bitmap_positions(keys, bitmap_words))
    screen = {
        "hot_keys": [keys[hot_indices]],
        "hot_counts": [distinct_counts[:, column_indices[hot_indices]].ravel()],
        "bit_map": [bitmap],
    }
    return {
        "shard": shard,
        "file": write_packet(
            layout.folder,
            f"table-{shard:06d}",
            pack(delta_encode(keys), column_indices, distinct_counts.ravel()),
        ),
        "screen": write_batch(
            layout.screens, f"screen-{shard:06d}", pa.record_batch(screen)
        ),
        "summary": summary.ravel().tolist(),
    }
