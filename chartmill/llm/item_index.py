"""Hash index over benchmark windows, built by Spark tasks, stored as sorted arrays and memory-mapped by workers.

Items with the same window size share their CGK walks, so each text is embedded once regardless of benchmark size.
Only the walks and a bounded-size bitmap are shipped with each task. The bitmap is a prefilter that lets most keys skip
the hash table lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_app_scratch_path
from chartmill.cluster.storage import HadoopPath
from chartmill.llm.batches import (
    lookup_sorted,
    flatten_to_bytes,
    hash_to_partition,
    ranges,
    find_run_offsets,
    slices,
)
from chartmill.llm.cgk import CgkWalk, calibrate_walks
from chartmill.llm.corpus import materialise
from chartmill.llm.mapped_files import (
    MemoryMappedFolder,
    split_keys_by_shard,
    write_batch,
)
from chartmill.operators.ranking import with_rank

# Maximum number of items sampled per window size to calibrate the number of walks.
CALIBRATION_ITEMS = 100
ITEM_BYTES_PER_BLOCK = 1 << 15
ENTRIES_PER_SHARD = 4_000_000
# Caps the bitmap at 32 MB.
MAX_BITMAP_BITS = 1 << 28
_BITMAP_BITS_PER_ENTRY = 32
_ENTRIES_PER_ROW = 1_024
_COLLISIONS_PER_STEP = 2_000_000
_ENTRIES_SCHEMA = "keys binary, numbers binary"


@dataclass(frozen=True)
class ItemIndex:
    """Index of numbered items. ``blocks`` store ``items_per_block`` items each; ``shards`` map keys to item numbers."""

    walks: list[CgkWalk]
    bit_map: np.ndarray
    folder: MemoryMappedFolder
    items_per_block: int
    blocks: dict[int, str]
    shards: list[str | None]

    def collisions(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (item number, window start) pairs where the item and the window share a key."""
        candidates = [
            hits
            for walk in self.walks
            for hits in self._likely_keys(walk, data, walk.text_windows(offsets))
        ]
        keys, starts = map(np.concatenate, zip(*candidates, strict=True))
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        starts = starts[sort_idx]
        pairs = np.zeros(0, np.int64)
        for shard, span in split_keys_by_shard(keys, len(self.shards)):
            stored_keys, item_numbers = (
                column.to_numpy()
                for column in self.folder.batch(self.shards[shard]).columns
            )
            matched, match_offsets = lookup_sorted(stored_keys, keys[span])
            counts = (
                np.searchsorted(stored_keys, keys[span][matched], "right")
                - match_offsets
            )
            for chunk in slices(counts, _COLLISIONS_PER_STEP):
                items = item_numbers[
                    ranges(match_offsets[chunk], counts[chunk])
                ].astype(np.int64)
                pairs = np.sort(
                    np.append(
                        pairs,
                        items << 32
                        | np.repeat(starts[span][matched[chunk]], counts[chunk]),
                    )
                )
                pairs = pairs[find_run_offsets(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def items(self, item_numbers: np.ndarray) -> pa.RecordBatch:
        """Look up ``item_id`` and ``text`` by item number. ``item_numbers`` must be non-empty and ascending."""
        blocks, rows = np.divmod(item_numbers, self.items_per_block)
        runs = pairwise(find_run_offsets(blocks).tolist())
        return pa.concat_batches(
            [
                self.folder.batch(self.blocks[blocks[start]]).take(rows[start:stop])
                for start, stop in runs
            ]
        )

    def _likely_keys(
        self, walk: CgkWalk, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keys in walk.keys(data, starts):
            bit_idx = hash_to_partition(keys, 8 * len(self.bit_map))
            hits = np.flatnonzero(
                self.bit_map.take(bit_idx >> 3) >> (bit_idx.astype(np.uint8) & 7) & 1
            )
            yield keys[hits], starts[hits]


def build_item_index(
    items_df: DataFrame, max_edit_rate: float, target_recall: float
) -> ItemIndex | None:
    """Index rows of ``item_id``, ``text`` (non-empty bytes) and window ``size``. Return ``None`` for empty input."""
    spark = items_df.sparkSession
    staged = materialise(items_df, "items", bytes=F.sum(F.length("text")))
    if not staged.count:
        return None
    item_hash = F.xxhash64("item_id", "text")
    ranked_df = staged.frame.withColumn(
        "place", F.row_number().over(Window.partitionBy("size").orderBy(item_hash))
    )
    sample = (
        ranked_df.filter(F.col("place") <= CALIBRATION_ITEMS)
        .selectExpr("substr(text, 1, 3 * size)")
        .collect()
    )
    walks = calibrate_walks(
        sorted(bytes(text) for (text,) in sample), max_edit_rate, target_recall
    )

    index_dir = HadoopPath(spark, new_app_scratch_path(spark, "item-index"))
    index_dir.make_folder()
    uri = index_dir.uri
    items_per_block = math.ceil(
        staged.count * ITEM_BYTES_PER_BLOCK / staged.totals["bytes"]
    )
    numbered_df = with_rank(staged.frame, "rank", item_hash).selectExpr(
        "*", "rank - 1 AS number"
    )
    by_block = numbered_df.groupBy(
        F.expr(f"number div {items_per_block}").alias("block")
    )
    schema = f"number long, file string, {_ENTRIES_SCHEMA}"
    entries = by_block.applyInArrow(
        lambda block: _index_block(uri, walks, block), schema
    )
    entries = materialise(entries, "keys", entries=F.sum(F.length("keys")) / 8)
    block_files = {
        number // items_per_block: file
        for number, file in entries.frame.select("number", "file").distinct().collect()
    }

    shards = math.ceil(entries.totals["entries"] / ENTRIES_PER_SHARD)
    bits_per_shard = 8 * math.ceil(
        min(entries.totals["entries"] * _BITMAP_BITS_PER_ENTRY, MAX_BITMAP_BITS)
        / shards
        / 8
    )
    by_shard = entries.frame.mapInArrow(
        partial(_partition_entries, shards), f"shard long, {_ENTRIES_SCHEMA}"
    ).groupBy("shard")
    schema = "shard long, file string, bits binary"
    shards_df = by_shard.applyInArrow(
        lambda packets: _write_shard(uri, shards, bits_per_shard, packets), schema
    )
    bitmap = np.zeros((shards, bits_per_shard // 8), np.uint8)
    shard_files = [None] * shards
    for shard, file, bits in shards_df.collect():
        shard_files[shard], bitmap[shard] = file, np.frombuffer(bits, np.uint8)
    return ItemIndex(
        walks,
        bitmap.ravel(),
        MemoryMappedFolder(spark, uri),
        items_per_block,
        block_files,
        shard_files,
    )


def _index_block(folder: str, walks: list[CgkWalk], items: pa.Table) -> pa.Table:
    """Write a block of items and return its distinct (key, item number) pairs, sorted by key."""
    (block,) = items.sort_by("number").combine_chunks().to_batches()
    (data, offsets), item_numbers = flatten_to_bytes(block["text"]), block[
        "number"
    ].to_numpy().astype(np.int32)
    sizes = block["size"].to_numpy()
    key_row_pairs = [
        pair
        for walk in walks
        for pair in walk.item_keys(data, offsets, np.flatnonzero(sizes == walk.size))
    ]
    keys, rows = map(np.concatenate, zip(*key_row_pairs, strict=True))
    sort_idx = np.argsort(keys)
    file_name = write_batch(folder, "items", block.select(["item_id", "text"]))
    chunks = np.split(
        sort_idx, range(_ENTRIES_PER_ROW, len(sort_idx), _ENTRIES_PER_ROW)
    )
    entries = (
        {"keys": keys[chunk].tobytes(), "numbers": item_numbers[rows[chunk]].tobytes()}
        for chunk in chunks
    )
    return pa.Table.from_pylist(
        [
            {"number": int(item_numbers[0]), "file": file_name, **entry}
            for entry in entries
        ]
    )


def _partition_entries(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        keys, item_numbers = np.frombuffer(chunk["keys"], np.uint64), np.frombuffer(
            chunk["numbers"], np.int32
        )
        packets = [
            (shard, keys[span].tobytes(), item_numbers[span].tobytes())
            for shard, span in split_keys_by_shard(keys, shards)
        ]
        yield pa.record_batch(
            list(zip(*packets, strict=True)), ["shard", "keys", "numbers"]
        )


def _write_shard(
    folder: str, shards: int, bits_per_shard: int, packets: pa.Table
) -> pa.Table:
    keys = np.frombuffer(b"".join(packets["keys"].to_pylist()), np.uint64)
    item_numbers = np.frombuffer(b"".join(packets["numbers"].to_pylist()), np.int32)
    sort_idx = np.argsort(keys)
    file_name = write_batch(
        folder,
        "keys",
        pa.record_batch({"key": keys[sort_idx], "number": item_numbers[sort_idx]}),
    )
    is_set = np.zeros(bits_per_shard, bool)
    is_set[hash_to_partition(keys, shards * bits_per_shard) % bits_per_shard] = True
    bits = np.packbits(is_set, bitorder="little").tobytes()
    return pa.Table.from_pylist(
        [{"shard": packets["shard"][0].as_py(), "file": file_name, "bits": bits}]
    )
