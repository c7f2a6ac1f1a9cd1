"""Finding benchmark items that have leaked into training documents, unchanged or lightly edited."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.llm.batches import (
    flatten_to_bytes,
    map_text_batches,
    find_run_offsets,
    rebatch_by_bytes,
)
from chartmill.llm.cgk import substring_edit_distance, count_missing_pieces, window_size
from chartmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise,
    sanitize_text,
    join_results,
    words_of,
)
from chartmill.llm.item_index import ItemIndex, build_item_index

_MATCH_COLUMNS = ["item_id", "edits", "item_bytes"]
_MATCH_SCHEMA = ", ".join(
    f"{name} long" for name in (*DOC_KEY_COLUMNS, *_MATCH_COLUMNS)
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.05,
    target_recall: float = 0.95,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``item_id``, ``edits`` and ``item_bytes`` of each item found.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item matches a document if its edit distance to some
    substring is at most ``max_edit_rate`` times the item's length. Both are compared as UTF-8 bytes after lowercasing
    and collapsing whitespace. Every match is verified exactly. A verbatim copy is always found, and a copy with the
    maximum number of edits is found with probability ``target_recall``. Null and blank items never match. There is no
    minimum item length, so filter on ``item_bytes`` if short items could occur by chance. Items with identical text
    all match; items that share an ID are deduplicated to the closest match.

    Documents are searched in a single scan, without a shuffle, regardless of the benchmark size.
    """
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    result_path = new_scratch_path(spark, "contaminated")
    with scratch_scope(spark):
        if index := build_item_index(
            _normalize_benchmark_items(benchmark), max_edit_rate, target_recall
        ):
            matches = texts.mapInArrow(
                partial(_verify_matches, index, max_edit_rate), _MATCH_SCHEMA
            )
        else:
            matches = spark.createDataFrame([], _MATCH_SCHEMA)
        best_matches = matches.groupBy(*DOC_KEY_COLUMNS, "item_id").agg(
            F.min(F.struct(*_MATCH_COLUMNS)).alias("match")
        )
        doc_matches = best_matches.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sort_array(F.collect_list("match")).alias("matches")
        )
        joined = join_results(
            docs, materialise(doc_matches, "contaminated", result_path).frame
        )
    return joined.withColumns(
        {
            "contaminated": F.isnotnull("matches"),
            "matches": F.coalesce("matches", F.array()),
        }
    )


def _normalize_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def normalize_batch(texts: pa.Array) -> list[pa.Array]:
        data, offsets = _normalize_texts(texts)
        items = [item.tobytes() for item in np.split(data, offsets[1:-1])]
        return [
            pa.array(items),
            pa.array([window_size(len(item)) for item in items], pa.int32()),
        ]

    trimmed = benchmark.select(
        F.col("item_id").cast("long"),
        F.array_join(words_of(sanitize_text()), " ").alias("text"),
    )
    distinct_items = trimmed.filter(F.col("text") != "").distinct()
    return distinct_items.withColumns(
        map_text_batches(normalize_batch, F.col("text"), "text binary, size int")
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    normalized = data.copy()
    normalized[(data >= ord("\t")) & (data <= ord("\r"))] = ord(" ")
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (normalized[1:] == ord(" ")) & (normalized[:-1] == ord(" "))
    is_extra_space[offsets] = False
    return normalized[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _verify_matches(
    index: ItemIndex, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each index collision over the span that a copy around its window could cover, merging overlapping spans.

    Items that share a prompt all collide wherever that prompt is quoted. A cheap lower bound on the edit distance
    prunes these false positives without losing any true match.
    """
    for batch in rebatch_by_bytes(batches):
        data, offsets = _normalize_texts(batch["text"])
        item_indices, window_starts = index.collisions(data, offsets)
        if not len(item_indices):
            continue
        unique_indices, item_indices = np.unique(item_indices, return_inverse=True)
        items, rows = (
            index.items(unique_indices),
            np.searchsorted(offsets, window_starts, "right") - 1,
        )
        lengths = (
            pc.binary_length(items["text"]).to_numpy().astype(np.int64)[item_indices]
        )
        padding = np.ceil((1 + rate) * lengths).astype(np.int64)
        starts, ends = np.maximum(window_starts - padding, offsets[rows]), np.minimum(
            window_starts + lengths + padding, offsets[rows + 1]
        )
        run_offsets = find_run_offsets(
            item_indices, rows, np.cumsum(starts > np.roll(ends, 1))
        )
        rows, item_indices, lengths, starts = (
            column[run_offsets[:-1]] for column in (rows, item_indices, lengths, starts)
        )
        ends = ends[run_offsets[1:] - 1]

        edits = count_missing_pieces(
            flatten_to_bytes(items["text"]), item_indices, data, starts, ends
        )
        for i in np.flatnonzero(edits <= rate * lengths):
            edits[i] = substring_edit_distance(
                items["text"][item_indices[i]].as_py(),
                data[starts[i] : ends[i]].tobytes(),
            )
        is_match = edits <= rate * lengths
        matches = [
            items["item_id"].take(item_indices[is_match]),
            edits[is_match],
            lengths[is_match],
        ]
        yield pa.record_batch(
            [*batch.select(DOC_KEY_COLUMNS).take(rows[is_match]).columns, *matches],
            [*DOC_KEY_COLUMNS, *_MATCH_COLUMNS],
        )
