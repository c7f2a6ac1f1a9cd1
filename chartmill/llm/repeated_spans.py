"""Exact substring deduplication: remove spans that occur earlier in the corpus, using suffix sorting.

A window is a substring of the minimum length at some position in a text. Its anchor (minimizer) is its substring with
the lowest hash, so equal windows have equal anchors. A piece is a span of text whose windows share one anchor. Grouping
by anchor partitions the corpus-wide suffix sort into small independent sorts without losing a match:

1. Identical texts are deduplicated and only the earliest is searched. Later copies are duplicates in full.
2. Only the anchors are shuffled at first. A piece with a unique anchor cannot contain a duplicate, so only the
   remaining pieces are extracted.
3. A skewed (crowded) anchor would overload a task, so its pieces are deduplicated before the shuffle, keeping the
   earliest. If too many remain, the anchor is extended until its groups are small.
4. Each task builds the Burrows-Wheeler transform (BWT) of its groups. Rows that share a window-length prefix are equal
   windows, and the earliest of them is the first occurrence.
5. Any candidate window from step 2 that is not a first occurrence is a duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.cluster.skew import skew_join
from chartmill.cluster.storage import HadoopPath, to_arrow_uri
from chartmill.functions.arrays import let
from chartmill.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sliding_uint64_view,
    flatten_to_bytes,
    mix64,
    ranges,
    find_run_offsets,
    rebatch_by_bytes,
    rebatch_by_group,
)
from chartmill.llm.bwt import MAX_PREFIX, build_transform
from chartmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise,
    sanitize_text,
    join_results,
)

CROWDED_ABOVE = 64
MAX_PIECES_PER_ANCHOR = 2_000
PIECES_PER_COLLECTION = 20_000
_SLICE_BYTES = 1 << 18
_SPLIT_FACTOR = 8
_BANDS = 4
# In the BWT input, a core is encoded as _MARK (a byte never found in UTF-8) and its id in _DIGITS base-_MARK digits.
_MARK, _DIGITS = 254, 3
_RUN_COLUMNS = ["id", "variant", "start", "stop"]
_RUN_SCHEMA = "id long, variant long, start long, stop long"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``removed_spans`` (maximal ``start`` to ``stop`` UTF-8 byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts in a document with a smaller
    id, or earlier in the same document. The two occurrences may overlap but never cross document boundaries.
    Substrings are compared byte for byte on the original input. Null and short texts have nothing removed. Duplicate
    rows count as one document and don't match each other. A span boundary may fall inside a multi-byte character, so
    apply ``make_valid_utf8`` to ``kept_bytes`` to get text.
    """
    if not 1 <= min_bytes <= MAX_PREFIX:
        raise ValueError(
            f"The minimum length must be between 1 and {MAX_PREFIX} bytes."
        )
    spark = docs.sparkSession
    grouped_by_text = docs.select(
        *key_columns(), sanitize_text().alias("text")
    ).groupBy("variant", "text")
    result_path = new_scratch_path(spark, "repeated-spans")
    with scratch_scope(spark):
        texts_df = materialise(
            grouped_by_text.agg(F.min("id").alias("id")), "distinct-texts"
        ).frame
        unique_pieces_df = materialise(
            _find_unique_anchor_pieces(texts_df, min_bytes), "lone-pieces"
        ).frame
        split_schema = f"{_RUN_SCHEMA}, anchor long, lead long, piece binary"
        lazy_split_df = texts_df.join(
            unique_pieces_df, DOC_KEY_COLUMNS, "left"
        ).mapInArrow(partial(_split_into_pieces, min_bytes), split_schema)
        split_df = materialise(lazy_split_df, "pieces").frame
        pieces_df = _split_skewed_groups(
            split_df.filter("anchor IS NOT NULL").drop("stop"), min_bytes
        )

        scratch_dir = HadoopPath(spark, new_scratch_path(spark, "transforms"))
        scratch_dir.make_folder()
        find_first_runs = partial(
            _find_first_occurrences, min_bytes, to_arrow_uri(scratch_dir.uri)
        )
        first_runs_df = (
            pieces_df.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(find_first_runs, _RUN_SCHEMA)
        )
        removed_df = _compute_removed_spans(
            split_df.filter("anchor IS NULL").select(*_RUN_COLUMNS),
            first_runs_df,
            min_bytes,
        )
        searched_df = texts_df.join(removed_df, DOC_KEY_COLUMNS, "left").selectExpr(
            *DOC_KEY_COLUMNS, "coalesce(removed_spans, array()) AS removed_spans"
        )
        spans_df = materialise(searched_df, "spans", result_path).frame
    annotated_df = join_results(docs, spans_df).withColumn(
        "removed_spans", F.coalesce("removed_spans", _full_text_span(min_bytes))
    )
    return annotated_df.withColumn(
        "kept_bytes", let(sanitize_text().cast("binary"), _bytes_outside_spans)
    )


@dataclass(frozen=True)
class _PieceBatch:
    """Per-piece arrays for a batch: row, index within the row, range of window starts, anchor hash, anchor offset."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _PieceBatch:
        data, offsets = flatten_to_bytes(texts)
        if len(data) < window:
            return cls(*np.zeros((6, 0), np.int64))
        hashes = _substring_hashes(data, _anchor_length(window))
        sort_keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchor_positions = _sliding_minimum(
            sort_keys, window - _anchor_length(window) + 1
        ).astype(np.uint32)
        split_points = np.sort(
            np.concatenate([find_run_offsets(anchor_positions), offsets]), kind="stable"
        )
        rows = np.searchsorted(offsets[:-1], split_points[:-1], "right") - 1
        stops = np.minimum(split_points[1:], offsets[rows + 1] - window + 1)
        is_nonempty = split_points[:-1] < stops
        rows = rows[is_nonempty]
        starts = split_points[:-1][is_nonempty]
        stops = stops[is_nonempty]
        piece_indices = np.arange(len(rows)) - np.searchsorted(rows, rows)
        anchors = hashes[anchor_positions[starts]].view(np.int64)
        return cls(
            rows,
            piece_indices,
            starts - offsets[rows],
            stops - offsets[rows],
            anchors,
            anchor_positions[starts] - starts,
        )


def _anchor_length(window: int) -> int:
    """Return the anchor length. Longer anchors repeat less often by chance but split a text into more pieces."""
    return math.ceil(0.4 * window)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    chunks = mix64(sliding_uint64_view(data) << np.uint64(8 * max(8 - length, 0)))
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes += chunks[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_unique_anchor_pieces(texts_df: DataFrame, window: int) -> DataFrame:
    """Return, per document, a sparse bitset of the indices of pieces whose anchor is unique in the corpus."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
            pieces = _PieceBatch.of(batch["text"], window)
            doc_keys = batch.select(DOC_KEY_COLUMNS).take(pieces.rows)
            yield pa.record_batch(
                [*doc_keys.columns, pieces.numbers, pieces.anchors],
                [*DOC_KEY_COLUMNS, "number", "anchor"],
            )

    return (
        texts_df.mapInArrow(
            extract_anchors, "id long, variant long, number long, anchor long"
        )
        .groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("count"),
            *(F.max(name).alias(name) for name in (*DOC_KEY_COLUMNS, "number")),
        )
        .filter("count = 1")
        .groupBy(*DOC_KEY_COLUMNS, F.shiftright("number", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number & 63)))").alias("bits"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("word", "bits")).alias("lone"))
    )


def _split_into_pieces(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of row: runs of candidate duplicate windows (null anchor), and the pieces that contain them."""
    column_names = [*_RUN_COLUMNS, "anchor", "lead", "piece"]
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        pieces = _PieceBatch.of(batch["text"], window)
        is_candidate = np.ones(len(pieces.rows), bool)
        unique_rows, unique_indices = _decode_bitsets(batch["lone"])
        is_candidate[np.searchsorted(pieces.rows, unique_rows) + unique_indices] = False
        rows, starts, stops = (
            pieces.rows[is_candidate],
            pieces.starts[is_candidate],
            pieces.stops[is_candidate],
        )
        runs = _merge_adjacent_runs(batch, rows, starts, stops)
        null_columns = [
            pa.nulls(runs.num_rows, dtype)
            for dtype in (pa.int64(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch([*runs.columns, *null_columns], column_names)

        # If a single text skews an anchor (e.g. a run of one letter), deduplicate that anchor's pieces within the text.
        _, group_ids, group_sizes = np.unique(
            pieces.anchors[is_candidate] ^ rows, return_inverse=True, return_counts=True
        )
        columns = (
            values.tolist()
            for values in (rows, starts, stops, group_sizes[group_ids] > CROWDED_ABOVE)
        )
        texts, first_index_by_key = (
            batch["text"].cast(pa.large_binary()).to_pylist(),
            {},
        )
        for index, (row, start, stop, is_skewed) in enumerate(
            zip(*columns, strict=True)
        ):
            first_index_by_key.setdefault(
                (
                    row,
                    None if is_skewed else start,
                    texts[row][start : stop + window - 1],
                ),
                index,
            )
        kept_indices = np.flatnonzero(is_candidate)[list(first_index_by_key.values())]
        metadata_columns = (
            values[kept_indices]
            for values in (pieces.starts, pieces.stops, pieces.anchors, pieces.leads)
        )
        contents = pa.array(
            [content for _, _, content in first_index_by_key], pa.binary()
        )
        yield pa.record_batch(
            [
                *batch.select(DOC_KEY_COLUMNS).take(pieces.rows[kept_indices]).columns,
                *metadata_columns,
                contents,
            ],
            column_names,
        )


def _decode_bitsets(bitsets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    word_indices, bits = (field.to_numpy() for field in bitsets.flatten().flatten())
    rows = np.repeat(np.arange(len(bitsets)), bitsets.value_lengths().fill_null(0))
    entries, bit_positions = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    return rows[entries], 64 * word_indices[entries] + bit_positions


def _merge_adjacent_runs(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent ranges within each row of ``batch``. The ranges must be sorted."""
    cumulative_gaps = stops - np.cumsum(stops - starts)
    run_offsets = find_run_offsets(rows, cumulative_gaps)
    doc_keys = batch.select(DOC_KEY_COLUMNS).take(rows[run_offsets[:-1]])
    return pa.record_batch(
        [*doc_keys.columns, starts[run_offsets[:-1]], stops[run_offsets[1:] - 1]],
        _RUN_COLUMNS,
    )


def _split_skewed_groups(pieces_df: DataFrame, window: int) -> DataFrame:
    """Deduplicate the pieces of skewed anchors and re-key them until no anchor exceeds ``MAX_PIECES_PER_ANCHOR``.

    The loop always terminates: an anchor that has grown to the whole window has only one distinct piece.
    """
    band_width = window - _anchor_length(window) + 1
    balanced_df, skewed_df = _split_by_group_size(pieces_df, CROWDED_ABOVE)
    while skewed_df is not None:
        earliest_df = skewed_df.groupBy("anchor", "lead", "piece").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("place")
        )
        distinct_df = materialise(
            earliest_df.select("anchor", "lead", "piece", "place.*"), "distinct-pieces"
        ).frame
        small_df, large_df = (
            _split_by_group_size(distinct_df, MAX_PIECES_PER_ANCHOR)
            if band_width > 1
            else (distinct_df, None)
        )
        band_width = math.ceil(band_width / _SPLIT_FACTOR)
        balanced_df = balanced_df.unionByName(small_df)
        skewed_df = (
            None
            if large_df is None
            else _split_into_bands(large_df, window, band_width)
        )
    return balanced_df


def _split_by_group_size(
    pieces_df: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pieces in anchor groups of at most ``max_size`` rows, and the rest (``None`` if there are none)."""
    skewed_anchors = materialise(
        pieces_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_size)
        .select("anchor"),
        "crowded",
    )
    if not skewed_anchors.count:
        return pieces_df, None
    join_skewed_anchors = partial(
        skew_join,
        pieces_df,
        skewed_anchors.frame,
        ["anchor"],
        [*DOC_KEY_COLUMNS, "start"],
    )
    return join_skewed_anchors("left_anti"), join_skewed_anchors("left_semi")


def _split_into_bands(pieces_df: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split pieces into bands by how far their windows start before the anchor.

    The substring shared by all windows in a band becomes its new anchor.
    """
    bands = F.expr(
        f"sequence((lead - length(piece) + {window}) div {band_width}, lead div {band_width})"
    )
    piece = F.col("piece")
    last_in_band = (F.col("lead") - F.col("band") * band_width).cast("int")
    first = F.greatest(last_in_band - band_width + 1, F.lit(0))
    last = F.least(last_in_band, F.length(piece) - window)
    return pieces_df.withColumn("band", F.explode(bands)).select(
        F.xxhash64(
            "anchor",
            "band",
            F.substring(piece, last_in_band + 1, F.lit(window - band_width + 1)),
        ).alias("anchor"),
        (F.col("lead") - first).alias("lead"),
        F.substring(piece, first + 1, last - first + window).alias("piece"),
        *DOC_KEY_COLUMNS,
        (F.col("start") + first).alias("start"),
    )


def _find_first_occurrences(
    window: int, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows with no earlier occurrence. Single-piece groups have nothing to compare and skip the sort."""
    for batch in rebatch_by_group(batches, "anchor", PIECES_PER_COLLECTION):
        group_sizes = np.diff(find_run_offsets(batch["anchor"].to_numpy()))
        is_singleton = np.repeat(group_sizes == 1, group_sizes)
        singletons = batch.filter(is_singleton)
        stops = (
            singletons["start"].to_numpy()
            + np.diff(flatten_to_bytes(singletons["piece"])[1])
            - window
            + 1
        )
        yield singletons.select(_RUN_COLUMNS[:3]).append_column("stop", pa.array(stops))
        if not is_singleton.all():
            sorted_pieces = batch.filter(~is_singleton).sort_by(
                [(name, "ascending") for name in DOC_KEY_COLUMNS]
            )
            yield _find_earliest_windows(sorted_pieces, window, folder)


def _find_earliest_windows(
    pieces: pa.RecordBatch, window: int, folder: str
) -> pa.RecordBatch:
    data, offsets, window_lengths = _dictionary_encode_cores(pieces, window)
    transform = build_transform(data, offsets, folder)
    windows_per_string = np.diff(offsets) - window_lengths + 1
    suffix_rows = transform.suffix_rows(windows_per_string)
    is_class_start = np.ones(len(transform.prefixes), bool)
    is_class_start[suffix_rows] = transform.prefixes[suffix_rows] < np.repeat(
        window_lengths, windows_per_string
    )
    class_ids = np.cumsum(is_class_start, dtype=np.int32)[suffix_rows]
    windows_per_piece = np.diff(flatten_to_bytes(pieces["piece"])[1]) - window + 1

    pieces_per_doc = np.diff(
        find_run_offsets(*(pieces[name].to_numpy() for name in DOC_KEY_COLUMNS))
    )
    doc_indices = np.repeat(np.arange(len(pieces_per_doc)), pieces_per_doc)
    rows = np.repeat(np.arange(len(windows_per_piece)), windows_per_piece)
    starts = ranges(pieces["start"].to_numpy(), windows_per_piece)
    positions = (doc_indices[rows] << 32) | starts
    min_positions = np.full(class_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, class_ids, positions)
    is_first = positions == min_positions[class_ids]
    return _merge_adjacent_runs(
        pieces, rows[is_first], starts[is_first], starts[is_first] + 1
    )


def _dictionary_encode_cores(
    pieces: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shortened strings holding the pieces' windows in order, their offsets, and the window length in each.

    The cost of the BWT is quadratic in string length, so pieces are split into bands by how far their windows start
    before the anchor. The core of a group's band is the substring covered by all of its windows. It is replaced by a
    marker byte and a dictionary id, which preserves equality between windows.
    """
    (data, offsets), leads, anchor_length = (
        flatten_to_bytes(pieces["piece"]),
        pieces["lead"].to_numpy(),
        _anchor_length(window),
    )
    if anchor_length <= 1 + _DIGITS:
        return data, offsets, np.full(len(leads), window)
    band_width = math.ceil((window - anchor_length + 1) / _BANDS)
    band_edges = band_width * np.arange(_BANDS)[::-1]
    first_leads = np.minimum(leads[:, None], band_edges + band_width - 1)
    last_leads = np.maximum((leads - np.diff(offsets) + window)[:, None], band_edges)
    rows, bands = np.nonzero(last_leads <= first_leads)
    first_leads, last_leads, anchor_positions = (
        first_leads[rows, bands],
        last_leads[rows, bands],
        (offsets[:-1] + leads)[rows],
    )

    group_ids = (
        pieces["anchor"].dictionary_encode().indices.to_numpy()[rows] * _BANDS + bands
    )
    core_before, core_after = (
        _group_minima(extent, group_ids)
        for extent in (last_leads, window - first_leads)
    )
    core_ids = _factorize_substrings(
        data, anchor_positions - core_before, core_before + core_after
    )
    head_sizes = first_leads - core_before + 1 + _DIGITS
    tail_sizes = window - last_leads - core_after
    starts = np.column_stack(
        [anchor_positions - first_leads, anchor_positions + core_after]
    )
    sizes = np.column_stack([head_sizes, tail_sizes])
    encoded = data[ranges(starts.ravel(), sizes.ravel())]
    offsets = sizes_to_offsets(head_sizes + tail_sizes)
    marker_positions = offsets[:-1] + first_leads - core_before
    encoded[marker_positions] = _MARK
    encoded[marker_positions[:, None] + 1 + np.arange(_DIGITS)] = (
        core_ids[:, None] // _MARK ** np.arange(_DIGITS) % _MARK
    )
    return encoded, offsets, window - core_before - core_after + 1 + _DIGITS


def _group_minima(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    minima = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]


def _factorize_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return an integer id per UTF-8 substring. Two ids are equal if and only if their substrings are equal."""
    width = int(sizes.max())
    padded = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        starts
    ]
    padded[np.arange(width) >= sizes[:, None]] = _MARK
    substrings = pa.Array.from_buffers(
        pa.binary(width), len(starts), [None, pa.py_buffer(padded.tobytes())]
    )
    return substrings.dictionary_encode().indices.to_numpy()


def _compute_removed_spans(
    candidate_runs_df: DataFrame, first_runs_df: DataFrame, window: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences.

    Runs of first occurrences lie inside candidate runs and don't overlap, so the sorted endpoints of all of a
    document's runs alternate between the start and the stop of a run of duplicates.
    """

    def endpoints_to_spans(endpoints: pa.Array) -> pa.Array:
        rows = np.repeat(
            np.arange(len(endpoints)), endpoints.value_lengths().to_numpy() // 2
        )
        starts, stops = endpoints.flatten().to_numpy().reshape(-1, 2).T
        is_nonempty = starts < stops
        rows = rows[is_nonempty]
        starts = starts[is_nonempty]
        stops = stops[is_nonempty] + window - 1
        run_offsets = find_run_offsets(rows, np.cumsum(starts > np.roll(stops, 1)))
        merged = pa.StructArray.from_arrays(
            [starts[run_offsets[:-1]], stops[run_offsets[1:] - 1]], ["start", "stop"]
        )
        list_offsets = np.searchsorted(
            rows[run_offsets[:-1]], np.arange(len(endpoints) + 1)
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), merged)

    sorted_endpoints = F.sort_array(F.flatten(F.collect_list(F.array("start", "stop"))))
    endpoints_df = (
        candidate_runs_df.unionByName(first_runs_df)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_endpoints.alias("ends"))
    )
    spans_udf = F.arrow_udf(
        endpoints_to_spans, "array<struct<start: long, stop: long>>"
    )
    return endpoints_df.select(
        *DOC_KEY_COLUMNS, spans_udf("ends").alias("removed_spans")
    )


def _full_text_span(window: int) -> Column:
    """Return the spans to remove from a duplicate text: the whole text, unless it is shorter than a window."""
    full_span = F.struct(
        F.lit(0).cast("long").alias("start"),
        F.octet_length(sanitize_text()).cast("long").alias("stop"),
    )
    return F.filter(F.array(full_span), lambda span: span["stop"] >= window)


def _bytes_outside_spans(content: Column) -> Column:
    spans = F.col("removed_spans")
    starts = F.concat(F.array(F.lit(0)), spans["stop"].cast("array<int>"))
    stops = F.concat(spans["start"].cast("array<int>"), F.array(F.length(content)))
    # array_join only accepts strings, and casting between binary and string preserves every byte.
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(content, start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(gaps, "").cast("binary")
