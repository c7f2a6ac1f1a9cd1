"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the column-wise construction of Bauer, Cox, Rosone and Sciortino (2012). Suffixes are kept in sorted order, each
as a row holding its preceding symbol and its LCP with the previous row. Each pass extends every string's longest
suffix by one symbol: it reads the existing rows sequentially from one file and writes them to the next, merging in
the new rows. Memory use is one block of rows plus a few integers per string.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from chartmill.llm.batches import sizes_to_offsets, lookup_sorted, find_run_offsets

BLOCK_ROWS = 1 << 18
MAX_PREFIX = 254
# Each row is two bytes: symbol and LCP. The symbol is the text byte plus one (UTF-8 never uses byte 255), or the
# sentinel 0 if the suffix is a whole string.
_ROW_DTYPE = np.dtype("<u2")
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT symbols and LCP array of a collection's sorted suffixes, and the row index of each whole string."""

    symbols: np.ndarray
    prefixes: np.ndarray
    string_rows: np.ndarray

    def suffix_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the row indices of the ``counts[i]`` longest suffixes of each string ``i``, in string order."""
        next_suffix_row = np.argsort(self.symbols, kind="stable")
        offsets = sizes_to_offsets(counts)
        result = np.empty(offsets[-1], np.int64)
        string_ids = np.arange(len(counts))
        rows = self.string_rows
        for position in range(counts.max(initial=0)):
            is_active = counts[string_ids] > position
            string_ids = string_ids[is_active]
            rows = rows[is_active]
            result[offsets[string_ids] + position] = rows
            rows = next_suffix_row[rows]
        return result


@dataclass(frozen=True)
class _Insertions:
    """The suffixes to insert in one pass, in row order: string ID, row index, and LCP with the rows above and below."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_transform(
    data: np.ndarray, bounds: np.ndarray, folder: str
) -> BurrowsWheelerTransform:
    """Build the BWT of the UTF-8 fragments ``data[bounds[i]:bounds[i + 1]]``, with temp files under the ``folder`` URI.

    LCP values stop at string boundaries and are capped at ``MAX_PREFIX``. Columns are processed right to left and a
    string is added only once its end is reached, so that short strings aren't copied in earlier passes.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    stem = f"{path}/bwt-{uuid.uuid4().hex}"
    lengths = np.diff(bounds)
    max_length = int(lengths.max(initial=0))
    pending = _Insertions(*np.zeros((4, 0), np.int64))
    size = 0
    source = pa.BufferReader(b"")
    for column in range(max_length, -1, -1):
        pending = _with_empty_suffixes(pending, np.flatnonzero(lengths == column))
        string_starts = bounds.take(pending.strings)
        symbols = (
            data[column - 1 :].take(string_starts) + 1
            if column
            else np.zeros(len(lengths), np.uint8)
        )
        size += len(symbols)
        with source, filesystem.open_output_stream(f"{stem}-{column}") as sink:
            inserted, pending = pending, _insert_column(
                source, sink, size, pending, symbols
            )
        if column < max_length:
            filesystem.delete_file(f"{stem}-{column + 1}")
        source = filesystem.open_input_stream(f"{stem}-{column}")
    with source:
        row_bytes = np.frombuffer(source.read(), np.uint8)
    filesystem.delete_file(f"{stem}-0")
    return BurrowsWheelerTransform(
        row_bytes[0::2], row_bytes[1::2], inserted.rows[np.argsort(inserted.strings)]
    )


def _with_empty_suffixes(
    pending: _Insertions, new_string_ids: np.ndarray
) -> _Insertions:
    """Add an empty suffix for each new string. Empty suffixes sort first, in insertion order, and have an LCP of 0."""
    num_existing = len(pending.strings)
    zero_lcp = np.zeros(len(new_string_ids), np.uint8)
    return _Insertions(
        np.concatenate([new_string_ids, pending.strings]),
        np.concatenate(
            [
                num_existing + np.arange(len(new_string_ids)),
                pending.rows + len(new_string_ids),
            ]
        ),
        np.concatenate([zero_lcp, pending.above]),
        np.concatenate([zero_lcp, pending.below]),
    )


def _insert_column(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    size: int,
    insertions: _Insertions,
    symbols: np.ndarray,
) -> _Insertions:
    """Copy rows from ``source`` to ``sink``, merging in the new rows, and return the insertions for the next pass."""
    scanner = _RankScanner(len(symbols))
    for start in range(0, size, BLOCK_ROWS):
        stop = min(start + BLOCK_ROWS, size)
        in_block = slice(*np.searchsorted(insertions.rows, [start, stop]))
        successor_in_block = slice(
            *np.searchsorted(insertions.rows, [start - 1, stop - 1])
        )
        new_positions = insertions.rows[in_block] - start
        is_existing = np.ones(stop - start, bool)
        is_existing[new_positions] = False
        block = np.empty(stop - start, _ROW_DTYPE)
        block[is_existing] = np.frombuffer(
            source.read(_ROW_DTYPE.itemsize * (len(block) - len(new_positions))),
            _ROW_DTYPE,
        )
        block_bytes = block.view(np.uint8)
        block_bytes[2 * (insertions.rows[successor_in_block] + 1 - start) + 1] = (
            insertions.below[successor_in_block]
        )
        block_bytes[2 * new_positions], block_bytes[2 * new_positions + 1] = (
            symbols[in_block],
            insertions.above[in_block],
        )
        sink.write(block_bytes)
        scanner.read(block, new_positions, np.arange(in_block.start, in_block.stop))
    next_rows = (
        len(symbols) + sizes_to_offsets(scanner.counts).take(symbols) + scanner.ranks
    )
    order = np.argsort(symbols, kind="stable")
    return _Insertions(
        *(
            values.take(order)
            for values in (insertions.strings, next_rows, scanner.above, scanner.below)
        )
    )


class _RankScanner:
    """Computes each new row's rank (the number of earlier rows with the same symbol) and its LCPs for the next pass.

    After extension by that symbol, the nearest rows with the same symbol on either side become its neighbours, with
    an LCP of one plus the minimum LCP in between. Earlier blocks are summarized by the last row seen for each symbol.
    """

    def __init__(self, num_insertions: int):
        self.counts = np.zeros(_ALPHABET_SIZE, np.int64)
        self.ranks = np.zeros(num_insertions, np.int64)
        self.above, self.below = np.zeros((2, num_insertions), np.uint8)
        self._last_rows = np.zeros(0, _ROW_DTYPE)
        self._last_numbers = np.zeros(0, np.int32)

    def read(
        self, block: np.ndarray, new_positions: np.ndarray, new_ids: np.ndarray
    ) -> None:
        num_carried = len(self._last_rows)
        rows = np.concatenate([self._last_rows, block])
        symbols = rows.astype(np.uint8)
        prefixes = np.append((rows >> 8).astype(np.uint8), np.uint8(0))
        pending_positions = np.flatnonzero(self._last_numbers >= 0)
        positions = np.concatenate([pending_positions, num_carried + new_positions])
        insertion_ids = np.concatenate([self._last_numbers[pending_positions], new_ids])

        by_symbol = np.argsort(symbols, kind="stable")
        is_new = np.zeros(len(rows), bool)
        is_new[positions] = True
        starts = np.append(
            np.searchsorted(
                symbols, np.arange(_ALPHABET_SIZE, dtype=np.uint8), sorter=by_symbol
            ),
            len(rows),
        )
        sorted_indices = np.flatnonzero(is_new.take(by_symbol))
        order = np.argsort(symbols.take(positions), kind="stable")
        sorted_rows = positions.take(order)
        sorted_ids = insertion_ids.take(order)
        new_symbols = symbols.take(sorted_rows)

        prev_rows = by_symbol.take(sorted_indices - 1, mode="clip")
        next_rows = by_symbol.take(sorted_indices + 1, mode="clip")
        lcp_above = _extend_lcp(
            prefixes, prev_rows, sorted_rows, symbols.take(prev_rows) == new_symbols
        )
        lcp_below = _extend_lcp(
            prefixes, sorted_rows, next_rows, symbols.take(next_rows) == new_symbols
        )

        self.counts[symbols[:num_carried]] -= 1
        pending_ids = insertion_ids[: len(pending_positions)]
        saved_state = self.ranks[pending_ids], self.above[pending_ids]
        self.ranks[sorted_ids] = (self.counts - starts[:-1]).take(
            new_symbols
        ) + sorted_indices
        self.above[sorted_ids], self.below[sorted_ids] = lcp_above, lcp_below
        self.ranks[pending_ids], self.above[pending_ids] = saved_state
        self.counts += np.diff(starts)

        last_seen = np.sort(by_symbol[starts[1:][np.diff(starts) > 0] - 1])
        min_lcp = np.minimum.reduceat(
            prefixes[:-1], np.concatenate([[0], last_seen[:-1] + 1])
        )
        self._last_rows, self._last_numbers = symbols[last_seen] | (
            min_lcp.astype(_ROW_DTYPE) << 8
        ), np.full(len(last_seen), -1)
        found, match_indices = lookup_sorted(positions, last_seen)
        self._last_numbers[found] = insertion_ids[match_indices]


def _extend_lcp(
    prefixes: np.ndarray, upper: np.ndarray, lower: np.ndarray, same_symbol: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of distinct rows after both are extended, or 0 where ``same_symbol`` is false."""
    distances = (lower - upper) * same_symbol
    lcp = prefixes.take(lower)
    non_adjacent = np.flatnonzero(distances > 1)[::-1]
    # Process the pairs in reverse order so that reduceat skips most of the gaps between them.
    range_bounds = np.stack(
        [upper.take(non_adjacent) + 1, lower.take(non_adjacent) + 1], axis=1
    ).ravel()
    lcp[non_adjacent] = np.minimum.reduceat(prefixes, range_bounds)[::2]
    return (np.minimum(lcp, MAX_PREFIX - 1) + 1) * (distances > 0)
