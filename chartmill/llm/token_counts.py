"""Linear-time token counting with greedy longest-match tokenization (Song et al., 2021)."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from chartmill.llm.batches import sizes_to_offsets, map_text_batches
from chartmill.llm.corpus import sanitize_text

_SLICE_BYTES = 8 << 20
_NO_MATCH = -1


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation subword pieces, and the marker prepended to every word."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]
    word_mark: bytes = b""

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str]) -> Vocabulary:
        """Build a vocabulary from WordPiece tokens, where continuation pieces are prefixed with ``##``."""
        encoded = {piece.encode() for piece in pieces}
        continuing = {piece for piece in encoded if piece.startswith(b"##")}
        return cls(
            frozenset(encoded - continuing),
            frozenset(piece[2:] for piece in continuing),
        )

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a SentencePiece ``.model``, a ``.tiktoken`` rank file, or a WordPiece list with one token per line.

        A relative name is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise FileNotFoundError(
                f"No vocabulary at {path}. Give its full path or its folder, or set TOKENIZER_DIR."
            )
        if path.suffix == ".model":
            pieces = frozenset(_read_sentencepiece_vocab(path))
            return cls(pieces, pieces, "\N{LOWER ONE EIGHTH BLOCK}".encode())
        lines = path.read_text(encoding="utf-8").split("\n")
        if path.suffix == ".tiktoken":
            pieces = frozenset(
                base64.b64decode(line.partition(" ")[0]) for line in lines
            )
            return cls(pieces, pieces, b" ")
        return cls.from_word_pieces(lines)


class PieceCounter:
    """A vocabulary trie with failure links that counts the pieces in a word without backtracking.

    When a node has no edge for the next byte, longest-match would emit pieces from the start of the consumed input and
    continue with the remainder. ``_pops`` holds the number of emitted pieces and ``_failures`` the remainder's node.
    """

    _WORD_START, _PIECE_START = 0, 1

    def __init__(self, vocabulary: Vocabulary):
        self._word_mark = vocabulary.word_mark
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(self._WORD_START, piece) for piece in vocabulary.initial
        }
        terminal_nodes |= {
            self._insert(self._PIECE_START, piece) for piece in vocabulary.continuing
        }
        self._failures, self._pops = [_NO_MATCH] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([self._WORD_START, self._PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                failure_link = (
                    (self._PIECE_START, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self._failures[node], self._pops[node] = failure_link
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it can't be tokenized with this vocabulary."""
        edges = self._edges
        failures = self._failures
        pops = self._pops
        node, piece_count = self._WORD_START, 0
        for byte in self._word_mark + word:
            while (next_node := edges[node].get(byte)) is None:
                piece_count += pops[node]
                if (node := failures[node]) == _NO_MATCH:
                    return 0
            node = next_node
        while node != self._PIECE_START:
            piece_count += pops[node]
            if (node := failures[node]) == _NO_MATCH:
                return 0
        return piece_count

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, parent: int, byte: int) -> tuple[int, int]:
        node = self._failures[parent]
        pop_count = self._pops[parent]
        while node != _NO_MATCH and byte not in self._edges[node]:
            node, pop_count = self._failures[node], pop_count + self._pops[node]
        return (
            (_NO_MATCH, 0)
            if node == _NO_MATCH
            else (self._edges[node][byte], pop_count)
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (words that can't be tokenized, counted as one token each).

    Whitespace only separates words and the text is not normalised, so a null, empty or blank text has no tokens.
    There is no limit on word length. For a merge-based (BPE) vocabulary, the greedy count is close to that of the
    original tokenizer but may not match it exactly. Does not trigger a shuffle.
    """
    counter = PieceCounter(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        piece_counts = np.fromiter(
            map(counter.count, words.dictionary.cast(pa.large_binary()).to_pylist()),
            np.int64,
        )
        is_word = pc.binary_length(words.dictionary).to_numpy() > 0
        per_word_counts = (
            is_word,
            is_word * np.maximum(piece_counts, 1),
            is_word & (piece_counts == 0),
        )
        return [
            np.diff(
                sizes_to_offsets(values[words.indices.to_numpy()])[
                    word_lists.offsets.to_numpy()
                ]
            )
            for values in per_word_counts
        ]

    return docs.withColumns(
        map_text_batches(
            count_batch,
            sanitize_text(),
            "n_words long, n_tokens long, n_unknown long",
            _SLICE_BYTES,
        )
    )


def _read_sentencepiece_vocab(path: Path) -> Iterable[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            yield bytes([int(piece.strip("<>"), 16)])
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            yield piece.encode()
