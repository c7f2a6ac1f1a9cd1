"""Score texts with a stored Kneser-Ney model of any size.

If the model fits in one machine's memory, every worker memory-maps all of its files and no shuffle is needed. Larger
models use a distributed lookup: each slice of texts sends its distinct n-gram keys to the tasks that read the matching
shards, and receives only the entries it needs. Both strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.cluster.scratch import new_scratch_path, scratch_scope
from chartmill.llm.batches import lookup_sorted, map_text_batches
from chartmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise,
    sanitize_text,
    join_results,
)
from chartmill.llm.kneser_ney import Tokens
from chartmill.llm.language_model import COUNT_FIELDS, NgramModel
from chartmill.llm.mapped_files import (
    MAX_OPEN_MAPS,
    MemoryMappedFolder,
    split_keys_by_shard,
    load_batch,
)

MAX_MAPPED_BYTES = 16 << 30
JOINED_SLICE_BYTES = 8 << 20
_MAPPED_SLICE_BYTES = 2 << 20
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_PACKET_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "length": pa.int64(),
        "shard": pa.int64(),
        "values": pa.binary(),
    }
)


def score_texts(
    docs: DataFrame, model: NgramModel, base_smoothing: float = 0.1
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, the log10 probability ``score``, ``perplexity`` and ``base_score``.

    ``base_score`` is the log10 probability under the model's raw unigram counts, with additive smoothing of
    ``base_smoothing``; it is a baseline for how much context helps. Null or empty text is scored as a single end
    token. Models exceeding ``MAX_MAPPED_BYTES`` or ``MAX_OPEN_MAPS`` files are scored with a join, and all others
    are memory-mapped by every worker.
    """
    if (
        model.stored_bytes <= MAX_MAPPED_BYTES
        and sum(map(len, model.files)) <= MAX_OPEN_MAPS
    ):
        score_batch = partial(
            MappedModel(docs.sparkSession, model).scores, base_smoothing
        )
        scored = docs.withColumns(
            map_text_batches(
                score_batch, sanitize_text(), _SCORE_SCHEMA, _MAPPED_SLICE_BYTES
            )
        )
    else:
        scored = join_results(docs, _score_via_join(docs, model, base_smoothing))
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class Prediction:
    """Per-token results for one n-gram order: the raw n-gram count, the context's backoff weight for the
    lower-order prediction, and the interpolated probability."""

    counts: np.ndarray
    backoffs: np.ndarray
    probabilities: np.ndarray


class _Scorer:
    """Base class for Kneser-Ney scoring. Subclasses provide the n-gram lookup tables."""

    def __init__(self, model: NgramModel):
        self._model = model

    def scores(self, base_smoothing: float, texts: pa.Array) -> list[np.ndarray]:
        model = self._model
        tokens = Tokens.of(texts, self._model.order)
        predictions = list(self.predict(tokens))
        word_counts = predictions[0].counts
        probabilities = predictions[-1].probabilities
        unigram_probs = (word_counts + base_smoothing) / (
            model.tokens + base_smoothing * (model.vocabulary_size + 1)
        )
        per_token = (
            (word_counts > 0).astype(np.int64),
            np.log10(unigram_probs),
            np.log10(probabilities),
        )
        return [np.diff(tokens.bounds), *map(tokens.sum_by_text, per_token)]

    def predict(self, tokens: Tokens) -> Iterator[Prediction]:
        """Yield a prediction for each n-gram order, from unigrams up to the model's order."""
        probabilities = np.full(len(tokens.places), self._model.uniform)
        context = np.array(self._model.empty_context, float)[:, None]
        for length, discount in enumerate(self._model.discounts, 1):
            fields = self._look_up(length, tokens.keys(length))
            adjusted_counts = fields[
                0 if length == self._model.order else 1, tokens.places
            ]
            discounted_counts = (
                adjusted_counts
                - np.array([0.0, *discount])[np.minimum(adjusted_counts, 3)]
            )
            backoff_mass = (
                discount[0] * context[1]
                + discount[1] * context[2]
                + discount[2] * context[3]
            )
            total = np.maximum(context[0], 1)
            backoffs = np.where(context[0] > 0, backoff_mass / total, 1.0)
            probabilities = discounted_counts / total + backoffs * probabilities
            yield Prediction(fields[0, tokens.places], backoffs, probabilities)
            context = fields[2:, tokens.places - 1]

    def _look_up(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Return one column of fields per key, with zeros for unknown keys. Keys are sorted so files are read sequentially."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        fields = np.zeros((self._field_count(length), len(unique_keys)), np.int64)
        for key_slice, (stored_keys, *stored_fields) in self._tables(
            length, unique_keys
        ):
            found_idx, stored_idx = lookup_sorted(stored_keys, unique_keys[key_slice])
            fields[:, key_slice.start + found_idx] = [
                field[stored_idx] for field in stored_fields
            ]
        return fields.take(inverse, axis=1)

    def _field_count(self, length: int) -> int:
        return 1 if length == self._model.order else len(COUNT_FIELDS)

    def _tables(
        self, length: int, sorted_keys: np.ndarray
    ) -> Iterator[tuple[slice, Iterable[np.ndarray]]]:
        """Yield slices of ``sorted_keys``, each with the table (sorted keys, then fields) holding all its known keys."""
        raise NotImplementedError


class MappedModel(_Scorer):
    """Scorer that memory-maps the full model on each worker."""

    def __init__(self, spark: SparkSession, model: NgramModel):
        super().__init__(model)
        self._folder = MemoryMappedFolder(spark, model.folder)

    def _tables(
        self, length: int, sorted_keys: np.ndarray
    ) -> Iterator[tuple[slice, Iterable[np.ndarray]]]:
        files = self._model.files[length - 1]
        for shard, key_slice in split_keys_by_shard(sorted_keys, len(files)):
            if files[shard]:
                yield key_slice, (
                    column.to_numpy()
                    for column in self._folder.batch(files[shard]).columns
                )


class _SliceLookup(_Scorer):
    """Scorer backed by the n-gram lookup responses for one slice of texts."""

    def __init__(self, model: NgramModel, answers: pa.Table):
        super().__init__(model)
        self._answers = answers.sort_by("shard")

    def _tables(
        self, length: int, sorted_keys: np.ndarray
    ) -> Iterator[tuple[slice, Iterable[np.ndarray]]]:
        payload = b"".join(
            self._answers.filter(pc.field("length") == length)["values"].to_pylist()
        )
        records = np.frombuffer(payload, np.uint64).reshape(
            -1, 1 + self._field_count(length)
        )
        yield slice(0, len(sorted_keys)), np.ascontiguousarray(records.T)


def _score_via_join(
    docs: DataFrame, model: NgramModel, base_smoothing: float
) -> DataFrame:
    """Return scores by document key. File names are joined in as rows to keep them out of task closures."""
    spark = docs.sparkSession
    model_metadata = replace(model, files=[[] for _ in model.files])
    file_rows = [
        (length, *file)
        for length, files in enumerate(model.files, 1)
        for file in enumerate(files)
        if file[1]
    ]
    shards = [len(files) for files in model.files]
    packet_schema = from_arrow_schema(_PACKET_SCHEMA)
    result_path = new_scratch_path(spark, "scores")

    def score_slice(texts: pa.Table, answers: pa.Table) -> pa.Table:
        scores = _SliceLookup(model_metadata, answers).scores(
            base_smoothing, texts["text"].combine_chunks()
        )
        return pa.table(
            [*texts.select(DOC_KEY_COLUMNS).columns, *scores],
            [*DOC_KEY_COLUMNS, *_SCORE_COLUMNS],
        )

    with scratch_scope(spark):
        unique_docs = docs.select(
            *key_columns(), sanitize_text().alias("text")
        ).dropDuplicates(DOC_KEY_COLUMNS)
        staged = materialise(
            unique_docs, "texts", bytes=F.sum(F.octet_length("text") + 1)
        )
        num_slices = math.ceil((staged.totals["bytes"] or 1) / JOINED_SLICE_BYTES)
        by_slice = staged.frame.withColumn(
            "slice", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(num_slices))
        ).groupBy("slice")
        requests = by_slice.applyInArrow(
            lambda texts: _build_lookup_requests(shards, texts), packet_schema
        )
        files = spark.createDataFrame(file_rows, "length long, shard long, file string")
        routed_requests = requests.repartition("length", "shard").join(
            files, ["length", "shard"]
        )
        responses = routed_requests.sortWithinPartitions("length", "shard").mapInArrow(
            partial(_serve_lookup_requests, model.folder), packet_schema
        )
        scores = by_slice.cogroup(responses.groupBy("slice")).applyInArrow(
            score_slice, f"id long, variant long, {_SCORE_SCHEMA}"
        )
        return materialise(scores, "scores", result_path).frame


def _build_lookup_requests(shards: list[int], texts: pa.Table) -> pa.Table:
    tokens = Tokens.of(texts["text"].combine_chunks(), len(shards))
    packets = []
    for length, num_shards in enumerate(shards, 1):
        keys, header = np.unique(tokens.keys(length)), {
            "slice": texts["slice"][0].as_py(),
            "length": length,
        }
        packets += [
            header | {"shard": shard, "values": keys[key_slice].tobytes()}
            for shard, key_slice in split_keys_by_shard(keys, num_shards)
        ]
    return pa.Table.from_pylist(packets, _PACKET_SCHEMA)


def _serve_lookup_requests(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up the requested keys in their shard files. Requests arrive grouped by file, so a task keeps one file open."""
    load_shard = lru_cache(maxsize=1)(partial(load_batch, folder))
    for batch in batches:
        packets = batch.to_pylist()
        for packet in packets:
            columns = [
                column.to_numpy() for column in load_shard(packet["file"]).columns
            ]
            _, stored_idx = lookup_sorted(
                columns[0], np.frombuffer(packet["values"], np.uint64)
            )
            packet["values"] = np.column_stack(
                [column[stored_idx] for column in columns]
            ).tobytes()
        yield pa.RecordBatch.from_pylist(packets, _PACKET_SCHEMA)
