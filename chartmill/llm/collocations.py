"""Mine collocations per language: phrases whose words co-occur far more often than their parts would by chance.

Each pass over the texts extends the phrases by one word. A pass builds a stripe (a map from next word to count) for
each frequent prefix of the current length, then merges the stripes. The merged stripes hold everything needed for
scoring: their entries are the counts of the longer phrases, their totals are the counts of a phrase's parts, the total
of the empty prefix is the word count, and their maxima show whether a longer phrase subsumes a shorter one.

Tasks look up frequent prefixes in a size-bounded Bloom filter. It has no false negatives, so a saturated filter only
increases shuffle volume and never changes the result. To handle skew, the stripe of a hot prefix is split by next word
into segments that are merged independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.scratch import (
    MaterializedResult,
    new_scratch_path,
    scratch_scope,
)
from chartmill.cluster.skew import skew_join, unique_column_name, with_group_aggregates
from chartmill.llm import stripes
from chartmill.llm.corpus import materialise, sanitize_text
from chartmill.llm.stripes import FrequentPrefixIndex, TokenizedBatch
from chartmill.operators.ranking import with_rank

UNKNOWN_LANGUAGE = "und"
# Each cell is 64 bits, which caps the Bloom filter at 32 MB.
MAX_FILTER_CELLS = 1 << 22
PHRASES_PER_CELL = 4
OCCURRENCES_PER_SEGMENT = 20_000
MAX_HOT_PREFIXES = 200_000
# A task holds one shard in memory at a time, with at most one entry per occurrence.
OCCURRENCES_PER_SHARD = 1_500_000
MAX_MERGE_TASKS = 100_000
_BYTES_PER_WORD = 6


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Return one row per ``lang`` and ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times.

    ASCII letters are lowercased, texts are split into clauses on ``.,;:!?`` and line breaks, and clauses are tokenized
    on spaces and tabs. ``count`` is the number of occurrences within clauses, including overlapping ones, and
    ``language_words`` is the language's total word count. Each two-way split of a phrase is scored exactly as

        floor(1000 * count * language_words / (left_count * right_count))

    and the minimum is the phrase's ``score``. Ties go to the split with the fewest ``left_words``. A phrase is dropped
    as subsumed if a longer phrase of at most ``max_words`` words contains it, occurs at least ``min_count`` times, and
    has at least ``subsumed_percent`` percent of its count.

    Only ``lang`` and ``text`` are read, and rows are not deduplicated. A null language is treated as ``und`` and a
    null text as empty. The result is empty if the input is empty or has no frequent phrases.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase has at least two words and occurs at least once.")
    spark = docs.sparkSession
    language = F.make_valid_utf8(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(language.alias("lang"), sanitize_text().alias("text"))
    result_path = new_scratch_path(spark, "collocations")
    with scratch_scope(spark):
        num_shards = _compute_num_shards(
            spark,
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / _BYTES_PER_WORD,
        )
        levels = [
            _build_merged_stripes(
                texts, FrequentPrefixIndex.for_empty_prefix(num_shards), min_count
            )
        ]
        while len(levels) < max_words and levels[-1].totals["phrases"]:
            levels.append(
                _build_merged_stripes(
                    texts, _build_prefix_guide(levels[-1], len(levels)), min_count
                )
            )
        summaries = reduce(DataFrame.union, (level.frame for level in levels))
        candidates = _explode_extensions(summaries.filter(F.col("prefix") != ""))
        prefixes = materialise(
            _compute_prefix_stats(summaries, candidates), "prefixes"
        ).frame
        max_counts = prefixes.filter(F.col("strongest") >= min_count).drop("total")
        is_subsumed = 100 * F.col("strongest") >= subsumed_percent * F.col("count")
        unsubsumed = candidates.join(max_counts, ["lang", "phrase"], "left").filter(
            ~is_subsumed.eqNullSafe(True)
        )
        scored = _with_weakest_split(
            materialise(unsubsumed.drop("strongest"), "standing").frame, prefixes
        )
        return materialise(scored, "collocations", result_path).frame


def top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top rows per language with a 1-based ``rank``, ordered by descending score and count, then by phrase.

    Ranks come from a single distributed sort, so no task has to hold all rows of a language.
    """
    min_rank_col = unique_column_name("first", collocations)
    ranked = with_rank(
        collocations, "rank", "lang", F.desc("score"), F.desc("count"), "phrase"
    )
    ranked = with_group_aggregates(
        ranked, ["lang"], ["rank"], **{min_rank_col: (F.min, F.col("rank"))}
    )
    return (
        ranked.withColumn("rank", F.col("rank") - F.col(min_rank_col) + 1)
        .filter(F.col("rank") <= per_language)
        .drop(min_rank_col)
    )


def _compute_num_shards(spark: SparkSession, occurrences: float) -> int:
    return max(
        math.ceil(occurrences / OCCURRENCES_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )


def _build_merged_stripes(
    texts: DataFrame, prefix_index: FrequentPrefixIndex, min_count: int
) -> MaterializedResult:
    packets = texts.mapInArrow(
        partial(stripes.count_stripes, prefix_index), stripes.PACKET_SCHEMA
    )
    partitioned = packets.repartitionById(
        min(prefix_index.shards, MAX_MERGE_TASKS), "shard"
    ).sortWithinPartitions("shard")
    merged = partitioned.mapInArrow(
        partial(stripes.merge_stripes, min_count), stripes.SUMMARY_SCHEMA
    )
    occurrences = F.aggregate(
        F.map_values("extensions"),
        F.lit(0).cast("long"),
        lambda acc, count: acc + count,
    )
    metrics = {
        "phrases": F.sum(F.size("extensions")),
        "occurrences": F.sum(occurrences),
    }
    return materialise(merged, "stripes", highest_count=F.max("strongest"), **metrics)


def _explode_extensions(summaries: DataFrame) -> DataFrame:
    entries = summaries.select(
        "lang", "prefix", F.explode("extensions").alias("word", "count")
    )
    return entries.select(
        "lang",
        F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word").alias("phrase"),
        "count",
    )


def _build_prefix_guide(
    previous_level: MaterializedResult, length: int
) -> FrequentPrefixIndex:
    """Index the frequent phrases found by the previous pass, which are the prefixes for the next pass."""
    size = min(
        math.ceil(previous_level.totals["phrases"] / PHRASES_PER_CELL), MAX_FILTER_CELLS
    )
    phrases = _explode_extensions(previous_level.frame).withColumnRenamed(
        "phrase", "text"
    )
    hashed = phrases.mapInArrow(
        partial(_hash_phrases, length, size),
        "hash long, cell long, mask long, count long",
    )
    cell_masks = hashed.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
    cells = np.zeros(size, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy().view(np.uint64)

    hot_prefixes = []
    num_shards = _compute_num_shards(
        phrases.sparkSession, previous_level.totals["occurrences"]
    )
    if previous_level.totals["highest_count"] > OCCURRENCES_PER_SEGMENT:
        num_segments = F.least(
            F.ceil(F.col("count") / OCCURRENCES_PER_SEGMENT), F.lit(num_shards)
        )
        hot_df = (
            hashed.filter(num_segments > 1)
            .orderBy(F.desc("count"), "hash")
            .limit(MAX_HOT_PREFIXES)
        )
        hot_prefixes = sorted(
            (signed_hash % 2**64, count)
            for signed_hash, count in hot_df.select("hash", num_segments).collect()
        )
    return FrequentPrefixIndex(
        length,
        num_shards,
        cells,
        *np.array(hot_prefixes, np.uint64).reshape(-1, 2).T.copy(),
    )


def _hash_phrases(
    length: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = TokenizedBatch.of(batch).hashes(length)[::length].copy()
        cells, masks = stripes.bloom_filter_bits(hashes, size)
        columns = [hashes.view(np.int64), cells, masks.view(np.int64), batch["count"]]
        yield pa.record_batch(columns, ["hash", "cell", "mask", "count"])


def _compute_prefix_stats(summaries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each frequent prefix as ``phrase``, with its ``total`` and top one-word extension count, ``strongest``.

    The maximum of its own stripe covers extensions to the right, and the entries of other stripes cover extensions to
    the left. Longer phrases need not be checked: each contains a one-word extension, so it cannot be more frequent.
    """
    right_extensions = summaries.select(
        "lang", F.col("prefix").alias("phrase"), "total", "strongest"
    )
    left_extensions = candidates.select(
        "lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)"), F.lit(0), "count"
    )
    aggregates = F.sum("total").alias("total"), F.max("strongest").alias("strongest")
    return (
        right_extensions.union(left_extensions)
        .groupBy("lang", "phrase")
        .agg(*aggregates)
    )


def _with_weakest_split(phrases: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Score every two-way split of each phrase and keep the lowest-scoring one.

    ``side`` follows the ``substring_index`` convention: a positive value takes that many words from the left, a
    negative value takes them from the right, and 0 gives the empty prefix.
    """
    num_splits = F.size(F.split("phrase", " ")) - 1
    parts = phrases.withColumn("side", F.explode(F.sequence(-num_splits, num_splits)))
    parts = parts.withColumn("part", F.expr("substring_index(phrase, ' ', side)"))
    part_totals = prefixes.select("lang", F.col("phrase").alias("part"), "total")
    phrase_totals = (
        skew_join(parts, part_totals, ["lang", "part"], ["phrase"])
        .groupBy("lang", "phrase", "count")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("side", "total"))).alias(
                "totals"
            )
        )
    )

    def score_split(left_words: Column) -> Column:
        total_words, left_count, right_count = (
            F.col("totals")[side]
            for side in (F.lit(0), left_words, left_words - num_splits - 1)
        )
        numerator = F.col("count").cast("decimal(19, 0)") * total_words * 1000
        score = F.call_function(
            "div", numerator, left_count.cast("decimal(19, 0)") * right_count
        )
        fields = {
            "score": score,
            "left_words": left_words,
            "left_count": left_count,
            "right_count": right_count,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            total_words.alias("language_words"),
        )

    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), num_splits), score_split)
    )
    return phrase_totals.withColumn("weakest", weakest_split).select(
        "lang", "phrase", "count", "weakest.*"
    )
