"""Rule-based quality filters: per-document text metrics and removal of boilerplate lines repeated within a host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.skew import skew_join
from chartmill.functions.arrays import let
from chartmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    materialise,
    sanitize_text,
    join_results,
    words_of,
)

REPEAT_WINDOW = 5
_HAS_WORD_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class LineFrequencyLimits:
    """Thresholds for removing boilerplate lines.

    A line is removed if it appears in more than ``max_documents`` and more than ``max_share`` of its host's documents.
    The share-based threshold is capped at ``share_ceiling`` documents so that boilerplate is still detected on large
    hosts. A document with removed lines is flagged as depleted if fewer than ``min_words`` words, or less than
    ``min_share`` of its words, remain.
    """

    max_documents: int = 5
    max_share: float = 0.01
    min_words: int = 10
    min_share: float = 0.25
    share_ceiling: int = 50


def add_text_metrics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add quality metrics computed from each text alone. A null or empty text has all metrics 0 and therefore fails.

    The added columns are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the number of
    characters in ``#*$%&|<>``; ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, the number of words covered by five-word windows that occur more than once; and
    ``base_failed``, which is true if the text has too few words or too many repeated words.
    """
    text = sanitize_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_HAS_WORD_PATTERN))
    metrics = {
        "n_words": F.size(words_of(text)),
        "word_chars": F.length(F.array_join(words_of(text), "")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": let(
            let(words_of(text), _window_hashes), _count_words_in_repeats
        ),
    }
    with_metrics = docs.withColumns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return with_metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: LineFrequencyLimits = LineFrequencyLimits(),
) -> DataFrame:
    """Add ``removed_lines`` (zero-based line numbers), ``clean_text`` (the text without them) and ``depleted``.

    Lines are compared after lowercasing, normalising numbers and collapsing whitespace; blank lines are never removed.
    A line is counted once per distinct text, so duplicate rows and exact copies of a document do not cause its lines
    to be treated as boilerplate. Documents with a null host are grouped as one host. A null text yields an empty
    ``clean_text``, and a document with no removed lines is never flagged as depleted.
    """
    hashed_docs = materialise(_hash_lines(docs, host), "lines").frame
    lines = hashed_docs.select(
        *DOC_KEY_COLUMNS, "host", "total_words", F.inline("lines")
    )
    frequent_lines = materialise(
        _find_frequent_lines(hashed_docs, lines, limits), "frequent-lines"
    ).frame
    remaining_words = F.col("total_words") - F.sum("words")
    is_depleted = remaining_words < F.greatest(
        F.lit(limits.min_words), limits.min_share * F.col("total_words")
    )
    removals = (
        skew_join(lines, frequent_lines, ["host", "line"], DOC_KEY_COLUMNS, "left_semi")
        .groupBy(*DOC_KEY_COLUMNS, "total_words")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            is_depleted.alias("depleted"),
        )
        .drop("total_words")
    )
    with_removals = join_results(docs, removals, host).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "depleted": F.coalesce("depleted", F.lit(False)),
        }
    )
    return with_removals.withColumn(
        "clean_text", let(F.split(sanitize_text(), "\n"), _join_remaining_lines)
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    def build_line_struct(words: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(words).alias("line"),
            F.size(words).alias("words"),
        )

    normalised_text = F.regexp_replace(F.lower(sanitize_text()), "[0-9]+", "0")
    line_structs = F.transform(
        F.transform(F.split(normalised_text, "\n"), words_of), build_line_struct
    )
    lines = F.filter(line_structs, lambda line: line["words"] > 0)
    hashed_docs = docs.select(
        *key_columns(host), F.xxhash64(host).alias("host"), lines.alias("lines")
    ).distinct()
    return hashed_docs.withColumn(
        "total_words",
        F.aggregate("lines.words", F.lit(0), lambda acc, words: acc + words),
    )


def _find_frequent_lines(
    hashed_docs: DataFrame, lines: DataFrame, limits: LineFrequencyLimits
) -> DataFrame:
    host_doc_counts = hashed_docs.groupBy("host").agg(
        F.count_distinct("variant").alias("host_documents")
    )
    line_doc_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("variant").alias("documents")
    )
    repeated_lines = materialise(
        line_doc_counts.filter(F.col("documents") > limits.max_documents),
        "repeated-lines",
    ).frame
    repeated_lines = skew_join(repeated_lines, host_doc_counts, ["host"], ["line"])
    threshold = F.least(
        limits.max_share * F.col("host_documents"), F.lit(limits.share_ceiling)
    )
    return repeated_lines.filter(F.col("documents") > threshold).select("host", "line")


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines")
    )
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")


def _window_hashes(words: Column) -> Column:
    starts = F.when(
        F.size(words) >= REPEAT_WINDOW,
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicates adjacent, which avoids quadratic cost. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
