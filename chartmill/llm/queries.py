"""Predefined corpus jobs over a data directory with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each job applies one operator to a full table and returns a summary of the result. Constants ending in ``_SQL`` are
equivalent DuckDB queries, used to verify the results independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm.collocations import mine_collocations, top_collocations
from chartmill.llm.corpus import read_corpus_table, sanitize_text
from chartmill.llm.decontamination import find_benchmark_items
from chartmill.llm.html_extraction import extract_main_text, train_content_model
from chartmill.llm.language_model import train_ngram_model
from chartmill.llm.near_duplicates import group_near_duplicates
from chartmill.llm.ngram_scores import score_texts
from chartmill.llm.odd_sketch import JaccardSimilarity
from chartmill.llm.quality_classifier import classify_by_perplexity
from chartmill.llm.quality_rules import remove_frequent_lines, add_text_metrics
from chartmill.llm.recipe import (
    SHARDS,
    VOCABULARY_FILE,
    mix_by_recipe,
    train_model_from_labels,
)
from chartmill.llm.repeated_spans import remove_repeated_spans
from chartmill.llm.sharding import assign_shards, shard_for_key
from chartmill.llm.token_counts import Vocabulary, count_tokens


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring seen earlier and return each document's removal stats and remaining-text hash."""
    deduped = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    text_bytes = F.octet_length(sanitize_text()).cast("long")
    return deduped.select(
        "doc_id",
        text_bytes.alias("n_bytes"),
        (text_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, with the number of items and the edits of the closest."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_min("matches.edits").alias("min_edits"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under an n-gram model and a unigram baseline, trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    )
    model = train_ngram_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard if the shard count grew by one."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + 16).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, SHARDS, tie_breakers=["text_crc32", "size"])
    return sharded.withColumn("grown_shard", shard_for_key(F.col("doc_id"), SHARDS + 1))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates (80% Jaccard similarity on four-word shingles) and flag the document kept per group."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardSimilarity(words=4, percent=80),
    )
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("is_first"))
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules, including boilerplate removal."""
    cleaned = remove_frequent_lines(
        add_text_metrics(read_corpus_table(spark, data_dir, "documents")), host="source"
    )
    return cleaned.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, source, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT text_id, start, count(*) OVER (PARTITION BY text_id, phrase) AS times
    FROM (
        SELECT text_id, start,
            list(word) OVER (PARTITION BY text_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
        FROM (SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    )
    WHERE len(phrase) = 5
), repeats AS (
    SELECT text_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT text_id, unnest(range(start, start + 5)) AS place FROM phrases WHERE times > 1)
    GROUP BY text_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS words
    FROM (
        SELECT text_id, source, unnest(string_split(text, chr(10))) AS line, source_texts
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS source_texts FROM texts)
    )
), judged_lines AS (
    SELECT text_id, line, len(words) AS n_words,
        count(DISTINCT text_id) OVER (PARTITION BY source, words)
            > greatest(5, least(0.01 * source_texts, 50)) AS removed
    FROM lines WHERE len(words) > 0
), line_totals AS (
    SELECT text_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(n_words) FILTER (NOT removed), 0) AS words_left
    FROM judged_lines GROUP BY text_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(texts.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(texts.text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines, words_left
    FROM documents
    JOIN texts ON texts.source IS NOT DISTINCT FROM documents.source AND texts.text = coalesce(documents.text, '')
    LEFT JOIN repeats USING (text_id)
    LEFT JOIN line_totals USING (text_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND words_left >= greatest(10, 0.25 * n_words) AS kept, n_removed_lines
FROM measured
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on a sample of pages with main-content markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_content_model(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the recipe's mix, with its source's size and target."""
    mixed = mix_by_recipe(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = VOCABULARY_FILE
) -> DataFrame:
    """Count each document's words and greedily matched subword tokens. ``vocabulary`` is a file name or path."""
    with_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.from_file(vocabulary),
    )
    return with_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_model_from_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    return classify_by_perplexity(docs, model).select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases that occur at least 100 times."""
    collocations = mine_collocations(
        read_corpus_table(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "language_words AS n",
    )
    return top_collocations(collocations, 2000).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )


STRONGEST_COLLOCATIONS_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), frequent AS MATERIALIZED (
    SELECT lang, words[start : start + size - 1] AS phrase, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 6) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL HAVING a >= 100
), subsumed AS (
    SELECT lang, phrase[start : start + size - 1] AS phrase, max(a) AS longer
    FROM frequent, range(1, 5) AS starts(start), range(2, 5) AS sizes(size)
    WHERE size < len(frequent.phrase) AND start + size - 1 <= len(frequent.phrase)
    GROUP BY ALL
), scored AS (
    SELECT whole.lang, array_to_string(whole.phrase, ' ') AS phrase, whole.a, head.a AS l, tail.a AS r, n,
        (1000 * whole.a::HUGEINT * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM frequent) AS whole
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) AS sizes ON sizes.lang = whole.lang
    JOIN frequent AS head ON head.lang = whole.lang AND head.phrase = whole.phrase[:cut]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.phrase = whole.phrase[cut + 1:]
    LEFT JOIN subsumed ON subsumed.lang = whole.lang AND subsumed.phrase = whole.phrase
    WHERE coalesce(longer, 0) < whole.a
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
"""
