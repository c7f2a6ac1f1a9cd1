"""Map raw medicine names to generic names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chartmill.cluster.skew import skew_join
from chartmill.functions.arrays import constant_array
from chartmill.functions.text import (
    WHITE_SPACE_PATTERN,
    normalize_match_key,
    stable_id,
    strip,
)
from chartmill.operators.merge import deduplicate_lines
from chartmill.rules import RuleSet

# Dosage forms that may prefix a brand name, and placeholder values that mean "no medicine".
DOSAGE_FORMS = ("tab", "inj", "cap", "syp", "syrup", "powder", "sachet", "amp")
PLACEHOLDERS = ("na", "nil", "none")
IGNORED_KEYS = (*PLACEHOLDERS, "", "if")


def explode_medications(summaries: DataFrame) -> DataFrame:
    """Explode the ``medications`` array into one row per element, with its fields and its index as ``med_idx``."""
    other_columns = [name for name in summaries.columns if name != "medications"]
    exploded = summaries.select(
        *other_columns, F.posexplode("medications").alias("med_idx", "_line")
    )
    return exploded.select(*other_columns, "med_idx", "_line.*")


def clean_medicine_names(lines: DataFrame) -> DataFrame:
    """Drop lines whose ``medicine`` is empty or a placeholder. Adds ``medication_medicine`` (the trimmed name) and
    ``medicine_key`` (its match key, with any dosage form prefix removed)."""
    trimmed_name = strip("medicine")
    key = normalize_match_key(
        F.regexp_replace(
            trimmed_name,
            rf"(?i)\A(?:{'|'.join(DOSAGE_FORMS)})\.?{WHITE_SPACE_PATTERN}+",
            "",
        )
    )
    # Emit both columns through a generator so that predicate pushdown doesn't recompute them in the filters below.
    name_columns = F.inline(
        F.array(
            F.struct(
                trimmed_name.alias("medication_medicine"), key.alias("medicine_key")
            )
        )
    )
    is_placeholder = F.translate(F.lower("medication_medicine"), "./ ", "").isin(
        *PLACEHOLDERS
    )
    return lines.select("*", name_columns).where(
        ~is_placeholder & ~F.col("medicine_key").isin(*IGNORED_KEYS)
    )


def map_medicines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Clean the lines and replace ``medicine`` with its generic name. Adds ``match_method``.

    The method is ``alias`` for an exact brand match, ``contains`` for a substring match (even inside a word, taking
    the first brand in rule order), and ``passthrough`` for an unmatched name, which is kept.

    A brand list small enough to send to every task is matched in a UDF, which needs no shuffle and supports
    streaming. Larger lists use a join, which scans ``lines`` several times. In both cases the cost per name is
    independent of the number of brands, and frequent medicines do not cause data skew.
    """
    cleaned = clean_medicine_names(lines)
    brands = rules.few_brands
    matched = (
        _match_by_join(cleaned, rules)
        if brands is None
        else _match_by_automaton(cleaned, brands)
    )
    method = F.when(F.col("_match.is_whole"), "alias").when(
        ~F.col("_match.is_whole"), "contains"
    )
    generic = F.coalesce("_match.generic", "medication_medicine")
    return matched.withColumns(
        {"medicine": generic, "match_method": method.otherwise("passthrough")}
    ).drop("_match")


def _match_by_automaton(cleaned: DataFrame, brands: Mapping[str, str]) -> DataFrame:
    """Match all brands in a single pass with an Aho-Corasick automaton, scanning each distinct name once per batch."""
    automaton = ahocorasick.Automaton()
    for ordinal, (brand, generic) in enumerate(brands.items()):
        automaton.add_word(brand, (len(brand), ordinal, generic))
    automaton.make_automaton()
    match_type = pa.struct({"generic": pa.string(), "is_whole": pa.bool_()})

    def find_best_brand(name: str) -> tuple[str | None, bool | None]:
        matches = automaton.iter(name) if len(automaton) else ()
        best = min(
            (
                (length < len(name), ordinal, generic)
                for _, (length, ordinal, generic) in matches
            ),
            default=None,
        )
        return (best[2], not best[0]) if best else (None, None)

    def match_batch(keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        return pa.array(
            map(find_best_brand, encoded.dictionary.to_pylist()), match_type
        ).take(encoded.indices)

    return cleaned.withColumn(
        "_match", F.arrow_udf(match_batch, from_arrow_type(match_type))("medicine_key")
    )


def _match_by_join(cleaned: DataFrame, rules: RuleSet) -> DataFrame:
    """Match brands by joining each distinct name's substrings, at every known brand length, to the lookup table."""
    key = F.col("medicine_key")
    substrings = F.expr(
        "transform(sequence(1, length(medicine_key) - size + 1), at -> substr(medicine_key, at, size))"
    )
    is_exact_match = (F.col("brand") == key).alias("is_whole")
    matches = (
        cleaned.select(key)
        .distinct()
        .withColumn("size", F.explode(constant_array(rules.brand_lengths, "int")))
        .where(F.col("size") <= F.length(key))
        .select(key, F.explode(F.array_distinct(substrings)).alias("brand"))
        .join(rules.medicine_lookup, "brand")
        .groupBy(key)
        .agg(
            F.min_by(
                F.struct("generic", is_exact_match),
                F.struct(~is_exact_match, "ordinal"),
            ).alias("_match")
        )
    )
    scalar_columns = [f"`{name}`" for name, dtype in cleaned.dtypes if "<" not in dtype]
    return skew_join(cleaned, matches, ["medicine_key"], scalar_columns, "left")


def medication_id(position: Column) -> Column:
    """Build a deterministic medication id. Requires ``document_id`` and the raw name in ``medication_medicine``."""
    return stable_id(
        F.col("document_id"), F.lit("med"), position, F.col("medication_medicine")
    )


def standardise_medications(
    lines: DataFrame, rules: RuleSet, order: Sequence[str], in_ranges: bool = False
) -> DataFrame:
    """Return one mapped row per medication ``id``, which is derived from the document, list index and raw name.

    Lines are deduplicated by id, keeping the last by the ``order`` columns. Rows are hash-partitioned by id or, with
    ``in_ranges``, range-partitioned by document, which suits rows that are about to be written.
    """
    mapped = map_medicines(lines, rules).drop("medicine_key", "match_method")
    return deduplicate_lines(
        mapped, medication_id(F.col("med_idx")), "medication_medicine", order, in_ranges
    )
