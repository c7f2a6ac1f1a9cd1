"""Parse numeric values from raw lab results and reference ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import (
    WHITE_SPACE_PATTERN,
    is_null_or_empty,
    empty_to_null,
    null_to_empty,
    strip,
)

# Lowercase qualitative values, matched against the entire result text.
QUALITATIVE_RESULTS = (
    "positive",
    "negative",
    "detected",
    "not detected",
    "nil",
    "absent",
    "present",
    "normal",
    "clear",
    "pale yellow",
    "n/a",
    "na",
)

# Patterns for a name-value pair in a composite line, a number in a result, and a bound in a reference range.
_PAIR_PATTERN = rf"([A-Za-z][A-Za-z0-9 +/()%'._-]{{1,80}}?){WHITE_SPACE_PATTERN}*+[-:=]{WHITE_SPACE_PATTERN}*+(-?\d+(?:[.,]\d+)?)"
_NUMBER_PATTERN = r"-?\d{1,3}(?:,\d{3})++(?:\.\d+)?|-?\d+\.\d+|-?\d+"
_BOUND_PATTERN = r"(-?(?<!\d)\d++(?:[.,]\d++)?)"

_TWO_SEPARATORS_PATTERN = "[-:=][^-:=]*+[-:=]"
_INTERVAL_PATTERN = rf"{_BOUND_PATTERN}{WHITE_SPACE_PATTERN}*+[-–toTO]++{WHITE_SPACE_PATTERN}*+{_BOUND_PATTERN}"
_UPPER_LIMIT_PATTERN = (
    rf"\A(?:<|[Ll]ess than)=?{WHITE_SPACE_PATTERN}*+{_BOUND_PATTERN}\z"
)
_LOWER_LIMIT_PATTERN = rf"\A>=?{WHITE_SPACE_PATTERN}*+{_BOUND_PATTERN}\z"


def detect_composites(lines: DataFrame) -> DataFrame:
    """Add ``is_packed``, true if the combined name and result contain two or more pairs such as ``Sodium: 140``."""
    text = _name_and_result()
    # The first regex is a cheap single-pass prefilter that short-circuits the second for nearly every line.
    return lines.withColumn(
        "is_packed", text.rlike(_TWO_SEPARATORS_PATTERN) & _has_multiple_pairs(text)
    )


def has_name_value_pair(text: Column | str) -> Column:
    """Return whether the text contains a name-value pair such as ``Sodium: 140``; false for null."""
    return null_to_empty(text).rlike(_PAIR_PATTERN)


def split_composites(lines: DataFrame) -> DataFrame:
    """Explode each composite line into one row per name-value pair, copying all columns except name and result.

    Adds ``pair_idx``, ``is_split`` and ``parent_result`` (the result before splitting). If the result alone has at
    least two pairs, the test name is ignored so that a panel title is not prepended to the first pair's name.
    """
    result = F.col("raw_result")
    composite_text = F.when(
        F.col("is_packed"),
        F.when(_has_multiple_pairs(result), result).otherwise(_name_and_result()),
    )
    pairs = F.arrays_zip(
        F.regexp_extract_all("_packed_text", F.lit(_PAIR_PATTERN), 1).alias("name"),
        F.regexp_extract_all("_packed_text", F.lit(_PAIR_PATTERN), 2).alias("number"),
    )
    return (
        detect_composites(lines)
        .withColumn("_packed_text", composite_text)
        .select(*lines.columns, F.posexplode_outer(pairs).alias("pair_idx", "_pair"))
        .withColumns(
            {
                "pair_idx": F.coalesce("pair_idx", F.lit(0)),
                "is_split": F.isnotnull("pair_idx"),
                "parent_result": result,
                "test_name": F.coalesce(strip("_pair.name"), "test_name"),
                "raw_result": F.coalesce("_pair.number", result),
            }
        )
        .drop("_pair")
    )


def standardise_results(lines: DataFrame) -> DataFrame:
    """Parse ``raw_result`` into ``result_text``, ``parse_status``, ``result_value``, ``number_count`` and
    ``contradictory``.

    The value is the first number in the text. Thousands separators require groups of three digits, so ``1,50,000``
    parses as 1. Text with multiple numbers, a comma and a hyphen but no colon probably holds conflicting readings
    and is flagged as contradictory.
    """
    text = F.col("result_text")
    number_count = F.col("number_count")
    status = (
        F.when(number_count > 0, "numeric")
        .when(is_null_or_empty(text), "missing")
        .when(F.lower(text).isin(*QUALITATIVE_RESULTS), "qualitative")
        .otherwise("non_numeric")
    )
    numbers = F.regexp_extract_all(
        null_to_empty("raw_result"), F.lit(_NUMBER_PATTERN), 0
    )
    return (
        lines.withColumns({"result_text": strip("raw_result"), "_numbers": numbers})
        .withColumns(
            {
                "result_value": _to_double(F.get("_numbers", 0)),
                "number_count": F.size("_numbers"),
            }
        )
        .withColumns(
            {
                "parse_status": status,
                "contradictory": (number_count > 1)
                & text.contains(",")
                & text.contains("-")
                & ~text.contains(":"),
            }
        )
        .drop("_numbers")
    )


def standardise_ranges(lines: DataFrame) -> DataFrame:
    """Parse ``raw_range`` into ``range_text``, ``range_low`` and ``range_high``.

    A standalone inequality sets one bound. Otherwise the first interval in the text sets both, without reordering.
    """

    def extract_bound(limit_pattern: str, interval_group: int) -> Column:
        # The patterns are mutually exclusive, so at most one of the two extracted strings is non-empty.
        bound_text = F.concat(
            F.regexp_extract("range_text", limit_pattern, 1),
            F.regexp_extract("range_text", _INTERVAL_PATTERN, interval_group),
        )
        return _to_double(empty_to_null(bound_text))

    return lines.withColumn(
        "range_text", empty_to_null(strip("raw_range"))
    ).withColumns(
        {
            "range_low": extract_bound(_LOWER_LIMIT_PATTERN, 1),
            "range_high": extract_bound(_UPPER_LIMIT_PATTERN, 2),
        }
    )


def _name_and_result() -> Column:
    return F.concat(null_to_empty("test_name"), F.lit(" "), null_to_empty("raw_result"))


def _has_multiple_pairs(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_PAIR_PATTERN)) >= 2


def _to_double(number_text: Column) -> Column:
    return F.replace(number_text, F.lit(",")).cast("double")
