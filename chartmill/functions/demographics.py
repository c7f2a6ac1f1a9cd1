"""Normalize raw age and gender values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.functions.arrays import let
from chartmill.functions.text import WHITE_SPACE_PATTERN, empty_to_null, strip

# Lowercase aliases for each canonical gender value.
GENDER_ALIASES = {
    "male": ("m", "male", "man"),
    "female": ("f", "female", "woman"),
    "other": ("o", "other"),
}

_AGE_PARTS_PATTERN = r"(?i)\A" + "".join(
    rf"(?:(\d++){WHITE_SPACE_PATTERN}*+{unit}{WHITE_SPACE_PATTERN}*+)?"
    for unit in "ymd"
)


def normalize_gender(raw_gender: Column | str) -> Column:
    """Map to ``male``, ``female`` or ``other``. Unrecognised values, including redacted text, become null."""
    alias_pairs = ",".join(
        f"{alias}:{gender}"
        for gender, aliases in GENDER_ALIASES.items()
        for alias in aliases
    )
    return F.try_element_at(
        F.str_to_map(F.lit(alias_pairs)), F.lower(strip(raw_gender))
    )


def normalize_age(raw_age: Column | str) -> Column:
    """Parse an age into a struct of ``age_text``, ``age_years``, ``age_months`` and ``age_days``.

    A bare number is treated as years. Otherwise optional year, month and day parts are parsed from the start, as in
    ``33Y11M25D``, and summed to fractional years. Redacted or unparseable ages keep only ``age_text``.
    """
    return let(strip(raw_age), _parse_age)


def _parse_age(text: Column) -> Column:
    def build_age_struct(years: Column, months: Column, days: Column) -> Column:
        return F.struct(
            empty_to_null(text).alias("age_text"),
            years.try_cast("double").alias("age_years"),
            months.try_cast("int").alias("age_months"),
            days.try_cast("int").alias("age_days"),
        )

    def parse_parts(parts: Column) -> Column:
        years, months, days = (
            F.concat(F.lit("0"), parts[index]).cast("double") for index in range(3)
        )
        is_parseable = (F.array_join(parts, "") != "") & ~F.lower(text).contains(
            "redacted"
        )
        total_years = F.round(years + months / 12 + days / 365, 4)
        return F.when(
            is_parseable, build_age_struct(total_years, months, days)
        ).otherwise(build_age_struct(null, null, null))

    null = F.lit(None)
    compact_text = F.replace(text, F.lit(" "))
    age_parts = F.array(
        *(
            F.regexp_extract(compact_text, _AGE_PARTS_PATTERN, group)
            for group in (1, 2, 3)
        )
    )
    return F.when(
        text.rlike(r"\A\d++(?:\.\d++)?\z"), build_age_struct(text, null, null)
    ).otherwise(let(age_parts, parse_parts))
