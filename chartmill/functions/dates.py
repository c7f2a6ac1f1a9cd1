"""Date parsing, and date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_NAMES = "|".join(name[:3] for name in _MONTHS)
_FULL_NAMES = "|".join(_MONTHS)

_DAY_PATTERN = r"(?<day>\d{1,2})"
_MONTH_PATTERN = r"(?<month>\d{1,2})"
_YEAR_PATTERN = r"(?<year>(?!0000)\d{4})"
_MONTH_ABBR_LOOKAHEAD = "(?=(?<month>[a-z]{3}))"
_MONTH_NAME_PATTERN = f"{_MONTH_ABBR_LOOKAHEAD}(?:{_FULL_NAMES}|{_SHORT_NAMES})"

_DIRECTIVES = {
    "%d": _DAY_PATTERN,
    "%m": _MONTH_PATTERN,
    "%Y": _YEAR_PATTERN,
    "%y": r"(?<shortYear>\d\d)",
    "%b": f"{_MONTH_ABBR_LOOKAHEAD}(?:{_SHORT_NAMES})",
    "%B": f"{_MONTH_ABBR_LOOKAHEAD}(?:{_FULL_NAMES})",
}
# Non-date directives allowed in a format. They must match the input, but their values are ignored.
_IGNORED_DIRECTIVES = {
    "%a": "(?:mon|tue|wed|thu|fri|sat|sun)",
    "%A": "(?:mon|tues|wednes|thurs|fri|satur|sun)day",
    "%H": r"(?:2[0-3]|[01]?\d)",
    "%I": "(?:1[0-2]|0?[1-9])",
    "%M": r"[0-5]?\d",
    "%S": r"[0-5]?\d",
    "%f": r"\d{1,6}",
    "%p": "[ap]m",
    "%z": r"(?:z|[-+]\d\d:?\d\d)",
    "%%": "%",
}
_ALL_DIRECTIVES = _DIRECTIVES | _IGNORED_DIRECTIVES

# Tried when none of a source's formats match. Precedence: year-first, day-first, then month-first.
_FALLBACK_LAYOUTS = (
    (_YEAR_PATTERN, _MONTH_PATTERN, _DAY_PATTERN),
    (_DAY_PATTERN, _MONTH_PATTERN, _YEAR_PATTERN),
    (_DAY_PATTERN, _MONTH_NAME_PATTERN, _YEAR_PATTERN),
    (_MONTH_PATTERN, _DAY_PATTERN, _YEAR_PATTERN),
    (_MONTH_NAME_PATTERN, _DAY_PATTERN, _YEAR_PATTERN),
    (_YEAR_PATTERN, _MONTH_NAME_PATTERN, _DAY_PATTERN),
)

_MICROS_PER_DAY = 86_400_000_000


def is_complete_date_format(date_format: str) -> bool:
    """Return whether a format has exactly one day, month and year. Raises ``ValueError`` on unknown directives."""
    directives = re.findall("%.?", date_format)
    if unknown := sorted(set(directives) - _ALL_DIRECTIVES.keys()):
        raise ValueError(
            f"The date format {date_format!r} has unsupported directives: {', '.join(unknown)}"
        )
    date_parts = (
        directive.lower().replace("b", "m")
        for directive in directives
        if directive in _DIRECTIVES
    )
    return sorted(date_parts) == ["%d", "%m", "%y"]


def parse_date_with_formats(text: Column, formats: Iterable[str]) -> Column:
    """Parse ``text`` with the first format that matches the entire string and yields a valid date.

    Formats use ``strptime`` directives, so ``%y`` is a year from 1969 to 2068. Formats that don't specify a
    complete date are skipped.
    """
    patterns = [
        _format_to_regex(date_format)
        for date_format in formats
        if is_complete_date_format(date_format)
    ]
    return F.coalesce(
        *(_parse_date_with_regex(text, pattern) for pattern in patterns),
        F.lit(None).cast("date"),
    )


def infer_date(text: Column) -> Column:
    """Parse a three-part date that starts or ends with a four-digit year, preferring day-first over month-first.

    A trailing ``HH:MM`` is ignored. Partial dates return null rather than being filled in from the current date.
    """
    patterns = [
        "[-/. ]".join(layout) + r"(?: \d\d:\d\d)?" for layout in _FALLBACK_LAYOUTS
    ]
    return F.coalesce(*(_parse_date_with_regex(text, pattern) for pattern in patterns))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _format_to_regex(date_format: str) -> str:
    return "".join(
        _ALL_DIRECTIVES.get(token) or re.escape(token)
        for token in re.split("(%.)", date_format)
    )


def _parse_date_with_regex(text: Column, pattern: str) -> Column:
    # Spark's date parser throws on a mismatch, which is slow, so only parse text that matches the regex.
    anchored_pattern = rf"(?i)\A{pattern}\z"
    spark_format = "yyyy-MMM-d" if _MONTH_ABBR_LOOKAHEAD in pattern else "yyyy-M-d"
    if _DIRECTIVES["%y"] in pattern:
        reordered = F.regexp_replace(
            text, anchored_pattern, "${shortYear}-${month}-${day}"
        )
        reordered = F.concat(F.when(reordered < "69", "20").otherwise("19"), reordered)
    else:
        reordered = F.regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
    return F.when(
        F.rlike(text, F.lit(anchored_pattern)), F.try_to_date(reordered, spark_format)
    )
