"""Text normalization, join keys and deterministic row IDs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode White_Space property, and the regex class that matches them.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_null_or_empty(text: Column | str) -> Column:
    """Return true if the text is null or empty. The result is never null."""
    return null_to_empty(text) == ""


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_match_key(text: Column | str) -> Column:
    """Normalize to lowercase ASCII words separated by single spaces, so lookups ignore case and punctuation."""
    return F.trim(F.regexp_replace(F.lower(null_to_empty(text)), "[^a-z0-9]+", " "))


def normalize_newlines(text: Column) -> Column:
    """Convert CRLF and lone CR to LF, so that copies from different platforms have the same hash."""
    converted = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.when(text.contains("\r"), converted).otherwise(text)


def stable_id(*parts: Column) -> Column:
    """Return the hex SHA-256 of the parts joined by ``|``. Nulls are treated as empty strings, not skipped."""
    return F.sha2(
        F.concat_ws("|", *(null_to_empty(part.cast("string")) for part in parts)), 256
    )


def join_notes(notes: Column | str) -> Column:
    """Join an array of notes with ``"; "``, skipping null and empty elements. A null array returns null."""
    return F.array_join(F.array_remove(notes, ""), "; ")


def format_double(value: Column) -> Column:
    """Format a double for display: ``12000000.0`` and ``0.0005`` rather than ``1.2E7`` and ``5.0E-4``.

    Magnitudes below 1e-4 or at least 1e16 use scientific notation, as in ``5e-05``.
    """
    as_string = value.cast("string")
    fixed_point = F.regexp_replace(
        value.try_cast("decimal(38,22)").cast("string"), r"(?<=\d)0+$", ""
    )
    scientific = F.format_string(
        "%se%+03d",
        F.regexp_replace(as_string, r"(\.0)?E.*", ""),
        F.substring_index(as_string, "E", -1).try_cast("int"),
    )
    magnitude = F.abs(value)
    return (
        F.when(~as_string.contains("E"), as_string)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(scientific)
    )
