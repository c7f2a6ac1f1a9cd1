"""Sort keys for ordering files with a plain string comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No file system allows NUL in a name, and it sorts before every other character.
_SEGMENT_SEPARATOR = "\x00"


def path_sort_key(path: Column | str = "file_path") -> Column:
    """Build a key that sorts paths segment by segment, by code point, so that ``a/x`` comes before ``a-b/x``."""
    return F.replace(path, F.lit("/"), F.lit(_SEGMENT_SEPARATOR))


def path_from_sort_key(sort_key: Column | str) -> Column:
    """Recover the path from a :func:`path_sort_key` value."""
    return F.replace(sort_key, F.lit(_SEGMENT_SEPARATOR), F.lit("/"))


def with_tie_breaker(sort_key: Column, tie_breaker: Column) -> Column:
    """Append a tie-breaker to a sort key, preserving the order of unequal keys."""
    return F.concat(sort_key, F.lit(2 * _SEGMENT_SEPARATOR), tie_breaker)


def time_sort_key(timestamp: Column | str) -> Column:
    """Encode a timestamp as a fixed-width string that sorts chronologically."""
    non_negative_micros = F.unix_micros(timestamp) + 2**62
    return F.lpad(non_negative_micros.cast("string"), 19, "0")


def arrival_sort_key(
    landed_at: Column | str = "landed_at", path: Column | str = "file_path"
) -> Column:
    """Build a key that sorts files by landing time, then by path."""
    return F.concat(time_sort_key(landed_at), path_sort_key(path))
