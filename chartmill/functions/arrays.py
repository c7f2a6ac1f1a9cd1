"""Array-based helpers for row-level expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark doesn't eliminate common subexpressions inside array lambdas or across CASE branches, so an expensive
    value would otherwise be recomputed on each use.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant_array(
    values: Iterable[str | int | None], element_type: str = "string"
) -> Column:
    """Build a constant array, sent to the JVM as a single literal regardless of its length."""
    return F.parse_json(F.lit(json.dumps(list(values)))).cast(f"array<{element_type}>")
