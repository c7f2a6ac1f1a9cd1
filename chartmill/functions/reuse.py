"""Memoization of large column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize a column-building function per Spark application. Its arguments must be hashable.

    Every expression node costs several JVM calls, which adds up to seconds for a full document layout. Columns are
    immutable, so a streaming job can build them once instead of once per batch.
    """

    @lru_cache(maxsize=32)
    def cached_build(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
