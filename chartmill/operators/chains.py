"""Order-dependent deduplication of interdependent files, parallelised over ordered slices.

A slice can't know whether an earlier slice will claim a key that both use, so it evaluates its files under every
possible assignment at once. Each of its first ``MAX_VARIABLES`` such keys becomes a boolean variable, and each decision
is a truth table over those variables, stored as a bitmask. Any further key is treated as unknown, so there are two
tables: ``surely`` (definitely accepted) and ``maybe`` (possibly accepted). The tables for the variable keys alone are
then used to determine each slice's actual assignment.

A dependency chain shares few keys between slices, so one pass resolves it at any length. When slices share many keys,
each key is effectively reserved for the first slice that uses it, and a pass resolves every file that does not depend
on a foreign key (one that an earlier slice also uses).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.cluster.scratch import stage
from chartmill.cluster.skew import semi_join_on_keys, with_group_aggregates
from chartmill.functions.arrays import constant_array
from chartmill.operators.fingerprints import BY_SECTION

MAX_VARIABLES = 6
# Truth tables have one bit for each of the 64 assignments of six variables, and are signed to match Spark's long type.
NEVER, ALWAYS = 0, -1
_VARIABLE_MASKS = [
    sum(1 << bit for bit in range(64) if bit >> var_idx & 1) - 2**64
    for var_idx in range(MAX_VARIABLES)
]

_SCAN_SCHEMA = pa.schema(
    {
        "slice": pa.int32(),
        "file_order": pa.string(),
        "surely": pa.int64(),
        "maybe": pa.int64(),
        "keys": pa.list_(pa.string()),
        "variables": pa.list_(pa.struct({"key": pa.string(), "truth": pa.int64()})),
    }
)


def qualified_key_names(free_keys: Column | str) -> Column:
    """Concatenate each (``rule``, ``key``) pair into a single string."""
    return F.transform(
        free_keys, lambda entry: F.concat_ws(" ", entry["rule"], entry["key"])
    )


def walk_partitions(files: DataFrame) -> DataFrame:
    """Return the ``file_order`` of each accepted file. Requires that no two partitions share a key.

    Each file has ``free_keys`` (unclaimed keys that other files may also use) and ``section_count`` (the number of
    sections it can still contribute).
    """
    return (
        _scan_slices(_to_scan_steps(files.withColumn("slice", F.lit(0))))
        .where(F.col("surely") == ALWAYS)
        .select("file_order")
    )


def walk_slices(files: DataFrame, slices: int) -> DataFrame:
    """Return the ``file_order`` of the files that one pass proves accepted. The first slice is always fully resolved.

    Each file has a zero-based ``slice``. If two files share a key, the earlier one must not be in a later slice.
    """
    steps = _to_scan_steps(files)
    slice_keys = steps.select(
        "slice", F.explode(F.concat("own", "sections")).alias("key")
    ).distinct()
    with_first_slice = with_group_aggregates(
        slice_keys, ["key"], ["slice"], first=(F.min, F.col("slice"))
    )
    foreign_keys = with_first_slice.where("first < slice").selectExpr(
        "slice", "key AS foreign_key"
    )
    scanned = _scan_slices(
        steps.unionByName(foreign_keys, allowMissingColumns=True).repartitionById(
            slices, "slice"
        )
    )
    scanned = stage(scanned, "walked").frame
    feasible_mask = F.get(
        constant_array(_find_feasible_assignments(scanned, slices), "bigint"), "slice"
    )
    return scanned.where(
        F.col("surely").bitwiseAND(feasible_mask) == feasible_mask
    ).select("file_order")


class _SliceState:
    """Tracks the assignments under which each key is definitely or possibly claimed by earlier slices and files."""

    def __init__(self, number: int):
        self.number = number
        self.foreign_keys: set[str] = set()
        self._surely = defaultdict(int)
        self._maybe = defaultdict(int)
        self._unused = list(_VARIABLE_MASKS)

    def judge(
        self,
        file_keys: Sequence[str],
        sections: Sequence[str],
        has_private_section: bool,
    ) -> dict:
        keys = [*file_keys, *sections]
        variables = [
            {"key": key, "truth": mask} for key in keys if (mask := self._meet(key))
        ]

        def acceptance_mask(claimed: dict[str, int]) -> int:
            no_new_sections = (
                NEVER
                if has_private_section
                else reduce(and_, (claimed[key] for key in sections), ALWAYS)
            )
            return ~reduce(or_, (claimed[key] for key in file_keys), no_new_sections)

        surely = acceptance_mask(self._maybe)
        maybe = acceptance_mask(self._surely)
        for key in keys:
            self._surely[key] |= surely
            self._maybe[key] |= maybe
        return {
            "slice": self.number,
            "surely": surely,
            "maybe": maybe,
            "keys": keys,
            "variables": variables,
        }

    def _meet(self, key: str) -> int:
        """Allocate a variable on a foreign key's first use and return its mask, or ``NEVER`` if none is allocated."""
        if key not in self.foreign_keys:
            return NEVER
        self.foreign_keys.remove(key)
        mask = self._unused.pop() if self._unused else NEVER
        self._surely[key], self._maybe[key] = mask, mask or ALWAYS
        return mask


def _to_scan_steps(files: DataFrame) -> DataFrame:
    file_keys = qualified_key_names(
        F.filter("free_keys", lambda entry: entry["rule"] != BY_SECTION)
    )
    section_keys = qualified_key_names(
        F.filter("free_keys", lambda entry: entry["rule"] == BY_SECTION)
    )
    has_private_section = (F.col("section_count") > F.size(section_keys)).alias(
        "has_private_section"
    )
    return files.select(
        "slice",
        "file_order",
        file_keys.alias("own"),
        section_keys.alias("sections"),
        has_private_section,
    )


def _scan_slices(steps: DataFrame) -> DataFrame:
    """Scan each slice in file order. Foreign-key rows have a null ``file_order``, so they sort first in their slice."""
    return steps.sortWithinPartitions("slice", "file_order").mapInArrow(
        _scan_sorted_batches, from_arrow_schema(_SCAN_SCHEMA)
    )


def _scan_sorted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = _SliceState(0)
    for batch in batches:
        decisions = []
        for row in batch.to_pylist():
            if row["slice"] != state.number:
                state = _SliceState(row["slice"])
            if row["file_order"] is None:
                state.foreign_keys.add(row["foreign_key"])
            else:
                decision = state.judge(
                    row["own"], row["sections"], row["has_private_section"]
                )
                decisions.append(decision | {"file_order": row["file_order"]})
        yield pa.RecordBatch.from_pylist(decisions, _SCAN_SCHEMA)


def _find_feasible_assignments(scanned: DataFrame, slices: int) -> list[int]:
    """Return, for each slice, a bitmask of the assignments consistent with the results of earlier slices.

    Only the variables (at most ``MAX_VARIABLES`` per slice) are collected to the driver, each with the truth tables
    of every slice that uses its key.
    """
    variables = scanned.select("slice", F.inline("variables"))
    key_uses = scanned.select(
        "slice", "surely", "maybe", F.explode("keys").alias("key")
    )
    key_claims = semi_join_on_keys(
        key_uses, variables, ["key"], MAX_VARIABLES * slices
    ).groupBy("slice", "key")
    slice_vars = defaultdict(list)
    slice_claims = defaultdict(list)
    for slice_id, *variable in variables.collect():
        slice_vars[slice_id].append(variable)
    for slice_id, *claim in key_claims.agg(
        F.bit_or("surely"), F.bit_or("maybe")
    ).collect():
        slice_claims[slice_id].append(claim)

    claimed = set()
    maybe_claimed = set()
    feasible = []
    for slice_id in range(slices):
        constraints = (
            mask if key in claimed else ALWAYS if key in maybe_claimed else ~mask
            for key, mask in slice_vars[slice_id]
        )
        feasible.append(reduce(and_, constraints, ALWAYS))
        claimed.update(
            key
            for key, surely, _ in slice_claims[slice_id]
            if surely & feasible[-1] == feasible[-1]
        )
        maybe_claimed.update(
            key for key, _, maybe in slice_claims[slice_id] if maybe & feasible[-1]
        )
    return feasible
