"""Zone pruning for upserts: look up each new fact only in the zones that could hold a row it replaces.

A fact's id is a hash that includes its document id. Stored facts are therefore partitioned into three zones:

* ``OWNED`` facts have an id derived from a document id that has a claim. Only a redelivery of that document can
  replace them, which deduplication by document id prevents.
* ``SHARED`` facts have an id derived without a document id. Any file that lacks one can replace them.
* ``DEFAULT_ZONE`` facts have no guarantees: they have no claim, or an id of unknown origin. Only imported history and
  other writers produce such rows, and every new fact is checked against them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import MaterializedResult, stage
from chartmill.cluster.skew import semi_join_on_keys
from chartmill.functions.text import is_null_or_empty
from chartmill.operators.facts import claim_id
from chartmill.operators.labs import result_id
from chartmill.operators.medicines import medication_id
from chartmill.sources.schemas import CLAIMS, LAB_RESULTS, MEDICATIONS, WIDE_TABLE
from chartmill.sources.warehouse import DEFAULT_ZONE, ZONE_COLUMN, Snapshot, Transaction

OWNED = "owned"
SHARED = "shared"
# The primary key column of each table that is partitioned by zone.
ROW_KEYS = {CLAIMS: "id", LAB_RESULTS: "id", MEDICATIONS: "id", WIDE_TABLE: "claim_id"}
# A medication's list position is part of its id but is not stored. Rows beyond this limit stay in the default zone.
_MAX_POSITIONS_CHECKED = 64


@dataclass(frozen=True)
class ZoneRouting:
    """The pre-load folders of each table and zone, and the conditions for searching beyond the default zone.

    ``without_id`` is true if any document in the load lacks an id. ``resent`` holds the ids with a stored claim.
    """

    folders: Mapping[tuple[str, str], Sequence[str]]
    without_id: bool
    resent: MaterializedResult | None

    @classmethod
    def of(
        cls,
        snapshot: Snapshot,
        documents: DataFrame,
        max_rows: int,
        ids_are_new: bool,
        without_id: bool,
    ) -> ZoneRouting:
        """Build the routing for up to ``max_rows`` documents, looking up their ids unless they are known to be new."""
        resent = None
        if not ids_are_new and not snapshot.is_empty(CLAIMS):
            document_ids = documents.filter(~is_null_or_empty("document_id")).select(
                "document_id"
            )
            candidate_ids = snapshot.read_near(
                CLAIMS, document_ids, document_ids.columns, max_rows
            ).select("document_id")
            resent = stage(
                semi_join_on_keys(
                    candidate_ids, document_ids, document_ids.columns, max_rows
                ).distinct(),
                "resent",
            )
        folders = {
            (table, zone): snapshot.folders(table, zone)
            for table in ROW_KEYS
            for zone in (OWNED, SHARED, DEFAULT_ZONE)
        }
        return cls(folders, without_id, resent if resent and resent.count else None)

    def take_out(
        self, tx: Transaction, table: str, rows: DataFrame, max_rows: int
    ) -> DataFrame | None:
        """Delete and return the pre-load rows whose keys match ``rows``, or return ``None`` if there are none."""
        key = ROW_KEYS[table]
        folders_before = tx.folders(table)
        deleted = [
            tx.delete(
                table,
                lookup_keys,
                ["document_id", key] if zone == OWNED else [key],
                count,
                self.folders[table, zone],
            )
            for zone, lookup_keys, count in self._searches(
                table, rows.select("document_id", key), max_rows
            )
        ]
        return (
            reduce(DataFrame.union, deleted)
            if tx.folders(table) != folders_before
            else None
        )

    def earlier_rows(
        self, snapshot: Snapshot, table: str, documents: DataFrame, max_rows: int
    ) -> DataFrame | None:
        """Return the table's pre-load rows for these document ids, or ``None`` if no zone could contain any."""
        document_ids = documents.select("document_id").filter(
            F.isnotnull("document_id")
        )
        matches = [
            snapshot.read_matching(
                table,
                lookup_keys,
                document_ids.columns,
                count,
                self.folders[table, zone],
            )
            for zone, lookup_keys, count in self._searches(
                table, document_ids, max_rows
            )
        ]
        return reduce(DataFrame.union, matches) if matches else None

    def _searches(
        self, table: str, rows: DataFrame, max_rows: int
    ) -> Iterator[tuple[str, DataFrame, int]]:
        """Yield each zone to search, with the keys to look up in it and an upper bound on their count."""
        if self.folders[table, DEFAULT_ZONE]:
            yield DEFAULT_ZONE, rows, max_rows
        keys_by_zone = {}
        if self.without_id:
            keys_by_zone[SHARED] = rows.filter(is_null_or_empty("document_id"))
        if self.resent:
            keys_by_zone[OWNED] = semi_join_on_keys(
                rows, self.resent.frame, ["document_id"], self.resent.count
            )
        for zone, lookup_keys in keys_by_zone.items():
            if self.folders[table, zone]:
                # These keys are usually few even in a large load; once counted, they can be pushed down to the scan.
                staged_keys = stage(lookup_keys, zone)
                yield zone, staged_keys.frame, staged_keys.count


def with_load_zones(rows: DataFrame) -> DataFrame:
    """Add ``ZONE_COLUMN`` to rows that a load produced and writes together with their claims."""
    return rows.withColumn(
        ZONE_COLUMN, F.when(is_null_or_empty("document_id"), SHARED).otherwise(OWNED)
    )


def with_validated_zones(
    rows: DataFrame, table: str, orphan_ids: DataFrame | None = None
) -> DataFrame:
    """Add ``ZONE_COLUMN`` to rows of any origin by recomputing their ids. ``orphan_ids`` are those without a claim."""
    is_valid = _has_standard_id(table)
    if orphan_ids is not None:
        rows = rows.join(
            orphan_ids.select(F.col("document_id").alias(ZONE_COLUMN)),
            F.col("document_id") == F.col(ZONE_COLUMN),
            "left",
        )
        is_valid &= F.isnull(ZONE_COLUMN)
    return rows.withColumn(
        ZONE_COLUMN,
        F.when(~is_valid, DEFAULT_ZONE)
        .when(is_null_or_empty("document_id"), SHARED)
        .otherwise(OWNED),
    )


def find_orphan_document_ids(facts: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the document ids of facts with no valid claim, staged so Spark can decide whether to broadcast them."""
    document_ids = (
        facts.filter(~is_null_or_empty("document_id")).select("document_id").distinct()
    )
    return stage(
        document_ids.join(
            claims.filter(_has_standard_id(CLAIMS)), "document_id", "left_anti"
        ),
        "orphans",
    ).frame


def _has_standard_id(table: str) -> Column:
    stored_id = F.col(ROW_KEYS[table])
    if table == LAB_RESULTS:
        result_texts = F.array("result_text", "result_text_original")
        return F.exists(
            result_texts,
            lambda result: stored_id.eqNullSafe(
                result_id(F.col("test_name_original"), result)
            ),
        )
    if table == MEDICATIONS:
        positions = F.sequence(F.lit(0), F.lit(_MAX_POSITIONS_CHECKED - 1))
        return F.exists(
            positions, lambda position: stored_id.eqNullSafe(medication_id(position))
        )
    return stored_id.eqNullSafe(claim_id())
