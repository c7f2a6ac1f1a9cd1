"""Fault injection: fail a load at the worst possible point to verify on real storage that a restart recovers."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame

from chartmill.cluster.scratch import MaterializedResult
from chartmill.plans.ingest import ingest_files
from chartmill.rules import RuleSet
from chartmill.sources.schemas import MEDICATIONS, RUNS, WIDE_TABLE
from chartmill.sources.warehouse import Transaction, Warehouse


class _SimulatedFailure(Exception):
    pass


def ingest_and_abort(
    files: DataFrame,
    rules: RuleSet,
    warehouse: Warehouse,
    fail_on_tables: Collection[str] = (MEDICATIONS, WIDE_TABLE, RUNS),
    **options: Any,
) -> None:
    """Start a load and abort it just before it writes any of ``fail_on_tables``, leaving its other writes in storage.

    By default the hash ledgers, claims and lab results are written but the medications are not. If uncommitted writes
    were visible, a restart would treat every file as already loaded and its medications would be lost.
    """

    class FailingTransaction(Transaction):
        def append(
            self, table: str, rows: DataFrame, in_ranges: bool = False, **totals: Column
        ) -> MaterializedResult:
            if table in fail_on_tables:
                raise _SimulatedFailure(table)
            return super().append(table, rows, in_ranges, **totals)

    try:
        ingest_files(
            files,
            rules,
            Warehouse(warehouse.spark, warehouse.root, FailingTransaction),
            **options,
        )
    except _SimulatedFailure:
        return
    raise ValueError(
        f"The load finished without writing any of: {', '.join(fail_on_tables)}"
    )
