"""Run log for warehouse loads: one row per run, including runs that did not complete."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa

from chartmill.plans.sinks import last_id
from chartmill.sources.schemas import RUNS, WAREHOUSE_SCHEMAS
from chartmill.sources.warehouse import Transaction, Warehouse

_UNFINISHED_RUNS_KEY = "unfinished_runs"


@dataclass(frozen=True)
class Run:
    """A run log record. ``records_flagged`` is a warehouse-wide total; the other counters are per run."""

    id: int
    started_at: datetime
    finished_at: datetime | None = None
    files_received: int = 0
    files_processed: int = 0
    files_failed: int = 0
    files_duplicate: int = 0
    records_flagged: int = 0
    notes: str | None = None


def start_run(warehouse: Warehouse, started_at: datetime) -> Run:
    """Allocate the next run id in a separate commit, which prevents any earlier in-progress run from committing."""
    with warehouse.transaction() as tx:
        unfinished_runs = tx.properties.setdefault(_UNFINISHED_RUNS_KEY, [])
        run = Run(
            (unfinished_runs[-1][0] if unfinished_runs else last_id(tx, RUNS)) + 1,
            started_at,
        )
        unfinished_runs.append((run.id, started_at.isoformat()))
    return run


def finish_run(tx: Transaction, run: Run) -> None:
    """Log a completed run. Earlier aborted runs are logged first, with a null finish time and zero counters."""
    aborted_runs = [
        Run(run_id, datetime.fromisoformat(started_at), notes="stopped")
        for run_id, started_at in tx.properties.pop(_UNFINISHED_RUNS_KEY, [])
        if run_id != run.id
    ]
    arrow_table = pa.Table.from_pylist(
        [asdict(entry) for entry in (*aborted_runs, run)]
    )
    tx.append(
        RUNS, tx.spark.createDataFrame(arrow_table, WAREHOUSE_SCHEMAS[RUNS]).coalesce(1)
    )
    tx.record(RUNS, last_id=run.id)
