"""Resumable loading for large star schemas, with one commit per table so that completed tables survive a failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from parcelstar.model import Table
from parcelstar.plans.warehouse.loading import Warehouse
from parcelstar.plans.warehouse.screening import LoadRules


def get_committed_runs(warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """Map each table committed under ``load_id`` to the number of the run that committed it."""
    metadata = warehouse.store.notes
    return dict(metadata["committed"]) if metadata.get("load_id") == load_id else {}


def load_or_resume(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    rules: LoadRules,
    load_id: str,
    may_commit: Callable[[Table], bool] = lambda table: True,
) -> bool:
    """Load the tables not yet committed under ``load_id``, and return whether the load is complete.

    A table, its quarantined rows and its commit metadata are committed atomically, so a restart needs no other state.
    Uncommitted files from an interrupted run are never read. ``may_commit`` is called after each table is written; a
    caller that has timed out or lost its lock can return False to abort the run.

    Each table is visible in the store once committed. The catalog serves the previous star until all are committed.
    """
    store = warehouse.store
    committed_runs = get_committed_runs(warehouse, load_id)
    run_number = max(committed_runs.values(), default=0) + 1
    for table in warehouse.star.tables:
        if table.name in committed_runs:
            continue
        write_results = warehouse.write(table, tables[table.name], rules, store.tables)
        if not may_commit(table):
            return False
        committed_runs = {**committed_runs, table.name: run_number}
        store.commit(
            write_results, notes={"load_id": load_id, "committed": committed_runs}
        )
    warehouse.register()
    return True
