"""Fault injection for verifying that a job can be rerun after a crash."""

from __future__ import annotations

from collections.abc import Callable, Collection
from threading import Lock

from cupel.storage.lake import Lake, Table


class _SimulatedFailure(Exception):
    """Raised to abort the job under test."""


class _FaultInjectingLake(Lake):
    """A lake that fails immediately after any trigger table is published and rejects all later publishes."""

    def __init__(self, lake: Lake, trigger_tables: Collection[str]):
        super().__init__(lake.spark, lake.root, catalog=lake.catalog)
        self._watched = trigger_tables
        self._has_stopped = False
        self._lock = Lock()

    def record(self, table: Table) -> Table:
        with self._lock:
            if not self._has_stopped:
                super().record(table)
                self._has_stopped = table.name in self._watched
            if self._has_stopped:
                raise _SimulatedFailure
        return table


def abort_after_first_publish(
    lake: Lake, trigger_tables: Collection[str], job: Callable[[Lake], object]
) -> bool:
    """Run `job` and abort it as soon as it publishes one of `trigger_tables`. Return whether it was aborted."""
    try:
        job(_FaultInjectingLake(lake, trigger_tables))
    except _SimulatedFailure:
        return True
    return False
