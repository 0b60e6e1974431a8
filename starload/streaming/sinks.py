"""Micro-batch sinks that publish through a lake's run manifest.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id.  Every handler here records the last batch id it committed in the
same manifest commit as its output, and skips a batch it has already
committed, so each micro-batch takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from starload.operators.upsert import upsert
from starload.sources.store import Lake, LakeState


def _marker(name: str) -> str:
    return f"stream/{name}/last_batch"


def already_committed(state: LakeState, name: str, batch_id: int) -> bool:
    """True when ``batch_id`` of stream ``name`` was committed before."""
    last = state.entries.get(_marker(name))
    return last is not None and batch_id <= int(last)


def commit_batch(lake: Lake, state: LakeState, name: str, batch_id: int, entries: dict[str, str | None]) -> LakeState:
    """Commit a micro-batch's outputs together with its batch id."""
    return lake.commit(state.run + 1, {**entries, _marker(name): str(batch_id)})


class UpsertSink:
    """Merge each micro-batch of an ``update``-mode aggregation into a result table.

    The batch carries the new values of the groups that changed; they
    replace the stored rows with equal keys (null keys match null keys).
    Each batch writes a new snapshot of the result table, so the table
    should be a summary (bounded by its number of groups), not raw rows.
    """

    def __init__(self, lake: Lake, table: str, keys: list[str]):
        self.lake = lake
        self.table = table
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.lake.state()
        if already_committed(state, self.table, batch_id):
            return
        current = self.lake.table(self.table, state)
        merged = batch if current is None else upsert(current, batch, self.keys, check=False, null_safe=True)
        path = self.lake.write_snapshot(self.table, state.run + 1, merged)
        commit_batch(self.lake, state, self.table, batch_id, {f"gold/{self.table}": path})

    def result(self) -> DataFrame | None:
        return self.lake.table(self.table)


class PartSink:
    """Append each micro-batch as a new committed part of one or more tables.

    ``split`` turns a batch into named outputs (for example good rows and
    quarantined rows); each becomes ``<table>/part=<run>`` and all are
    committed together with the batch id.
    """

    def __init__(self, lake: Lake, name: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
        self.lake = lake
        self.name = name
        self.split = split

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.lake.state()
        if already_committed(state, self.name, batch_id):
            return
        run = state.run + 1
        entries: dict[str, str | None] = {}
        # Several outputs come from one micro-batch: read its files once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, df in self.split(batch).items():
                path = f"{self.lake.root}/{table}/part={run:06d}"
                df.write.mode("overwrite").parquet(path)
                entries[f"parts/{table}/{run:06d}"] = path
        finally:
            batch.unpersist()
        commit_batch(self.lake, state, self.name, batch_id, entries)

    def parts(self, table: str) -> list[str]:
        prefix = f"parts/{table}/"
        return [v for k, v in sorted(self.lake.state().entries.items()) if k.startswith(prefix)]
