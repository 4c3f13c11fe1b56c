"""Keyed result tables updated from streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsrank.sources.store import StageStore


def upsert(store: StageStore, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Commit a new version of ``name``: its rows whose keys are not in
    ``rows``, plus ``rows``. Rows carry full current values (update output
    mode), so replaying a batch commits the same table."""
    if store.has(name):
        current = store.read(name)
        rows = current.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    return store.write(rows, name)
