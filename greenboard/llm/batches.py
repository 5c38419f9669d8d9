"""Helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], at_least: int) -> Iterator[pa.Table]:
    """Tables of at least `at_least` rows (the last may have fewer) that never
    cut a group of equal `keys`. The batches must arrive sorted by the keys,
    which must be integers without nulls. Holds one table and one group."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < at_least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cut = last_group_start(table, keys)
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
        held, rows = rest.to_batches(), rest.num_rows
        if not cut:
            at_least = max(at_least, 2 * rows)  # one group fills the table: look again once it has doubled
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def last_group_start(table: pa.Table, keys: list[str]) -> int:
    """Index of the first row of the last group of equal keys."""
    changes = group_starts(table, keys)
    return int(changes[-1])


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Indexes at which a new group of equal keys starts; the first is 0."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
