"""Walking groups of rows inside a partition that is sorted by group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def groups_of(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each group; a group can span batches, and only one is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        bounds = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:], strict=False):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the components of a symmetric boolean matrix, as two index arrays."""
    left, right = [], []
    rest = linked.any(1)
    while rest.any():
        front = np.array([int(rest.argmax())])
        rest[front] = False
        while len(front):
            found = np.flatnonzero(linked[front].any(0) & rest)
            rest[found] = False
            if len(found):
                left.append(front[linked[front][:, found].argmax(0)])
                right.append(found)
            front = found
    none = np.empty(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)
