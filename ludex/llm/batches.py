"""Handling the rows that Spark hands over in smaller parts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in order, at most ``rows`` at a time.

    Results that are larger than their texts are then sent back early instead of
    piling up for a whole batch.  Python workers live on between tasks, so freed
    memory goes back to the system at the end.
    """
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
