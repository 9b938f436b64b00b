"""Merging micro-batch results into versioned tables.

The version written for micro-batch ``b`` is computed from the latest
version committed before ``b``, so replaying a batch after a failure
rewrites the same version with the same rows instead of counting twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from storelens.sources.versioned import VersionedTable


def versioned_merge(target: VersionedTable,
                    merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing ``merge(previous, batch)`` as version ``batch_id``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        previous_version = target.latest(before=batch_id)
        previous = None if previous_version is None else target.read(previous_version)
        target.commit(merge(previous, batch), batch_id)
    return apply
