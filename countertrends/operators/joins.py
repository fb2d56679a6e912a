"""Joins against small sides.

A broadcast hint is given only when the small side has a row bound that is
known from how it was built (a top-k, a per-month table of k centroids)
and that bound is under ``MAX_BROADCAST_ROWS``.  Otherwise no hint is
given: Spark then broadcasts only when its size estimate, or adaptive
execution's measured shuffle size, is under the broadcast threshold, and
falls back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 row_bound: int | None = None, null_safe: bool = False) -> DataFrame:
    """``big.join(small)``, broadcasting ``small`` only under a proven row bound.

    With ``null_safe`` the key columns (names in ``on``) are compared with
    ``<=>``.  Such a condition infers no not-null filter, so when both
    sides come from one subplan (a ranking joined back to its own input)
    the subplan is not altered on one side and its exchanges are reused.
    """
    bounded = row_bound is not None and row_bound <= MAX_BROADCAST_ROWS
    if not null_safe:
        return big.join(F.broadcast(small) if bounded else small, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    renamed = small.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in small.columns])
    if bounded:
        renamed = F.broadcast(renamed)
    condition = [big[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return big.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])
