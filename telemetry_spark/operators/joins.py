"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows and bytes is shipped to every task; beyond
# either the plan falls back to a shuffle join.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 2**20


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES``, else None.

    The check runs one small job over ``df`` (only up to ``max_rows + 1``
    rows are counted), so the size of what is broadcast is proven, not
    estimated.  ``max_rows`` defaults to ``BROADCAST_MAX_ROWS``.
    """
    if max_rows is None:
        max_rows = BROADCAST_MAX_ROWS
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) if t == "string" else F.lit(8) for c, t in df.dtypes), F.lit(0))
    n, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if n <= max_rows and total <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return None


def key_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join raw rows to a key-indexed table.

    If ``small`` is provably small it is broadcast and ``big`` is not shuffled;
    otherwise adaptive execution splits the hot keys of a plain join.
    """
    side = bounded_broadcast(small)
    return big.join(small if side is None else side, key, how)
