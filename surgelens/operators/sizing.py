"""Broadcasting a join side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest grouped result (rows) attached to ride rows by a broadcast.  One
# row per zone type is far below it; a free-text grouping column that
# explodes into many values falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` with a broadcast hint when it has at most ``max_rows`` rows.

    The rows are counted first (one job over ``side`` only), so the hint is
    never given to a side whose size grows with the data.  Beyond the limit
    the join stays a shuffle join, which adaptive execution may still
    re-plan from measured sizes.
    """
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side
