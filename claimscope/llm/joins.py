"""Joins to lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a lookup table of a few short columns is sent to every executor.
BROADCAST_ROWS = 200_000


def lookup(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it is small; otherwise Spark shuffles both sides.

    The rows are counted, so pass a table that has been checkpointed.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
