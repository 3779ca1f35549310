"""Merging a batch of rows into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Key hashes that :func:`possible_matches` tells apart, which bounds what it broadcasts.
SLOTS = 1 << 22


def possible_matches(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids``, and some others: a first sieve for large rows, which stay where they are.

    Only hashes of the ids are sent to the rows, however many ids there are.
    Join what is left with ``ids`` to find the true matches.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    slots = ids.select(slot.alias("_slot")).distinct()
    return rows.join(F.broadcast(slots), slot == F.col("_slot"), "left_semi")


def upsert(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The table after merging ``batch`` by ``key``: batch rows replace or add, others stay.

    Expects at most one batch row per key; rows with a null key replace
    nothing. Each side is read once, and merging the same batch again changes
    nothing but the rows with a null key.
    """
    old = table.select(F.struct("*").alias("_old"))
    new = batch.select(F.struct(*table.columns).alias("_new"))
    merged = old.join(new, F.col(f"_old.{key}") == F.col(f"_new.{key}"), "full_outer")
    row = F.coalesce("_new", "_old")
    return merged.select(row.alias("_row")).select("_row.*")
