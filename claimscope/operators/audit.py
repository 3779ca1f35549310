"""Checks of a finished load: row counts on both sides and repeated provider ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope import schema as S

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


def load_audit(source: DataFrame, loaded: DataFrame, key: str = S.NPI) -> DataFrame:
    """One row: source and loaded row counts, repeated keys in the load, and a status.

    ``duplicate_keys`` is the number of non-null keys in the load minus the
    number of distinct ones. The status is SUCCEEDED when something was
    loaded, the counts agree and no key repeats. The two sides are counted
    separately and combined as a two-row union, never by a join.
    """
    src = source.agg(F.count(F.lit(1)).alias("n")).select(F.lit("source").alias("side"), "n", F.lit(None).cast("long").alias("dup"))
    dst = loaded.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(key) - F.count_distinct(key)).alias("dup"),
    ).select(F.lit("loaded").alias("side"), "n", "dup")
    both = src.unionByName(dst).agg(
        F.max(F.when(F.col("side") == "source", F.col("n"))).alias("source_rows"),
        F.max(F.when(F.col("side") == "loaded", F.col("n"))).alias("loaded_rows"),
        F.max(F.when(F.col("side") == "loaded", F.col("dup"))).alias("duplicate_keys"),
    )
    ok = (F.col("loaded_rows") > 0) & (F.col("loaded_rows") == F.col("source_rows")) & (F.col("duplicate_keys") == 0)
    return both.withColumn("status", F.when(ok, F.lit(SUCCEEDED)).otherwise(F.lit(FAILED)))


def audit_by_partition(source: DataFrame, loaded: DataFrame, partition_col: str = S.STATE) -> DataFrame:
    """Source and loaded row counts per partition value, with 'match' or 'mismatch'.

    Source values are compared as a partitioned folder stores them: an empty
    value counts under null. Both sides are tagged and aggregated together, so
    a value present on one side only still gets a row.
    """
    as_stored = F.when(F.col(partition_col) == "", F.lit(None)).otherwise(F.col(partition_col))
    tagged = source.select(as_stored.alias(partition_col), F.lit(1).alias("_s"), F.lit(0).alias("_l")).unionByName(
        loaded.select(partition_col, F.lit(0).alias("_s"), F.lit(1).alias("_l"))
    )
    counts = tagged.groupBy(partition_col).agg(
        F.sum("_s").cast("long").alias("source_rows"), F.sum("_l").cast("long").alias("loaded_rows")
    )
    return counts.withColumn(
        "status", F.when(F.col("source_rows") == F.col("loaded_rows"), F.lit("match")).otherwise(F.lit("mismatch"))
    )
