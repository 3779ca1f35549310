"""An exactly-once sink for running aggregates, and reading its latest values.

In update mode a streaming aggregation emits, per micro-batch, the current
value of every key that changed. Each micro-batch is written to its own
``batch_id`` partition, replacing that partition on a retry, so a restarted
query never double-counts. The current table is, per key, the row of the
highest batch. Only changed keys are written, so each batch costs the size of
its changes, not of the whole result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.sources.tables import path_exists

BATCH = "batch_id"


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """Per key, the values written by the highest batch (null keys are keys too); no rows if no batch was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*keys, *values)
    log = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to consume its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
