"""Running per-state row counts and payment totals over arriving provider rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import cents, cents_to_dollars
from claimscope.operators.cleaning import curate
from claimscope.session import run_dir
from claimscope.sources.tables import stream_location
from claimscope.streaming.sinks import batch_log_writer, latest_per_key, run_to_end


def raw_provider_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """Raw provider rows arriving as Parquet files in ``folder``, at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(S.RAW_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def state_totals_query(rows: DataFrame, sink_path: str, checkpoint: str):
    """Start the running totals: curated rows counted and their cents summed per state."""
    totals = curate(rows).groupBy(S.STATE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(cents(S.PAYMENT)).alias("cent_sum"),
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_state_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current totals: one row per state with its rows and total payment in dollars."""
    latest = latest_per_key(spark, sink_path, [S.STATE], ["row_count", "cent_sum"], f"{S.STATE} string, row_count long, cent_sum decimal(38,0)")
    return latest.select(S.STATE, "row_count", cents_to_dollars("cent_sum").alias("total_payment"))


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw provider table through the running totals and return the final totals."""
    root = run_dir(spark, "state-totals")
    query = state_totals_query(
        raw_provider_stream(spark, *stream_location(spark, data_dir, "provider_rows")), f"{root}/totals", f"{root}/checkpoint"
    )
    run_to_end(query)
    return read_state_totals(spark, f"{root}/totals")
