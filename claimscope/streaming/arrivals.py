"""Continuous validation of arrival notifications, with running verdict counts.

Redeliveries are dropped by notification id across micro-batches; the
deduplication state holds one id per notification and is kept in the
checkpoint, so a restart neither recounts nor forgets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.arrivals import parse_arrival_events, with_verdict
from claimscope.session import run_dir
from claimscope.sources.tables import stream_location
from claimscope.streaming.sinks import batch_log_writer, latest_per_key, run_to_end


# Most new files one micro-batch takes on, so a backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def event_stream(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Notifications arriving as Parquet files in ``folder``."""
    return (
        spark.readStream.schema(S.LANDING_EVENTS_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(folder)
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Each notification once: later deliveries of a seen id are ignored."""
    return events.dropDuplicates(["event_id"])


def event_hour(event_time_text) -> F.Column:
    """The record's event time truncated to the hour in UTC; null when unparseable."""
    ts = F.col(event_time_text).try_cast("timestamp")
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def verdict_counts_query(events: DataFrame, sink_path: str, checkpoint: str):
    """Start counting verdicts of first deliveries, per status code and reason."""
    checked = with_verdict(parse_arrival_events(first_deliveries(events)))
    counts = checked.groupBy("status_code", "reason").agg(F.count(F.lit(1)).alias("records"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_verdicts_query(events: DataFrame, sink_path: str, checkpoint: str):
    """Start counting verdicts per event-time hour and reason.

    A late notification counts in the hour its object was created, however
    late it is and whatever times other records carry: the state is one row per
    hour and reason, so no hour is ever closed. A record without a readable
    event time has a null hour.
    """
    checked = with_verdict(parse_arrival_events(first_deliveries(events))).withColumn(
        "event_hour", event_hour("event_time_text")
    )
    counts = (
        checked.groupBy("event_hour", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the notification table as a stream; return the final verdict counts."""
    root = run_dir(spark, "arrival-verdicts")
    run_to_end(verdict_counts_query(event_stream(spark, *stream_location(spark, data_dir, "landing_events")), f"{root}/counts", f"{root}/checkpoint"))
    return latest_per_key(spark, f"{root}/counts", ["status_code", "reason"], ["records"], "status_code int, reason string, records long").select(
        F.col("status_code").cast("int"), "reason", "records"
    )


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdicts per event-time hour over the notification stream; return the final counts."""
    root = run_dir(spark, "hourly-verdicts")
    run_to_end(hourly_verdicts_query(event_stream(spark, *stream_location(spark, data_dir, "landing_events")), f"{root}/counts", f"{root}/checkpoint"))
    return latest_per_key(spark, f"{root}/counts", ["event_hour", "reason"], ["records"], "event_hour timestamp, reason string, records long")
