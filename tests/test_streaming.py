"""Streams resume from their checkpoints: a restart neither loses nor recounts input."""

import os

from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.summaries import running_totals
from claimscope.operators.cleaning import curate
from claimscope.session import run_dir
from claimscope.streaming.sinks import run_to_end
from claimscope.streaming.totals import raw_provider_stream, read_state_totals, state_totals_query
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def test_state_totals_survive_restarts(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "provider_rows.parquet"))
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = run_dir(spark, "totals-test").replace("file:", "")
    landing, sink, checkpoint = f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"

    def run():
        run_to_end(state_totals_query(raw_provider_stream(spark, landing), sink, checkpoint))

    parts[0].write.mode("append").parquet(landing)
    run()
    parts[1].write.mode("append").parquet(landing)
    run()
    run()  # no new files: nothing changes
    parts[2].write.mode("append").parquet(landing)
    run()
    expected = running_totals(curate(raw), [S.STATE])
    assert_same_rows(spark_rows(read_state_totals(spark, sink)), spark_rows(expected))
    assert read_state_totals(spark, sink).agg(F.sum("row_count")).first()[0] == raw.count()


def _events_in_parts(spark, parts):
    events = spark.read.parquet(os.path.join(data_root(), "odd", "landing_events.parquet"))
    # Each delivery goes to a part by its position, so repeated deliveries of one id land in different parts.
    numbered = events.withColumn("_part", F.pmod(F.xxhash64("event_id", "received_at", F.coalesce("body", F.lit(""))), F.lit(parts)))
    return events, [numbered.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def test_verdict_counts_dedupe_across_batches_and_restarts(spark):
    from claimscope.operators.arrivals import dedupe_arrival_events, parse_arrival_events, with_verdict
    from claimscope.streaming.arrivals import event_stream, verdict_counts_query
    from claimscope.streaming.sinks import latest_per_key

    events, parts = _events_in_parts(spark, 3)
    root = run_dir(spark, "verdicts-test").replace("file:", "")
    for part in parts:
        part.write.mode("append").parquet(f"{root}/landing")
        run_to_end(verdict_counts_query(event_stream(spark, f"{root}/landing"), f"{root}/sink", f"{root}/checkpoint"))
    run_to_end(verdict_counts_query(event_stream(spark, f"{root}/landing"), f"{root}/sink", f"{root}/checkpoint"))
    got = latest_per_key(spark, f"{root}/sink", ["status_code", "reason"], ["records"], "status_code int, reason string, records long")
    first = dedupe_arrival_events(events).select("event_id", F.col("first_received_at").alias("received_at"), "body")
    expected = with_verdict(parse_arrival_events(first)).groupBy("status_code", "reason").count()
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_validated_ingest_loads_each_file_once(spark):
    from claimscope.operators.arrivals import parse_arrival_events
    from claimscope.plans.loads import ingest_validated
    from claimscope.sources.processed import read_partitioned
    from claimscope.streaming.arrivals import event_stream
    from claimscope.streaming.ingest import validated_ingest_query

    raw = spark.read.parquet(os.path.join(data_root(), "odd", "provider_rows.parquet"))
    events, parts = _events_in_parts(spark, 3)
    root = run_dir(spark, "validated-test").replace("file:", "")
    for part in parts:
        part.write.mode("append").parquet(f"{root}/landing")
        run_to_end(validated_ingest_query(event_stream(spark, f"{root}/landing"), raw, f"{root}/processed", f"{root}/checkpoint"))
    run_to_end(validated_ingest_query(event_stream(spark, f"{root}/landing"), raw, f"{root}/processed", f"{root}/checkpoint"))
    got = read_partitioned(spark, f"{root}/processed")
    batch = ingest_validated(spark, raw, parse_arrival_events(events), f"{root}/batch", f"{root}/left_out")
    expected = batch.withColumn(S.STATE, F.expr(f"nullif({S.STATE}, '')"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_hourly_verdicts_count_late_records_in_their_hour(spark):
    from claimscope.operators.arrivals import dedupe_arrival_events, parse_arrival_events, with_verdict
    from claimscope.streaming.arrivals import event_hour, event_stream, hourly_verdicts_query
    from claimscope.streaming.sinks import latest_per_key

    events = spark.read.parquet(os.path.join(data_root(), "odd", "landing_events.parquet"))
    # Deliveries arrive in received order, two months per micro-batch, so late records cross batches.
    weeks = events.withColumn("_w", F.floor(F.dayofyear("received_at") / 61))
    root = run_dir(spark, "hourly-test").replace("file:", "")
    for (w,) in weeks.select("_w").distinct().orderBy("_w").collect():
        weeks.where(F.col("_w") == w).drop("_w").write.mode("append").parquet(f"{root}/landing")
        run_to_end(hourly_verdicts_query(event_stream(spark, f"{root}/landing"), f"{root}/sink", f"{root}/checkpoint"))
    got = latest_per_key(spark, f"{root}/sink", ["event_hour", "reason"], ["records"], "event_hour timestamp, reason string, records long")
    first = dedupe_arrival_events(events).select("event_id", F.col("first_received_at").alias("received_at"), "body")
    checked = with_verdict(parse_arrival_events(first))
    expected = checked.groupBy(event_hour("event_time_text").alias("event_hour"), "reason").count()
    assert_same_rows(spark_rows(got), spark_rows(expected))
