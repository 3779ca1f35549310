"""Incremental loads into the state-partitioned processed table.

A restart after a failure repeats at most one micro-batch, and neither load
then writes a row twice: landed files go to a folder for each micro-batch,
validated ones through the log of Spark's Parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import decode_object_key
from claimscope.operators.arrivals import PASSED, parse_arrival_events, with_verdict
from claimscope.operators.cleaning import curate
from claimscope.session import run_dir
from claimscope.sources import landed_csv as L
from claimscope.sources.csv_ranges import FILE_OPTIONS, FILE_SCHEMA, glob_escaped
from claimscope.sources.processed import read_partitioned, write_partitioned
from claimscope.sources.tables import stream_location
from claimscope.streaming.arrivals import event_stream
from claimscope.streaming.sinks import BATCH, run_to_end

# Most new files one micro-batch of a landing stream takes on.
MAX_FILES_PER_TRIGGER = 1000
# Shuffle partitions for each task that one state's rows may be spread over in a micro-batch.
PARTITIONS_PER_FANOUT = 16


def spread_by_state(rows: DataFrame, fanout: int | None = None) -> DataFrame:
    """Shuffle a micro-batch by state plus a salt from the whole row.

    Each task then writes few, larger files per state instead of every task
    writing a small file for every state. A state holding most rows spreads over
    ``fanout`` tasks, by default a number that grows with the session's shuffle
    partitions, also if one provider has most of them.
    """
    fanout = fanout or max(4, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_FANOUT)
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(fanout))
    return rows.repartition(F.col(S.STATE), salt)


def _processed_sink(rows: DataFrame, processed_path: str, checkpoint: str):
    return (
        spread_by_state(rows)
        .writeStream.format("parquet")
        .partitionBy(S.STATE)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(processed_path)
    )


def keys_of_files(key_map: DataFrame, files: DataFrame, folder_uri: str) -> DataFrame:
    """The rows of a key map for one micro-batch's files, so that not the whole map is sent to every task each time."""
    names = L.with_source_key(files.select(F.col("path").alias(L.PATH)), folder_uri).select(F.col(S.SOURCE_KEY).alias("file_name"))
    return F.broadcast(key_map.join(F.broadcast(names), "file_name", "left_semi"))


def csv_ingest_query(
    spark: SparkSession,
    landing_folder: str,
    processed_path: str,
    report_path: str,
    checkpoint: str,
    key_map: DataFrame | None = None,
):
    """Start the CSV ingest: each new ``*.csv`` file is parsed once, its rows curated and appended once.

    The stream is one of files. Each micro-batch loads its new files as a batch
    job does and writes them to a folder of its own in the processed table,
    partitioned by state. A batch that is repeated after a stop replaces that
    folder, so it neither loses nor doubles rows. Below ``report_path``, each
    batch has its ``rejected`` files, which lack needed columns, and the values
    that could not be read, in ``quarantine``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        # At most MAX_FILES_PER_TRIGGER names.
        files = [glob_escaped(row.path) for row in batch.select("path").collect()]
        if files:
            session = batch.sparkSession
            keys = key_map and keys_of_files(key_map, batch, L.qualified_uri(session, landing_folder))
            rows = L.scan_landed_files(session, landing_folder, f"{report_path}/{BATCH}={batch_id}", keys, files)
            write_partitioned(curate(rows), f"{processed_path}/{BATCH}={batch_id}", mode="overwrite")

    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**FILE_OPTIONS, maxFilesPerTrigger=MAX_FILES_PER_TRIGGER)
    return (
        files.load(landing_folder).select("path")
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_ingest_folder(spark: SparkSession, landing_folder: str, root: str, key_map: DataFrame | None = None) -> DataFrame:
    """Ingest a landing folder to its end and return the processed table read back."""
    run_to_end(csv_ingest_query(spark, landing_folder, f"{root}/processed", f"{root}/reports", f"{root}/checkpoint", key_map))
    return read_partitioned(spark, f"{root}/processed")


def validated_ingest_query(events: DataFrame, raw: DataFrame, processed_path: str, checkpoint: str):
    """Start loading the raw rows of each file the first time a notification for it passes.

    Passing keys are decoded and deduplicated across micro-batches in the
    checkpointed state, so redeliveries and repeated passes add nothing.
    """
    checked = with_verdict(parse_arrival_events(events))
    passed = (
        checked.where(F.col("reason") == PASSED)
        .select(decode_object_key("object_key").alias(S.SOURCE_KEY))
        .dropDuplicates([S.SOURCE_KEY])
    )
    # Each key appears once on the stream side, so the inner join adds a file's rows once.
    rows = curate(passed.join(raw, S.SOURCE_KEY, "inner").select(*raw.columns))
    return _processed_sink(rows, processed_path, checkpoint)


def stream_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notification table, load validated files' rows once, read the table back."""
    root = run_dir(spark, "validated-ingest")
    raw = spark.read.parquet(f"{data_dir}/provider_rows.parquet")
    query = validated_ingest_query(
        event_stream(spark, *stream_location(spark, data_dir, "landing_events")), raw, f"{root}/processed", f"{root}/checkpoint"
    )
    run_to_end(query)
    return read_partitioned(spark, f"{root}/processed")
