"""Load workflows: audited loads, reloads, validated ingest and merges."""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators import arrivals as A
from claimscope.operators.audit import FAILED, audit_by_partition
from claimscope.operators.audit import load_audit as audit_load
from claimscope.operators.cleaning import curate
from claimscope.operators.merge import upsert
from claimscope.operators.providers import ANNOUNCED_AT, announced_at, newest_rows, versions_in_time, with_announced_at
from claimscope.plans.common import manifest, processed_table, provider_rows
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned, write_partitioned

log = logging.getLogger(__name__)

# Upper bound on one whole load-and-audit run, in seconds.
RUN_TIMEOUT_SECONDS = 1800


def load_audit(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Audit the curated rows appended ``runs`` times to an empty folder.

    Every call loads into a fresh folder.
    """
    raw = provider_rows(spark, data_dir)
    path = run_dir(spark, "processed")
    for _ in range(runs):
        write_partitioned(curate(raw), path)
    return audit_load(raw, read_partitioned(spark, path))


def audit_load_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and loaded row counts per state for the processed table of one load."""
    raw = provider_rows(spark, data_dir)
    return audit_by_partition(raw, processed_table(spark, data_dir))


def publish_notice(spark: SparkSession, notices_path: str, run_id: str, outcome: str, message: str) -> None:
    """Append a notice of how a run ended to the notices folder."""
    row = [(run_id, outcome, message, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, "run_id string, outcome string, message string, published_at timestamp").coalesce(
        1
    ).write.mode("append").json(notices_path)


def _bounded(spark: SparkSession, group: str, seconds: float, work):
    """Run ``work``; after ``seconds`` its running Spark jobs are cancelled, and so is any that starts later."""
    sc = spark.sparkContext
    sc.setJobGroup(group, "bounded load run", interruptOnCancel=True)
    timer = threading.Timer(seconds, lambda: sc._jsc.sc().cancelJobGroupAndFutureJobs(group))
    timer.start()
    try:
        return work()
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)


def load_and_audit_job(
    spark: SparkSession,
    raw: DataFrame,
    processed_path: str,
    notices_path: str,
    timeout_seconds: float = RUN_TIMEOUT_SECONDS,
) -> DataFrame:
    """Curate and append, then audit; end with exactly one outcome and one notice.

    A failed load skips the audit and reports the stage ``load``; a failed
    audit reports ``audit``. The whole run is bounded by ``timeout_seconds``.
    """
    run_id = uuid.uuid4().hex
    schema = "run_status string, failed_stage string, source_rows long, loaded_rows long, duplicate_keys long"
    deadline = time.monotonic() + timeout_seconds
    try:
        _bounded(spark, f"load-{run_id}", timeout_seconds, lambda: write_partitioned(curate(raw), processed_path))
    except Exception as exc:
        log.error("load failed: %s", exc)
        publish_notice(spark, notices_path, run_id, FAILED, "Provider load failed; see the job log.")
        return spark.createDataFrame([(FAILED, "load", None, None, None)], schema)
    try:
        left = deadline - time.monotonic()
        if left <= 0:
            raise TimeoutError("no time left for the audit")
        audit = _bounded(spark, f"audit-{run_id}", left, lambda: audit_load(raw, read_partitioned(spark, processed_path)).first())
    except Exception as exc:
        log.error("audit failed: %s", exc)
        publish_notice(spark, notices_path, run_id, FAILED, "Provider load finished but its audit did not; see the job log.")
        return spark.createDataFrame([(FAILED, "audit", None, None, None)], schema)
    failed_stage = "audit" if audit["status"] == FAILED else None
    message = (
        "Provider load completed and passed its audit."
        if failed_stage is None
        else "Provider load finished but failed its audit."
    )
    publish_notice(spark, notices_path, run_id, audit["status"], message)
    row = (audit["status"], failed_stage, audit["source_rows"], audit["loaded_rows"], audit["duplicate_keys"])
    return spark.createDataFrame([row], schema)


def load_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load workflow over the raw table into an empty folder."""
    root = run_dir(spark, "load")
    return load_and_audit_job(spark, provider_rows(spark, data_dir), f"{root}/processed", f"{root}/notices")


def ingest_validated(
    spark: SparkSession,
    raw: DataFrame,
    checked_manifest: DataFrame,
    processed_path: str,
    report_path: str,
) -> DataFrame:
    """Curate and append only raw rows whose source file passed arrival validation.

    Keys of passing records are decoded before matching source keys exactly.
    Rows of files never announced or never passing are left out and counted
    per source key in ``report_path``. Returns the curated rows loaded, which
    are stored so that the raw rows are matched once.
    """
    passed = A.passed_keys(checked_manifest)
    accepted = raw.join(passed, S.SOURCE_KEY, "left_semi")
    left_out = raw.join(passed, S.SOURCE_KEY, "left_anti").groupBy(S.SOURCE_KEY).agg(F.count(F.lit(1)).alias("rows_left_out"))
    left_out.write.mode("overwrite").parquet(report_path)
    curated = curate(accepted)
    path = run_dir(spark, "accepted")
    curated.write.parquet(path)
    stored = spark.read.schema(curated.schema).parquet(path)
    write_partitioned(stored, processed_path)
    return stored


def ingest_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of validated files only, curated and appended to a new processed folder."""
    root = run_dir(spark, "ingest")
    return ingest_validated(
        spark, provider_rows(spark, data_dir), manifest(spark, data_dir), f"{root}/processed", f"{root}/left_out"
    )


def validate_and_load_job(spark: SparkSession, raw: DataFrame, checked_manifest: DataFrame, root: str) -> DataFrame:
    """Verdicts for every announced record; rejected records are kept apart.

    Rejected records and their messages go to ``root/rejected``. When at
    least one record passes, the curation load of the validated files starts
    (``root/processed``, with rows left out counted in ``root/left_out``).
    Returns the verdicts.
    """
    verdicts = A.validate_files(checked_manifest)
    verdicts.where(F.col("status_code") != 200).write.mode("overwrite").parquet(f"{root}/rejected")
    if verdicts.where(F.col("status_code") == 200).limit(1).count() > 0:
        ingest_validated(spark, raw, checked_manifest, f"{root}/processed", f"{root}/left_out")
    return verdicts


def validate_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every announced record of a data folder and load the files that pass."""
    return validate_and_load_job(spark, provider_rows(spark, data_dir), manifest(spark, data_dir), run_dir(spark, "arrivals"))


def file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider id, source key and latest announcement of every raw row."""
    return with_announced_at(provider_rows(spark, data_dir).select(S.NPI, S.SOURCE_KEY), announced_at(manifest(spark, data_dir)))


def latest_provider_per_npi(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One raw row per provider id, from the most recently announced source file; all columns or those given."""
    latest = newest_rows(provider_rows(spark, data_dir), file_times(spark, data_dir), columns=columns)
    return latest.drop(ANNOUNCED_AT) if columns is None else latest.select(*columns)


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restated version of each provider with the period in which it was current."""
    return versions_in_time(newest_rows(provider_rows(spark, data_dir), file_times(spark, data_dir), [S.NPI, ANNOUNCED_AT]))


# Rows announced before this instant form the initial table; later ones the merged batch.
UPSERT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def merged_providers(spark: SparkSession, data_dir: str, root: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """An initial provider table with a later batch merged into it by id, not yet stored.

    Both sides hold one row per id (the latest announced one) and are found and
    stored together below ``root``, the batch in a partition of its own.
    """
    late = F.coalesce(F.col(ANNOUNCED_AT) >= F.lit(cutoff), F.lit(False))
    times = file_times(spark, data_dir).withColumn("late", late)
    loads = curate(newest_rows(provider_rows(spark, data_dir), times, [S.NPI, "late"]), also=["late"])
    loads.write.partitionBy("late").parquet(f"{root}/v0")
    stored = spark.read.schema(loads.schema).parquet(f"{root}/v0")
    initial, batch = (stored.where(side).select(S.CURATED_COLUMNS) for side in (~F.col("late"), F.col("late")))
    return upsert(initial, batch, S.NPI)


def upsert_providers(spark: SparkSession, data_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Write an initial provider table, merge a later batch into it by id, read the result.

    The merged table is written as a new version beside the initial one and returned.
    """
    root = run_dir(spark, "providers")
    merged_providers(spark, data_dir, root, cutoff).write.mode("overwrite").parquet(f"{root}/v1")
    return spark.read.schema(S.CURATED_SCHEMA).parquet(f"{root}/v1")
