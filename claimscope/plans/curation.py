"""Curation, cleaning and profiling jobs over the raw provider table."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import format_currency as currency_text
from claimscope.functions import nan_to_zero, truncate_to_int
from claimscope.functions import round_money as round_to_cent
from claimscope.operators import cleaning as C
from claimscope.operators import profiling as P
from claimscope.operators.labels import one_spelling
from claimscope.plans.common import processed_table, provider_rows
from claimscope.session import run_dir
from claimscope.sources.export import export_csv, read_export
from claimscope.sources.processed import read_partitioned, replace_partitions, write_partitioned
from claimscope.sources.tables import catalog_scan as read_catalog_table
from claimscope.sources.tables import register_raw_table, table_path

log = logging.getLogger(__name__)

RAW_DATABASE = "provider_costs"
RAW_TABLE = "raw"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 needed raw columns in curation order, values unchanged."""
    return C.select_columns(provider_rows(spark, data_dir))


def fill_nulls_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 columns with missing condition percentages read as 0."""
    return C.fill_nulls_columns(select_columns(spark, data_dir))


def fill_nulls_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 columns with every missing value filled: 0 for numbers, '0' for text."""
    return C.fill_nulls_all(select_columns(spark, data_dir))


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw service counts beside their 32-bit truncation (null when it cannot fit)."""
    raw = provider_rows(spark, data_dir)
    return raw.select(S.NPI, F.col(S.SERVICES).alias("tot_srvcs_raw"), truncate_to_int(S.SERVICES).alias(S.SERVICES))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three money columns rounded to the cent, half away from zero."""
    raw = provider_rows(spark, data_dir)
    return raw.select(S.NPI, *[round_to_cent(c).alias(c) for c in S.MONEY_COLUMNS])


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's payment as dollar text such as ``$1,234.50``."""
    raw = provider_rows(spark, data_dir)
    return raw.select(S.NPI, currency_text(S.PAYMENT).alias("payment_text"))


def register_raw(spark: SparkSession, data_dir: str, database: str = RAW_DATABASE, table: str = RAW_TABLE) -> str:
    """Register the raw provider files in the catalog as ``database.table``."""
    location = run_dir(spark, f"catalog-{database}")
    return register_raw_table(spark, table_path(data_dir, "provider_rows"), database, table, location)


def catalog_scan(spark: SparkSession, data_dir: str, database: str = RAW_DATABASE, table: str = RAW_TABLE) -> DataFrame:
    """The raw provider table read by its catalog name, every row and column as stored."""
    register_raw(spark, data_dir, database, table)
    return read_catalog_table(spark, database, table)


def record_run(spark: SparkSession, runs_path: str, job_name: str, run_id: str, status: str, rows: int | None = None) -> None:
    """Append one completion record for a job run (name, id, status, time)."""
    record = [(job_name, run_id, status, rows, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(
        record, "job_name string, run_id string, status string, rows_written long, finished_at timestamp"
    ).coalesce(1).write.mode("append").json(runs_path)


def curate_job(
    spark: SparkSession,
    database: str,
    table: str,
    processed_path: str,
    job_name: str = "curate-providers",
    threshold: float = S.DEFAULT_OUTLIER_THRESHOLD,
    mode: str = "append",
) -> DataFrame:
    """The curation job: read the raw table by catalog name, curate, append by state.

    Records the run's completion beside the table (``_job_runs``, which table
    readers skip). Returns the curated rows as computed, before the write
    turns empty states into null.
    """
    run_id = uuid.uuid4().hex
    curated = C.curate(read_catalog_table(spark, database, table), threshold)
    write_partitioned(curated, processed_path, mode=mode)
    record_run(spark, f"{processed_path}/_job_runs", job_name, run_id, "SUCCEEDED")
    return curated


def curate_providers(spark: SparkSession, data_dir: str, job_name: str = "curate-providers") -> DataFrame:
    """Curate the raw table into a new processed folder and return the curated rows."""
    register_raw(spark, data_dir)
    return curate_job(spark, RAW_DATABASE, RAW_TABLE, run_dir(spark, "processed"), job_name)


def standardize_provider_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with one spelling for every specialty and every state."""
    rows = C.curate(provider_rows(spark, data_dir))
    return rows.transform(one_spelling, S.SPECIALTY).transform(one_spelling, S.STATE)


def partitioned_append(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """Curated rows appended to an empty state-partitioned folder, read back."""
    path = run_dir(spark, "processed")
    write_partitioned(C.curate(provider_rows(spark, data_dir)), path, mode=mode)
    return read_partitioned(spark, path)


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed folder written from the raw table, read with its declared schema."""
    return processed_table(spark, data_dir)


def idempotent_reload(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """The same load run twice with partition replacement; reads back one copy of each row."""
    path = run_dir(spark, "processed")
    curated = C.curate(provider_rows(spark, data_dir))
    for _ in range(runs):
        replace_partitions(curated, path)
    return read_partitioned(spark, path)


def profile_before_cleaning(raw: DataFrame) -> DataFrame:
    """Null counts of the 13 needed columns, taken before any fill."""
    return P.null_counts(C.select_columns(raw))


def clean_providers_job(spark: SparkSession, raw: DataFrame, export_path: str, report_path: str, q: float = 0.99) -> DataFrame:
    """The exploratory cleaning: profile, fill, flag above the exact quantile, cast, export.

    Null counts are taken before the fill; the numeric summary and the
    quantile after it, while service counts still have their fractions. The
    profile tables go to ``report_path``; the cleaned rows go to
    ``export_path`` as headed CSV and are returned.
    """
    profile_before_cleaning(raw).coalesce(1).write.mode("overwrite").json(f"{report_path}/null_counts")
    filled = C.fill_nulls_all(C.select_columns(raw))
    described = P.describe_numeric(filled, quantiles={**P.QUARTILES, "outlier_limit": q}).coalesce(1)
    described.write.mode("overwrite").json(f"{report_path}/describe")
    summary = spark.read.schema(described.schema).json(f"{report_path}/describe")
    p99 = summary.where(F.col("column_name") == S.PAYMENT).first()["outlier_limit"]
    flag = F.coalesce(F.col(S.PAYMENT) > F.lit(p99).cast("double"), F.lit(False))
    cleaned = filled.withColumn(S.OUTLIER_FLAG, flag).transform(C.cast_to_int, S.SERVICES, 64)
    counted = Observation()
    export_csv(cleaned.observe(counted, F.count_if(S.OUTLIER_FLAG).alias("flagged")), export_path)
    flagged = counted.get["flagged"]
    spark.createDataFrame([(float(q), p99, flagged)], "q double, threshold double, flagged long").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{report_path}/outliers")
    log.info("payment quantile %s: %s; high-cost outliers: %s", q, p99, flagged)
    return cleaned


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table the exploratory way and return the cleaned rows."""
    root = run_dir(spark, "clean")
    return clean_providers_job(spark, provider_rows(spark, data_dir), f"{root}/export", f"{root}/reports")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows exported as headed CSV and read back with their types."""
    path = run_dir(spark, "export")
    export_csv(C.clean(provider_rows(spark, data_dir)), path)
    return read_export(spark, path, S.CLEANED_SCHEMA)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the cleaned table; cleaning keeps every row, so the raw rows are counted."""
    return provider_rows(spark, data_dir).agg(F.count("*").alias("n_rows"), F.lit(len(S.CLEANED_SCHEMA)).alias("n_columns"))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each column of the processed table."""
    return P.schema_report(spark, C.curate(provider_rows(spark, data_dir)))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw table, before any cleaning."""
    return P.null_counts(provider_rows(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of payment, beneficiaries and services after the zero fill."""
    raw = provider_rows(spark, data_dir)
    cols = [S.PAYMENT, S.BENEFICIARIES, S.SERVICES]
    filled = raw.select(*[nan_to_zero(c).alias(c) for c in cols])
    return P.describe_numeric(filled, cols)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by provider id, source key and then every column."""
    return P.preview_rows(provider_rows(spark, data_dir), n)


def explore_raw_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw table; prints a five-row preview."""
    raw = provider_rows(spark, data_dir)
    P.preview_rows(raw, 5, (S.NPI,)).show()
    return P.explore(raw)
