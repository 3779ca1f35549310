"""Jobs over a whole landing folder: loading its files with a report, and cataloguing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import cents, cents_to_dollars
from claimscope.operators.arrivals import LOADED, file_outcomes
from claimscope.operators.cleaning import curate
from claimscope.plans.curation import curate_job
from claimscope.sources.csv_ranges import RANGE_BYTES, csv_headers
from claimscope.sources.landed_csv import read_provider_csv, read_raw_rows, scan_landed_files
from claimscope.sources.processed import read_partitioned, write_partitioned
from claimscope.sources.tables import catalog_scan, register_raw_table


def load_landing_folder(
    spark: SparkSession,
    folder: str,
    files: DataFrame,
    processed_path: str,
    report_path: str,
    key_map: DataFrame | None = None,
) -> DataFrame:
    """Curate and append every good CSV file below ``folder``; report what became of each object.

    ``files`` lists the landed objects (object_key, size_bytes, content). An
    object's outcome is ``loaded`` or the first reason against it: its type,
    no content, or missing columns. The report gives each object's loaded
    rows, the values in them that could not be read (kept in ``quarantine``
    below ``report_path``, with file and record number) and the total payment,
    every payment first rounded to the cent.
    """
    file_outcomes(files).write.parquet(f"{report_path}/outcomes")
    outcomes = spark.read.parquet(f"{report_path}/outcomes")
    good = outcomes.where(F.col("outcome") == LOADED).select(F.col("object_key").alias(S.SOURCE_KEY))
    rows = scan_landed_files(spark, folder, report_path, key_map).join(good, S.SOURCE_KEY, "left_semi")
    write_partitioned(curate(rows), processed_path)
    loaded = rows.groupBy(S.SOURCE_KEY).agg(F.count("*").alias("_rows"), F.sum(cents(S.PAYMENT)).alias("_cents"))
    quarantined = spark.read.parquet(f"{report_path}/quarantine").join(good, S.SOURCE_KEY, "left_semi")
    bad = quarantined.groupBy(S.SOURCE_KEY).agg(F.count("*").alias("_bad"))
    counted = outcomes.withColumnRenamed("object_key", S.SOURCE_KEY).join(loaded, S.SOURCE_KEY, "left").join(bad, S.SOURCE_KEY, "left")
    return counted.select(
        F.col(S.SOURCE_KEY).alias("object_key"),
        "outcome",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce("_bad", F.lit(0)).cast("long").alias("bad_values"),
        cents_to_dollars("_cents").alias("total_payment"),
    )


def load_release(spark: SparkSession, path: str, processed_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Curate the provider rows of one large CSV file, append them by state, and return the table read back.

    The file is read by one task for each ``range_bytes`` of it, wherever quoted
    fields span lines. A file that is empty or lacks a needed column raises a
    ValueError before anything is appended.
    """
    header = csv_headers(spark, path).first()
    missing = [name for name in S.CSV_HEADER_NAMES if header is None or name not in header.names]
    if missing:
        raise ValueError(f"{path} lacks needed columns: {', '.join(missing)}")
    write_partitioned(curate(read_provider_csv(spark, path, range_bytes=range_bytes)), processed_path)
    return read_partitioned(spark, processed_path)


def catalog_landing_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    database: str,
    table: str,
    key_map: DataFrame | None = None,
) -> DataFrame:
    """Register the provider CSV files below ``folder`` as a raw catalog table, curate it by name, and return it.

    CSV files with headers of their own cannot be one catalog table as they
    are, so their rows are stored below ``root`` with all columns of the raw
    table; the curated rows go to ``root/processed``.
    """
    read_raw_rows(spark, folder, key_map).write.parquet(f"{root}/raw")
    register_raw_table(spark, f"{root}/raw", database, table, f"{root}/database")
    curate_job(spark, database, table, f"{root}/processed", "curate-landed-files")
    return catalog_scan(spark, database, table)
