"""Inputs shared by the jobs: the raw tables and the processed table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.arrivals import parse_arrival_events
from claimscope.operators.cleaning import curate
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned, write_partitioned
from claimscope.sources.tables import read_table

PROVIDER_ROWS = "provider_rows"
LANDING_EVENTS = "landing_events"
LANDING_FILES = "landing_files"


def provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw provider table: 21 columns, one row per delivered provider record."""
    return read_table(spark, data_dir, PROVIDER_ROWS)


def landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-created notifications, one row per delivery."""
    return read_table(spark, data_dir, LANDING_EVENTS)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects now in the landing folder, with their bytes."""
    return read_table(spark, data_dir, LANDING_FILES)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications flattened to one row per announced record."""
    return parse_arrival_events(landing_events(spark, data_dir))


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated provider rows, before they are written."""
    return curate(provider_rows(spark, data_dir))


def processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-partitioned processed table of a data folder, loaded now into a fresh folder and read back."""
    path = run_dir(spark, "processed")
    write_partitioned(curated(spark, data_dir), path)
    return read_partitioned(spark, path)
