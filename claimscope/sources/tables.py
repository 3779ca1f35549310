"""Reading the workload's tables and registering the raw table in the catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


# Comment of the catalog tables registered here, which tells them from all others.
REGISTERED = "External files registered by claimscope"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    return _status(spark, path) is not None


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file name pattern) from which a table can be streamed.

    A table stored as a folder is streamed from that folder. Spark takes no
    single file as a stream, so a table stored as one is picked by name.
    """
    path = table_path(data_dir, name)
    status = _status(spark, path)
    return (path, "*.parquet") if status is not None and status.isDirectory() else (data_dir, f"{name}.parquet")


def register_raw_table(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    database_location: str | None = None,
    source: str = "parquet",
    **options: str,
) -> str:
    """Register stored files as an external catalog table and return its name.

    The table points at the files where they are; nothing is copied.
    ``options`` go to the source, such as header, quote and escape for CSV. An
    earlier registration by this function is replaced; any other table of that
    name is left alone and raises an error.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        if spark.catalog.getTable(f"{database}.{table}").description != REGISTERED:
            raise ValueError(f"{name} exists and was not registered here; choose another name")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source=source, description=REGISTERED, **options)
    return name


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table by name: every column and row as stored."""
    return spark.table(f"`{database}`.`{table}`")
