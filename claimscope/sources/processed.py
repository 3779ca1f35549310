"""The state-partitioned Parquet table of curated provider rows.

Writes add one sub-folder per state. Null and empty states both land in the
default partition and read back as null. Reads always apply the declared
schema, so a state such as ``01`` stays text and an empty folder reads as an
empty table instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimscope import schema as S
from claimscope.sources.tables import path_exists


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = S.STATE,
    mode: str = "append",
) -> None:
    """Write Parquet with one sub-folder per value of ``partition_col``.

    ``append`` (the default) adds files; rerunning the same load therefore
    duplicates its rows. ``overwrite`` replaces the whole folder. The
    ``rebalance`` hint lets adaptive execution shuffle once by the partition
    column and split a large state over several files, so each task writes a
    few big files instead of every task writing a small file per state.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode(mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str = S.STATE) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Rerunning the same load gives the same table, unlike an append.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType = S.CURATED_SCHEMA,
    partition_col: str = S.STATE,
) -> DataFrame:
    """Read a partitioned folder with its declared schema, in declared column order.

    The partition column is restored from folder names as text. A missing or
    empty folder gives an empty table with the same schema.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    data_fields = [f for f in schema.fields if f.name != partition_col]
    read_schema = T.StructType([*data_fields, schema[partition_col]])
    df = spark.read.schema(read_schema).parquet(path)
    return df.select(*schema.fieldNames())
