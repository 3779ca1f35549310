"""Profiling of a provider table: shape, schema, missing values, numeric summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope import schema as S
from claimscope.operators.quantiles import quantile_columns


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, in column order: null, and NaN for floating columns.

    One pass computes every count; the single result row is then turned into
    one row per column.
    """
    exprs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        exprs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*exprs)
    # Unpivoting the single result row lists the columns in the order given.
    return wide.unpivot([], df.columns, "column_name", "null_count")


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] = (S.PAYMENT, S.BENEFICIARIES, S.SERVICES),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Count, mean, sample deviation, min, exact quantiles and max of each column.

    One row per column, also for an empty table (count 0, the rest null).
    """
    long = df.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_i", "value"))
    # The statistics of all columns come from one pass into a single row, which an empty table has too.
    wide = df.agg(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(c.lower()).alias("column_name"),
                F.count(F.col(c)).alias("n"),
                F.avg(F.col(c)).alias("mean"),
                F.stddev_samp(F.col(c)).alias("std"),
                F.min(F.col(c)).cast("double").alias("min"),
                F.max(F.col(c)).cast("double").alias("max"),
            ).alias(f"_s{i}")
            for i, c in enumerate(columns)
        ]
    )
    stats = wide.select(F.inline(F.array(*wide.columns)))
    found = quantile_columns(long, "value", dict(quantiles), ["_i"])
    return stats.join(found, "_i", "left").select("column_name", "n", "mean", "std", "min", *quantiles, "max")


def preview_rows(df: DataFrame, n: int = 5, first: Sequence[str] = (S.NPI, S.SOURCE_KEY)) -> DataFrame:
    """The first ``n`` rows ordered by ``first``, then every other column; nulls first."""
    rest = [c for c in df.columns if c not in first]
    order = [F.col(c).asc_nulls_first() for c in [*first, *rest]]
    return df.orderBy(*order).limit(n)


def explore(df: DataFrame) -> DataFrame:
    """One row: row count, column count and the column names in stored order."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )
