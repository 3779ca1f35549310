"""Projection and cleaning steps of the provider table.

Every step is a plain DataFrame -> DataFrame function, so the curation and
cleaning flows are ``df.transform`` chains with no shuffle: they stay inside
one whole-stage-codegen span and run the same in batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope import schema as S
from claimscope.functions import nan_to_null, nan_to_zero, truncate_to_int, truncate_to_long
from claimscope.operators.quantiles import exact_quantile_value


def select_columns(df: DataFrame, columns: Sequence[str] = tuple(S.CURATED_INPUT_COLUMNS)) -> DataFrame:
    """Keep the needed columns in the given order; a missing one raises an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks needed columns: {missing}")
    return df.select(*columns)


def nan_to_null_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column; other columns are untouched."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fill_nulls_columns(df: DataFrame, columns: Sequence[str] = tuple(S.CONDITION_COLUMNS)) -> DataFrame:
    """Replace null and NaN with 0 in the given columns only.

    With the default columns, "unknown" condition percentages then read as 0%.
    That is the curation's choice; averages over the filled columns are lower
    than averages over known values.
    """
    chosen = set(columns)
    return df.select(*[nan_to_zero(c).alias(c) if c in chosen else F.col(c) for c in df.columns])


def fill_nulls_all(df: DataFrame) -> DataFrame:
    """Replace every missing value: numbers (null or NaN) with 0, text with ``'0'``.

    Empty or blank text is a value and stays. Like the zero fill of
    condition percentages, this makes unknown payments count as zero.
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_zero(f.name).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(F.col(f.name), F.lit("0")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def cast_to_int(df: DataFrame, column: str = S.SERVICES, bits: int = 32) -> DataFrame:
    """Truncate a fractional count toward zero; null when null, NaN or out of range."""
    cast = truncate_to_int if bits == 32 else truncate_to_long
    return df.withColumn(column, cast(column))


def flag_fixed_threshold(
    df: DataFrame,
    threshold: float = S.DEFAULT_OUTLIER_THRESHOLD,
    column: str = S.PAYMENT,
    flag: str = S.OUTLIER_FLAG,
) -> DataFrame:
    """Flag rows whose value is strictly above ``threshold``; null and NaN give false."""
    return df.withColumn(flag, F.coalesce(nan_to_null(column) > F.lit(float(threshold)), F.lit(False)))


def curate(df: DataFrame, threshold: float = S.DEFAULT_OUTLIER_THRESHOLD, also: Sequence[str] = ()) -> DataFrame:
    """Raw provider rows -> the 14-column processed table, row for row, then the columns in ``also`` as they are.

    Keeps the 13 needed columns, turns NaN into null, fills the condition
    percentages with 0, truncates services to a 32-bit integer and flags
    payments above the fixed threshold. No row is dropped or added, and the
    result does not depend on order or partitioning.
    """
    curated = (
        df.transform(select_columns, [*S.CURATED_INPUT_COLUMNS, *also])
        .transform(nan_to_null_doubles)
        .transform(fill_nulls_columns)
        .transform(cast_to_int)
        .transform(flag_fixed_threshold, threshold)
    )
    return curated.select(*S.CURATED_COLUMNS, *also)


def flag_percentile(
    df: DataFrame,
    q: float = 0.99,
    column: str = S.PAYMENT,
    flag: str = S.OUTLIER_FLAG,
    threshold_col: str | None = None,
) -> DataFrame:
    """Flag rows strictly above the table's own exact ``q`` quantile of ``column``.

    The quantile is computed first (a distributed exact selection) and then
    applied as a literal, so the flag itself is a plain projection.
    Expects ``column`` without nulls, as after a zero fill.
    """
    threshold = exact_quantile_value(df, column, q)
    limit = F.lit(threshold).cast("double")
    out = df
    if threshold_col:
        out = out.withColumn(threshold_col, limit)
    return out.withColumn(flag, F.coalesce(F.col(column) > limit, F.lit(False)))


def clean(df: DataFrame, q: float = 0.99) -> DataFrame:
    """Raw provider rows -> the exploratory cleaned table, row for row.

    Keeps the 13 needed columns, fills every missing value with zero (text
    with ``'0'``), flags payments above the table's exact ``q`` quantile and
    truncates services to a 64-bit integer. No column is null afterwards.
    """
    return (
        df.transform(select_columns)
        .transform(fill_nulls_all)
        .transform(flag_percentile, q)
        .transform(cast_to_int, S.SERVICES, 64)
    )
