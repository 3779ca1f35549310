"""Provider identity: repeated rows, restated records, the latest row per id and its history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope import schema as S
from claimscope.functions import decode_object_key, nan_to_null
from claimscope.operators.cleaning import curate

ANNOUNCED_AT = "announced_at"


def announced_at(manifest: DataFrame) -> DataFrame:
    """Latest notification time of each decoded object key: (source_key, announced_at)."""
    return (
        manifest.where(F.col("object_key").isNotNull())
        .groupBy(decode_object_key("object_key").alias(S.SOURCE_KEY))
        .agg(F.max("received_at").alias(ANNOUNCED_AT))
    )


def with_announced_at(raw: DataFrame, announcements: DataFrame) -> DataFrame:
    """Attach the latest announcement time of each row's source file (null if never announced)."""
    return raw.join(announcements, S.SOURCE_KEY, "left").select(*raw.columns, ANNOUNCED_AT)


def _sortable(field: T.StructField):
    """A column's value for ordering, with NaN ranked like null (lowest)."""
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return nan_to_null(field.name)
    return F.col(field.name)


def latest_rows(raw_with_time: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per value of ``keys``: the row from the most recently announced file, as ``keys`` and ``columns``.

    Ties go to the greater source key, then the greater payment, then each
    remaining column in stored order, greatest first, with null and NaN lowest.
    Of rows that differ only by null against NaN, the one with NaN in the
    first such column is kept. This is one aggregation of ``max(struct)`` per
    key, combined map-side, so an id repeated in a third of all rows still
    sends one partial row per task and no group is ever held in memory. The
    struct lists the ordering columns, double ones with NaN as null, and ends
    with one number that tells which of them were NaN, so the shuffle is as wide
    as the rows themselves.
    """
    fields = {f.name: f for f in raw_with_time.schema.fields}
    first = [c for c in (ANNOUNCED_AT, S.SOURCE_KEY, S.PAYMENT) if c in fields and c not in keys]
    ordering = [*first, *[c for c in columns if c not in (*first, *keys)]]
    doubles = [c for c in fields if c in ordering and isinstance(fields[c].dataType, (T.DoubleType, T.FloatType))]
    # The first column has the highest bit, so that it decides first.
    bits = {c: 1 << i for i, c in enumerate(reversed(doubles))}
    was_nan = sum((F.when(F.isnan(c), F.lit(bit)).otherwise(F.lit(0)) for c, bit in bits.items()), F.lit(0)).cast("long")
    parts = [*(_sortable(fields[c]).alias(c) for c in ordering), was_nan.alias("_nan")]
    best = raw_with_time.groupBy(*keys).agg(F.max(F.struct(*parts)).alias("_best"))

    def value(c: str) -> Column:
        if c not in bits:
            return F.col(f"_best.{c}")
        is_nan = F.col("_best._nan").bitwiseAND(F.lit(bits[c])) != 0
        return F.when(is_nan, F.lit(float("nan")).cast(fields[c].dataType)).otherwise(F.col(f"_best.{c}"))

    return best.select(*keys, *[value(c).alias(c) for c in columns if c not in keys])


def _deciding(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``raw`` without the columns that :func:`latest_rows` compares only after all of ``columns``."""
    later = [c for c in raw.columns if c not in (S.NPI, S.SOURCE_KEY, S.PAYMENT)]
    end = max((later.index(c) + 1 for c in columns if c in later), default=0)
    return raw.select(S.NPI, S.SOURCE_KEY, S.PAYMENT, *later[:end])


def newest_rows(raw: DataFrame, times: DataFrame, keys: Sequence[str] = (S.NPI,), columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``raw`` that :func:`latest_rows` puts first for each value of ``keys``, with ``announced_at``.

    ``times`` has the id, source key and ``announced_at`` of the rows that
    count; ``keys`` are the id and columns that follow from ``announced_at``.
    Which file each row comes from is settled on these few columns. The rows
    themselves are shuffled once, by id and file, where the chosen files meet them.
    If only some ``columns`` are wanted, those that can't decide between rows
    that differ in them stay behind; a missing payment may then be NaN or null.
    """
    if columns is not None:
        raw = _deciding(raw, columns)
    last = times.groupBy(*keys).agg(F.max(F.struct(ANNOUNCED_AT, S.SOURCE_KEY)).alias("_last"))
    also = [k for k in keys if k not in (S.NPI, ANNOUNCED_AT)]
    # Structs are equal also where a field is null in both.
    chosen = last.select(F.struct(S.NPI, f"_last.{S.SOURCE_KEY}").alias("_chosen"), f"_last.{ANNOUNCED_AT}", *also)
    rest = [c for c in raw.columns if c not in (S.NPI, S.SOURCE_KEY)]
    rows = latest_rows(raw.select(F.struct(S.NPI, S.SOURCE_KEY).alias("_file"), *rest), ["_file"], rest)
    found = rows.join(chosen, F.col("_file") == F.col("_chosen"))
    return found.select(*[f"_file.{c}" if c in (S.NPI, S.SOURCE_KEY) else c for c in raw.columns], ANNOUNCED_AT, *also)


def latest_per_npi(raw_with_time: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per provider id: the row that :func:`latest_rows` puts first."""
    cols = columns or [c for c in raw_with_time.columns if c != ANNOUNCED_AT]
    return latest_rows(raw_with_time, [S.NPI], cols).select(*cols)


def provider_versions(raw_with_time: DataFrame) -> DataFrame:
    """Every restated version of each provider, curated, with the period in which it was current.

    A provider's rows announced at the same time give one row, the one that
    :func:`latest_rows` puts first; a row equal to the one before it makes no
    new version. Periods start at the announcement (null for files never
    announced, which come first) and end where the next version starts. The
    windows see at most one row per id and announcement, however often rows
    repeat.
    """
    columns = [c for c in raw_with_time.columns if c != ANNOUNCED_AT]
    return versions_in_time(latest_rows(raw_with_time, [S.NPI, ANNOUNCED_AT], columns))


def versions_in_time(rows: DataFrame) -> DataFrame:
    """The versions that :func:`provider_versions` describes, from one row per id and announcement."""
    rest = [c for c in S.CURATED_COLUMNS if c != S.NPI]
    # As one struct, the columns are shuffled once and not again for the comparison.
    curated = curate(rows, also=[ANNOUNCED_AT]).select(S.NPI, ANNOUNCED_AT, F.struct(*rest).alias("_row"))
    in_time = Window.partitionBy(S.NPI).orderBy(F.col(ANNOUNCED_AT).asc_nulls_first())
    changed = curated.withColumn("_same", F.col("_row").eqNullSafe(F.lag("_row").over(in_time))).where(~F.col("_same"))
    return changed.select(
        S.NPI,
        F.row_number().over(in_time).alias("version"),
        F.col(ANNOUNCED_AT).alias("valid_from"),
        F.lead(ANNOUNCED_AT).over(in_time).alias("valid_to"),
        F.lead(ANNOUNCED_AT).over(in_time).isNull().alias("is_current"),
        *[f"_row.{c}" for c in rest],
    )


def duplicate_npi_report(raw: DataFrame) -> DataFrame:
    """Provider ids found in two or more rows, with exact repeats told from restatements.

    ``distinct_rows`` compares whole rows with null equal to null and NaN equal
    to NaN; ``source_files`` counts distinct source keys. Rows are first
    collapsed to distinct (id, row) pairs with counts, so the second step only
    sees one row per distinct record.
    """
    cols = raw.columns
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(S.NPI).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(S.SOURCE_KEY).alias("source_files"),
    )
    return per_id.where(F.col("row_count") >= 2)
