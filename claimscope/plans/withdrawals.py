"""Taking wrongly loaded source files back out of the stored provider table.

The stored table holds the latest row of every provider, partitioned by state.
Only providers whose stored row came from a withdrawn file change, and only the
partitions that hold them, before or after, are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.cleaning import curate
from claimscope.operators.merge import possible_matches
from claimscope.operators.providers import ANNOUNCED_AT, announced_at, latest_per_npi, with_announced_at
from claimscope.plans.common import manifest, provider_rows
from claimscope.plans.loads import merged_providers
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned, replace_partitions, write_partitioned

#: Source files that the arrival check rejects, as it takes CSV files only.
NOT_CSV = f"NOT endswith({S.SOURCE_KEY}, '.csv')"


def withdrawal_changes(stored: DataFrame, raw_with_time: DataFrame, withdrawn: str) -> DataFrame:
    """(id, change, old, new) for every provider whose stored row the withdrawal changes.

    ``withdrawn`` is a SQL condition on the source key of withdrawn files. The
    provider is ``set back`` to the first of its other rows, in the order of
    :func:`latest_per_npi`, or ``removed`` if it has none. The ids concerned are
    stored first, so that whole rows are only shuffled for providers set back.
    """
    spark = stored.sparkSession
    has_others = F.coalesce(F.bool_or(~F.expr(withdrawn)), F.lit(False)).alias("has_others")
    latest = raw_with_time.groupBy(S.NPI).agg(F.max(F.struct(ANNOUNCED_AT, S.SOURCE_KEY)).alias("last"), has_others)
    concerned = latest.select(S.NPI, f"last.{S.SOURCE_KEY}", "has_others").where(withdrawn).select(S.NPI, "has_others")
    path = run_dir(spark, "withdrawn-providers")
    concerned.write.parquet(path)
    affected = spark.read.schema(concerned.schema).parquet(path)
    set_back = affected.where("has_others")
    others = possible_matches(raw_with_time.where(~F.expr(withdrawn)), set_back, S.NPI).join(set_back, S.NPI, "left_semi")
    # The table keeps no difference between an empty state and none.
    after = curate(latest_per_npi(others)).withColumn(S.STATE, F.nullif(F.col(S.STATE), F.lit("")))
    old = stored.join(affected, S.NPI, "left_semi").select(F.struct(*S.CURATED_COLUMNS).alias("old"))
    new = after.select(F.struct(*S.CURATED_COLUMNS).alias("new"))
    pairs = old.join(new, F.col(f"old.{S.NPI}") == F.col(f"new.{S.NPI}"), "full_outer")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce(f"old.{S.NPI}", f"new.{S.NPI}").alias(S.NPI),
        F.when(F.col("new").isNull(), "removed").otherwise("set back").alias("change"),
        "old",
        "new",
    )


def _states(rows: DataFrame) -> set[str | None]:
    """The partitions that rows belong to."""
    return {r[0] for r in rows.select(S.STATE).distinct().collect()}


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Replace the changed providers' rows in the stored table; partitions without any stay as they are.

    ``changes`` must be stored, not computed from the table. A run stopped
    midway is mended by withdrawing the same files again.
    """
    new = changes.where("new is not null").select("new.*")
    touched = _states(changes.where("old is not null").select("old.*")) | _states(new)
    if not touched:
        return
    stored = read_partitioned(spark, path)
    in_touched = F.coalesce(S.STATE, F.lit("")).isin(*(state or "" for state in touched))
    rows = stored.where(in_touched).join(changes, S.NPI, "left_anti").unionByName(new)
    emptied = touched - _states(rows)
    folders = stored.where(F.coalesce(S.STATE, F.lit("")).isin(*(state or "" for state in emptied))).select("_metadata.file_path")
    files = [r[0] for r in folders.distinct().collect()] if emptied else []
    replace_partitions(rows, path)
    # A partition without rows is in no write, so its folder gets an empty file.
    jvm = spark.sparkContext._jvm
    nothing = spark.createDataFrame([], S.CURATED_SCHEMA).drop(S.STATE)
    for folder in {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).getParent().toString() for file in files}:
        nothing.write.mode("overwrite").parquet(folder)


def withdraw(spark: SparkSession, path: str, raw_with_time: DataFrame, withdrawn: str, changes_path: str) -> DataFrame:
    """Withdraw files from the table at ``path``; returns the changes, which are stored in ``changes_path``.

    Withdrawing the same files again changes nothing.
    """
    changes = withdrawal_changes(read_partitioned(spark, path), raw_with_time, withdrawn)
    changes.write.parquet(changes_path)
    stored_changes = spark.read.schema(changes.schema).parquet(changes_path)
    apply_changes(spark, path, stored_changes)
    return stored_changes


def withdraw_files(spark: SparkSession, data_dir: str, withdrawn: str = NOT_CSV) -> DataFrame:
    """The stored provider table after the rows of files that are not CSV were taken back out of it."""
    root = run_dir(spark, "withdrawal")
    write_partitioned(merged_providers(spark, data_dir, f"{root}/loads"), f"{root}/providers")
    timed = with_announced_at(provider_rows(spark, data_dir), announced_at(manifest(spark, data_dir)))
    withdraw(spark, f"{root}/providers", timed, withdrawn, f"{root}/changes")
    return read_partitioned(spark, f"{root}/providers")
