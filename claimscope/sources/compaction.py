"""Compaction of the state-partitioned processed table.

Repeated appends leave many small files in every state's folder. A crowded
partition is written anew beside the table, under ``_compaction``, which table
readers skip, and then takes the old files' place by renames: first the old
folder moves away, then the new files move in. Nothing is deleted; replaced
files stay under ``_compaction/<run>/old`` until the table's owner clears them.

A run stopped while it writes has changed nothing. One stopped between the two
renames leaves a partition out of sight, never doubled; the next compaction, or
:func:`finish_interrupted`, puts its rows back. No other job may write to the
table meanwhile.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.sources.processed import read_partitioned

TARGET_FILE_BYTES = 128 << 20
_COUNTS = f"{S.STATE} string, row_count long, files long, bytes long"


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and their bytes for every state partition."""
    rows = read_partitioned(spark, path)
    if not rows.inputFiles():
        return spark.createDataFrame([], _COUNTS)
    files = rows.groupBy(S.STATE, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("_rows"))
    return files.groupBy(S.STATE).agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


class _Folders:
    """Renames on the file system that holds the table."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._path(folder))]

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._child(path))

    def move(self, folder: str, name: str, into: str) -> None:
        self._fs.mkdirs(self._child(into))
        if not self._fs.rename(self._child(folder, name), self._child(into, name)):
            raise OSError(f"could not move {folder}/{name} to {into}")

    def _child(self, folder: str, name: str | None = None):
        # A name such as "state=a%3Ab" is taken as it is, not as part of a URI.
        return self._path(folder) if name is None else self._path(self._path(folder), name)


def _bring_in(folders: _Folders, path: str, run: str, partition: str) -> None:
    for name in folders.names(f"{run}/new/{partition}"):
        if not name.startswith((".", "_")):
            folders.move(f"{run}/new/{partition}", name, f"{path}/{partition}")


def finish_interrupted(spark: SparkSession, path: str) -> None:
    """Bring in the new files of every partition whose old ones an interrupted run had moved away."""
    folders = _Folders(spark, path)
    for run in folders.names(f"{path}/_compaction"):
        for partition in folders.names(f"{path}/_compaction/{run}/old"):
            _bring_in(folders, path, f"{path}/_compaction/{run}", partition)


def _rewrite(spark: SparkSession, path: str, wanted: dict[str, int]) -> None:
    """Write the partitions in ``wanted`` (state, "" for null) as that many files each and swap them in."""
    run = f"{path}/_compaction/{uuid.uuid4().hex}"
    state = F.coalesce(S.STATE, F.lit(""))
    pieces = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])[state]
    rows = read_partitioned(spark, path).where(state.isin(*wanted))
    dealt = rows.repartition(F.col(S.STATE), F.pmod("_metadata.row_index", pieces))
    dealt.write.partitionBy(S.STATE).parquet(f"{run}/new")
    folders = _Folders(spark, path)
    for partition in folders.names(f"{run}/new"):
        if "=" in partition:
            folders.move(path, partition, f"{run}/old")
            _bring_in(folders, path, run, partition)


def compact_partitions(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each state partition that fits into fewer files of ``target_bytes``.

    Returns a row per partition: rows read back, and data files before and
    after. A partition smaller than the target ends as one file. Compacting
    again rewrites nothing. The partitions' counts, one row per state folder,
    are all that reaches this process.
    """
    folders = _Folders(spark, path)
    if folders.exists(f"{path}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream, whose log names its files; compact a copy")
    finish_interrupted(spark, path)

    def fewest(found: Row) -> int:
        return max(1, math.ceil(found["bytes"] / target_bytes))

    before = found = partition_files(spark, path).collect()
    # Larger files compress better, so a rewritten partition may fit into still fewer.
    while crowded := {p[S.STATE] or "": fewest(p) for p in found if fewest(p) < p["files"]}:
        _rewrite(spark, path, crowded)
        found = partition_files(spark, path).collect()
    files_before = {p[S.STATE]: p["files"] for p in before}
    return spark.createDataFrame(
        [(p[S.STATE], p["row_count"], files_before[p[S.STATE]], p["files"]) for p in found],
        f"{S.STATE} string, row_count long, files_before long, files_after long",
    )
