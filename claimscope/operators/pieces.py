"""Rows in one global order, kept as pieces small enough for single tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.session import remove_run_dir, run_dir

PIECE = "_piece"


@contextmanager
def ordered_pieces(df: DataFrame, *order: Column | str) -> Iterator[DataFrame]:
    """The rows of ``df`` with the number of their ``_piece``; pieces follow one another in ``order``.

    The pieces are written to the shared folder, so that a row keeps its piece
    however often it is read and whichever executors are lost. They are deleted
    when the block ends: materialize what is derived from them inside it.
    Pieces are of even size if few rows are equal in ``order``.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "pieces")
    pieces = df.repartitionByRange(*order).withColumn(PIECE, F.spark_partition_id())
    try:
        pieces.write.parquet(folder)
        yield spark.read.schema(pieces.schema).parquet(folder)
    finally:
        remove_run_dir(spark, folder)
