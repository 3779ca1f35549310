"""One spelling for labels that were typed in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_spelling(df: DataFrame, column: str) -> DataFrame:
    """Give every value of a text column the commonest spelling of its label.

    Spaces at both ends go and inner runs of spaces become one; text left
    empty becomes null. Values that are then equal in lower case are one
    label. Its commonest spelling stands for all, ties going to the first in
    code point order. Rows and all other columns stay as they are.

    Spellings are counted first, combined map-side; only the spellings to be
    replaced, a small part of the distinct values, are sent to the rows, which
    stay where they are.
    """
    tidy = F.nullif(F.regexp_replace(F.trim(column), " +", " "), F.lit(""))
    tidied = df.withColumn(column, tidy)
    spellings = tidied.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_spelling")).agg(F.count("*").alias("_n"))
    label = Window.partitionBy(F.lower("_spelling"))
    chosen = F.min(F.struct(-F.col("_n"), "_spelling")).over(label)["_spelling"]
    replaced = spellings.select("_spelling", chosen.alias("_chosen")).where(F.col("_spelling") != F.col("_chosen"))
    joined = tidied.join(F.broadcast(replaced), F.col(column) == F.col("_spelling"), "left")
    return joined.withColumn(column, F.coalesce("_chosen", column)).select(*df.columns)
