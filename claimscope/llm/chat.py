"""Logged conversations collapsed to their longest snapshots and rendered for chat training.

Chat services log a conversation after every turn, so most logged
conversations are beginnings of longer ones. A hash of all turns so far, rolled
from turn to turn, identifies every beginning; a conversation whose last hash
is an inner hash of another one is dropped by an anti-join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How a turn is written.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of the conversations (conv_id, turn, role, text) that begin no longer one.

    Of equal conversations the one with the smallest conv_id stays. Turns are
    taken in the order of turn, then role, then text, and their numbers need not
    start at 0 or be gapless. A null role or text is an empty one; rows without
    conv_id form one conversation; an empty table gives no rows; other columns
    are ignored.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = (
        rows.withColumn("length", F.count(F.lit(1)).over(so_far))
        .withColumn("half_1", F.xxhash64(F.lit(1), "length", "role", "text"))
        .withColumn("half_2", F.xxhash64("text", "role", "length", F.lit(2)))
    )
    # Exclusive or of turn hashes that include the turn's place: one more turn rolls the hash on.
    rolled = hashed.select(
        "conv_id", "length", "role", "text",
        F.struct("length", F.bit_xor("half_1").over(so_far).alias("half_1"), F.bit_xor("half_2").over(so_far).alias("half_2")).alias("prefix"),
        F.lead(F.lit(True)).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).isNull().alias("is_last"),
    )
    inner = rolled.where(~F.col("is_last")).select("prefix").distinct()
    whole = rolled.where("is_last").groupBy("prefix").agg(F.min("conv_id").alias("kept_id"))
    kept = whole.join(inner, "prefix", "left_anti").select("kept_id")
    rendered = rolled.groupBy("conv_id").agg(
        F.max("length").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("length", F.format_string(TURN_TEMPLATE, "role", "text").alias("turn")))).alias("turns"),
    )
    return rendered.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").select(
        "conv_id", "n_turns", F.array_join(F.col("turns.turn"), "").alias("text")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversations of `conversations` that are no snapshot of a longer one, as chat text."""
    return maximal_conversations(spark.read.parquet(os.path.join(data_dir, "conversations.parquet")))
