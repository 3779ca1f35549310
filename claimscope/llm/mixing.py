"""Mixing sources to target weights by weighted sampling without replacement.

A source that must give more than its size is first taken whole, as often as
its target holds it. The rest is sampled by Efraimidis and Spirakis: every
document draws an exponential key divided by its quality weight, and documents
are taken in the order of their keys until the remaining budget is met.

Only the documents around the budget's end have to be sorted. A histogram of
the keys shows in which narrow key range that end lies, so a source of any size
is never sorted, or held, as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimscope.llm.joins import lookup
from claimscope.llm.words import word_count

#: Key ranges for each doubling of the key. No range holds over 0.2% of a source, whatever the weights.
RANGES_PER_DOUBLING = 256


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight above 0 and up to 1: highest where words, with the gap after them, average 6 characters."""
    average = F.length(F.coalesce(text, F.lit(""))) / F.greatest(words, F.lit(1))
    return 1 / (1 + F.pow((average - 6) / 3, 2))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add `target` to a table of (source, source_size), one row per source.

    The sources in code point order, null last, weigh `weights`, repeating, and
    share `share` times all sizes. No target exceeds `most` times its source's
    size; what that leaves over is shared among the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # Sources fill up in the order of size to weight; one is full if the level that the budget reaches is above it.
    full = F.lit(most) * F.col("source_size")
    filling = Window.orderBy("fills_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    leveled = (
        weighed.withColumn("fills_at", full / F.col("weight"))
        .withColumn("is_full", F.lit(share) * F.sum("source_size").over(everything) - F.sum(full).over(filling)
                    >= F.col("fills_at") * (F.sum("weight").over(everything) - F.sum("weight").over(filling)))
    )
    open_weight = F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everything)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("is_full"), full)).over(everything), F.lit(0.0))
    return leveled.select("source", "source_size", F.when(F.col("is_full"), full).otherwise(left * F.col("weight") / open_weight).alias("target"))


def mix(
    docs: DataFrame,
    source: str,
    size: Column,
    weight: Column,
    identity: Sequence[str],
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Every row as the struct `row`, with `size`, `source_size`, `target` and `times`, how often the mix takes it.

    size: what a row counts against the budgets. weight: its quality, above 0.
    identity: columns that tell rows apart. They and the seed alone decide the
    draw, so reruns agree; rows that repeat all of them are taken or left
    together. Its columns may have any names. A source's taken sizes miss its target by no more than about its largest row. Rows of size 0 cost
    nothing; a null source is a source of its own; an empty table stays empty.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / F.lit(float(1 << 53))
    key = -F.log(uniform) / weight
    mark = F.struct(key.alias("key"), *identity)
    key_range = F.floor(F.log2(key) * RANGES_PER_DOUBLING)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), mark.alias("mark"), key_range.alias("range"))
    drawn = rows.drop("row").checkpoint()

    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    def of_source(name: str) -> Column:
        return F.col("source").eqNullSafe(F.col(name))

    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    budgets = targets.select(F.col("source").alias("budget_source"), "rest")
    ends = (
        ranges.withColumn("before", upto - F.col("size")).join(budgets, of_source("budget_source"))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
        .select(F.col("source").alias("end_source"), F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("room"))
        .checkpoint()
    )
    near = drawn.join(lookup(ends), of_source("end_source") & (F.col("range") == F.col("last_range")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("mark"))
    last = (
        near.withColumn("running", running).where(F.col("running") - F.col("size") / 2 <= F.col("room"))
        .groupBy(F.col("source").alias("mark_source")).agg(F.max("mark").alias("last_mark"))
    )
    plan = (
        targets.join(ends, of_source("end_source"), "left").join(last, of_source("mark_source"), "left")
        .select(F.col("source").alias("plan_source"), F.struct("source_size", "target", "epochs", "last_range", "last_mark").alias("plan"))
        .checkpoint()
    )

    inside = (F.col("range") < F.col("plan.last_range")) | ((F.col("range") == F.col("plan.last_range")) & (F.col("mark") <= F.col("plan.last_mark")))
    return rows.join(lookup(plan), of_source("plan_source")).select(
        "row", "size", "plan.source_size", "plan.target",
        (F.col("plan.epochs") + F.coalesce(inside, F.lit(False)).cast("int")).cast("int").alias("times"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: a document taken twice is there twice."""
    words = word_count(F.col("text"))
    mixed = mix(docs, "source", words, prose_weight(F.col("text"), words), ["doc_id"])
    return mixed.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    words = word_count(F.col("text"))
    mixed = mix(docs, "source", words, prose_weight(F.col("text"), words), ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "row.source")
