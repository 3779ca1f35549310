"""Sharding along a Hilbert curve, so that each shard covers a small range of several metadata columns.

Every column is quantised into ranges of about equal row counts, the ranges'
numbers are the coordinates of a cell, and the cells are put in the order of a
Hilbert curve. Shards are runs of that order with equal bytes. Readers that
filter on any of the columns can then skip most files by their statistics.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from claimscope.llm.joins import lookup

#: Bits of a coordinate. Three columns make at most 2**15 cells.
BITS = 5
#: Rows of a cell that are put in order in one task; a larger cell is split by id.
ROWS_PER_PART = 1_000_000


def hilbert_steps(n: int) -> list[tuple[int, int, int]]:
    """For entry corner e, axis d and child c of an n-dimensional cell, at (e * n + d) * 2**n + c:
    the child's place on the curve, and the corner and axis by which the curve goes through it."""
    mask = (1 << n) - 1
    left = lambda x, k: ((x << k % n) | (x >> (n - k % n))) & mask
    gray = lambda i: i ^ (i >> 1)
    trailing_ones = lambda i: ((i ^ (i + 1)).bit_length() - 1) % n
    place_of = {gray(i): i for i in range(1 << n)}
    steps = []
    for entry in range(1 << n):
        for axis in range(n):
            for child in range(1 << n):
                place = place_of[left(child ^ entry, n - (axis + 1) % n)]
                corner = gray(2 * ((place - 1) // 2)) if place else 0
                turn = 0 if not place else trailing_ones(place if place % 2 else place - 1)
                steps.append((place, entry ^ left(corner, axis + 1), (axis + turn + 1) % n))
    return steps


def hilbert_index(coordinates: Sequence[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a cell with integer coordinates below 2**bits."""
    n = len(coordinates)
    steps = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("place", "entry", "axis"), step))) for step in hilbert_steps(n)))

    def descend(at: Column, bit: Column) -> Column:
        child = reduce(
            lambda a, b: a + b,
            (F.call_function("shiftright", c.cast("int"), bit).bitwiseAND(F.lit(1)) * (1 << i) for i, c in enumerate(coordinates)),
        )
        step = F.element_at(steps, ((at["entry"] * n + at["axis"]) * (1 << n) + child + 1).cast("int"))
        return F.struct((at["index"] * (1 << n) + step["place"]).alias("index"), step["entry"].alias("entry"), step["axis"].alias("axis"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(F.array(*map(F.lit, range(bits - 1, -1, -1))), start, descend)["index"]


def _numbers(docs: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """A number for each column's values, in their order; text counts by the six bytes after what all values begin with."""
    texts = [c for c in columns if not isinstance(docs.schema[c].dataType, NumericType)]
    numbers = {c: F.col(c).cast("double") for c in columns if c not in texts}
    if texts:
        code = {c: F.hex(F.col(c).cast("string")) for c in texts}
        ends = docs.agg(*(f(code[c]).alias(f"{name}_{i}") for i, c in enumerate(texts) for name, f in (("low", F.min), ("high", F.max)))).first()
        for i, c in enumerate(texts):
            shared = len(os.path.commonprefix([ends[f"low_{i}"] or "", ends[f"high_{i}"] or ""]))
            numbers[c] = F.conv(F.rpad(F.substring(code[c], shared + 1, 12), 12, "0"), 16, 10).cast("double")
    return numbers


def coordinates(docs: DataFrame, columns: Sequence[str], bits: int = BITS) -> list[Column]:
    """For each column the number of its value's range: 0 for null, then up to 2**bits - 1 ranges of about equal row counts."""
    numbers = _numbers(docs, columns)
    ranges = (1 << bits) - 1
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.agg(*(F.percentile_approx(numbers[c], shares, 10_000).alias(str(i)) for i, c in enumerate(columns))).first()
    found = []
    for i, c in enumerate(columns):
        above = [(numbers[c] > b).cast("int") for b in sorted(set(bounds[i] or []))]
        found.append(F.coalesce(reduce(lambda a, b: a + b, above, F.lit(1)), F.lit(0)))
    return found


def hilbert_shards(docs: DataFrame, columns: Sequence[str], size: Column, n_shards: int, identity: Sequence[str]) -> DataFrame:
    """Add `shard` (0 to n_shards - 1) and `slot` (place in the shard, from 0) to every row.

    size: what a row counts in its shard, above 0. Each shard's total differs
    from an equal share by no more than the largest row. identity: columns that
    order the rows of a cell; rows that agree in them and in size may swap
    places. Nulls in a column sort before all its values; columns named shard
    or slot are replaced; an empty table stays empty.
    """
    cell = [c.alias(f"_x{i}") for i, c in enumerate(coordinates(docs, columns))]
    axes = [f"_x{i}" for i in range(len(columns))]
    marks = [F.col(c).alias(f"_id{i}") for i, c in enumerate(identity)]
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("row"),
        *cell, size.cast("long").alias("_size"), F.xxhash64(*identity).alias("_draw"), *marks,
    )
    narrow = rows.drop("row").checkpoint()

    counts = narrow.groupBy(*axes).agg(F.ceil(F.count("*") / ROWS_PER_PART).alias("_parts"))
    cells = counts.select(*axes, "_parts", hilbert_index([F.col(a) for a in axes]).alias("_curve")).checkpoint()
    in_part = lambda frame: frame.join(lookup(cells), axes).withColumn("_part", F.pmod("_draw", "_parts"))

    along = Window.orderBy("_curve", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        in_part(narrow).groupBy("_curve", "_part").agg(F.count("*").alias("_rows"), F.sum("_size").alias("_bytes"))
        .select(
            "_curve", "_part",
            F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_bytes").over(along), F.lit(0)).alias("_bytes_before"),
            F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
        )
        .checkpoint()
    )
    inside = Window.partitionBy("_curve", "_part").orderBy(*(f"_id{i}" for i in range(len(identity))), "_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def placed(frame: DataFrame) -> DataFrame:
        middle = F.col("_bytes_before") + F.sum("_size").over(inside) - F.col("_size") / 2
        return in_part(frame).join(lookup(parts), ["_curve", "_part"]).select(
            *(c for c in frame.columns if not c.startswith("_")),
            F.least(F.floor(middle * n_shards / F.col("_total")), F.lit(n_shards - 1)).cast("int").alias("shard"),
            (F.col("_rows_before") + F.count(F.lit(1)).over(inside) - 1).alias("_place"),
        )

    firsts = placed(narrow).groupBy("shard").agg(F.min("_place").alias("_first")).checkpoint()
    return placed(rows).join(lookup(firsts), "shard").select("row.*", "shard", (F.col("_place") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in slot order, for readers that skip files by column statistics."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


N_SHARDS = 16
DIMENSIONS = ("source", "lang", "n_chars")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null, plus 1."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """All columns of the documents with `shard` and `slot`."""
    return hilbert_shards(docs, DIMENSIONS, text_size(F.col("text")), n_shards, ["doc_id"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of `documents` with equal bytes, along source, language and length."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", *DIMENSIONS, text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(sized, DIMENSIONS, F.col("size"), N_SHARDS, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), *DIMENSIONS,
    )
