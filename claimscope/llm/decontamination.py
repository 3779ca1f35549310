"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

Whole-document signatures cannot find a test item of thirty shingles in a
document of ten thousand, so only the items are reduced. Items are partitioned
by their number of shingles. An item's sketch is its smallest shingle hashes,
as many as the largest item of its partition may miss and still count as
contained, plus one. A document that contains the item therefore holds at least
one hash of the sketch: the search misses nothing, and every hit is verified on
the full shingle sets.

Items are taken in blocks of bounded size. Each block is sent to all executors
and looked up in every whole document, so documents are never shuffled. Every
block has its own pass over the documents, so a task holds one block at a time.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from claimscope.llm.words import parts, shingle_hashes, word_hashes

#: Words in a shingle, and hundredths of an item's shingles that a document must hold.
SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80
#: Shingles of all items that are looked up at once, 8 bytes each.
BLOCK_SHINGLES = 4_000_000

_FILTER_BITS = 20
_U = np.uint64


def sketch_size(n: int, percent: int) -> int:
    """Hashes that sketch an item of n shingles: one more than any item of its partition, n to under 2n rounded, may miss."""
    largest = (1 << int(n).bit_length()) - 1
    return min(n, largest * (100 - percent) // 100 + 1)


class ItemIndex:
    """The shingle sets of items that are searched with shingles of k words, and an index from sketch hashes to items."""

    def __init__(self, ids: list, sets: list[np.ndarray], k: int, percent: int):
        self.ids, self.sets, self.percent, self.k = ids, sets, percent, k
        sketches = [s[: sketch_size(len(s), percent)] for s in sets]
        keys = np.concatenate(sketches)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])[order]
        self.possible = np.zeros(1 << _FILTER_BITS, bool)
        self.possible[self.keys >> _U(64 - _FILTER_BITS)] = True

    def add_contained(self, words: np.ndarray, bounds: np.ndarray, found: list[list[dict]]) -> None:
        """Add to `found` the items that each text of hashed words contains."""
        shingles, ends = shingle_hashes(words, bounds, self.k)
        at = np.flatnonzero(self.possible[shingles >> _U(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, shingles[at], side=side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        if not len(at):
            return
        n = high - low
        owners = self.owners[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        pairs = np.unique(np.stack([np.repeat(np.searchsorted(ends, at, side="right") - 1, n), owners]), axis=1)
        for text in np.unique(pairs[0]):
            mine = np.unique(shingles[ends[text] : ends[text + 1]])
            for i in pairs[1][pairs[0] == text]:
                item = self.sets[i]
                place = np.minimum(np.searchsorted(mine, item), len(mine) - 1)
                shared = int((mine[place] == item).sum())
                if 100 * shared >= self.percent * len(item):
                    found[text].append({"item": self.ids[i], "shared": shared, "n_shingles": len(item)})


class ItemBlock:
    """Items of one block. Those of fewer than k words are searched with shingles of their own length."""

    def __init__(self, ids: list, texts: pa.Array, k: int, percent: int):
        words, bounds = word_hashes(texts)
        lengths = np.minimum(np.diff(bounds), k)
        self.indexes = []
        for length in np.unique(lengths[lengths > 0]):
            shingles, ends = shingle_hashes(words, bounds, int(length))
            chosen = np.flatnonzero(lengths == length)
            sets = [np.unique(shingles[ends[i] : ends[i + 1]]) for i in chosen]
            self.indexes.append(ItemIndex([ids[i] for i in chosen], sets, int(length), percent))

    def contained(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it contains."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words, bounds = word_hashes(texts)
        for index in self.indexes:
            index.add_contained(words, bounds, found)
        return found


def _search(block: Broadcast, arrow_type: pa.DataType):
    """A function from texts to the items of one block that each contains."""

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in parts(texts, texts) for found in block.value.contained(part)], arrow_type)

    return search


def item_searches(
    items: DataFrame, id_column: str, text_column: str, k: int = SHINGLE_WORDS, percent: int = CONTAINED_PERCENT
) -> list[Callable[[Column], Column]]:
    """For each block of items a function from a text column to the array of its items (item, shared, n_shingles) in each text.

    A text contains an item if it holds at least `percent` hundredths of the
    item's distinct k-word shingles; A-Z count as a-z. An item of fewer than k
    words is one shingle, found wherever its words follow one another. Items
    without words are found nowhere; null and blank texts contain nothing.
    Repeated items are each reported; without items every array is empty.
    """
    spark = items.sparkSession
    chosen = items.select(F.col(id_column).alias("item"), F.coalesce(text_column, F.lit("")).alias("text"))
    # A word takes two bytes at least, with the gap after it.
    weight = chosen.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    n_blocks = max(1, int(-(-weight // BLOCK_SHINGLES)))
    type_name = f"array<struct<item:{chosen.schema['item'].dataType.simpleString()},shared:int,n_shingles:int>>"
    arrow_type = pa.list_(pa.struct([("item", to_arrow_type(chosen.schema["item"].dataType)), ("shared", pa.int32()), ("n_shingles", pa.int32())]))
    searches = []
    for i in range(n_blocks):
        rows = chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == i).toArrow()
        block = spark.sparkContext.broadcast(ItemBlock(rows["item"].to_pylist(), rows["text"].combine_chunks(), k, percent))
        searches.append(F.arrow_udf(_search(block, arrow_type), type_name))
    return searches


def found_items(docs: DataFrame, id_column: str, text_column: str, searches: list[Callable[[Column], Column]]) -> DataFrame:
    """(id, found) for every item inside every text; texts without items give no row."""
    passes = [docs.select(F.col(id_column).alias("id"), F.explode(search(F.col(text_column))).alias("found")) for search in searches]
    return reduce(DataFrame.unionByName, passes)


def without_items(docs: DataFrame, text_column: str, searches: list[Callable[[Column], Column]]) -> DataFrame:
    """The rows of `docs` whose text contains no item; what one pass keeps is stored before the next."""
    for i, search in enumerate(searches):
        docs = (docs.checkpoint() if i else docs).where(F.size(search(F.col(text_column))) == 0)
    return docs


def benchmark_searches(spark: SparkSession, data_dir: str) -> list[Callable[[Column], Column]]:
    """The searches for all items of `benchmark`."""
    return item_searches(spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")), "item_id", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item inside every document: one row for each pair, with the share of the item's shingles found."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    leaks = found_items(docs, "doc_id", "text", benchmark_searches(spark, data_dir))
    return leaks.select(
        F.col("id").alias("doc_id"), F.col("found.item").alias("item_id"), F.col("found.n_shingles").alias("item_shingles"),
        F.col("found.shared").alias("shared_shingles"), (F.col("found.shared") / F.col("found.n_shingles")).alias("containment"),
    )
