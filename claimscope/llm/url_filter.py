"""URL rules answered by cascades of Bloom filters, exactly and without joins.

The first filter of a cascade encodes the listed keys. The next encodes those
unlisted keys of the corpus that the first lets through, the next the listed
keys that the second lets through, and so on until no mistake is left. A key's
place in the cascade where it is first refused tells whether it is listed, for
every key that occurs in the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.words import mix64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, path, action): a rule holds for the host and its subdomains, and for paths that begin with its path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
BITS_PER_KEY = 12
HASHES = 5

_U = np.uint64


def host_of(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """All rules that could hold for a URL, as host and path in one text, for the numbers of labels and path lengths in use."""
    shapes = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    labels = F.size(F.split(host, r"\."))
    return F.filter(
        F.array(*(F.when((labels >= n) & (F.length(path) >= length), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length))) for n, length in shapes)),
        lambda key: key.isNotNull(),
    )


def _pairs(hashes: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(hashes.flatten().to_numpy(zero_copy_only=False)).reshape(-1, 2)


def _places(pairs: np.ndarray, n_bits: int, depth: int) -> np.ndarray:
    """The bits that each key sets, from two hashes per key. Keys that collide at one depth of a cascade part at the next."""
    first, second = (mix64(pairs[:, i].view(_U) + _U(depth))[:, None] for i in (0, 1))
    return (first + np.arange(HASHES, dtype=_U) * second) % _U(n_bits)


def _hashes(key: Column) -> Column:
    return F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))


def _level(keys: DataFrame, bits_per_key: int, depth: int) -> np.ndarray | None:
    """A Bloom filter of (key) as 64-bit words, set in Spark; None without keys."""
    n = keys.count()
    if not n:
        return None
    words = max(1, -(-n * bits_per_key // 64))

    def set_bits(pairs: pa.Array) -> pa.Array:
        return pa.array(list(_places(_pairs(pairs), words * 64, depth).astype(np.int64)), pa.list_(pa.int64()))

    place = keys.select(F.explode(F.arrow_udf(set_bits, "array<long>")(_hashes(F.col("key")))).alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    rows = place.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    level = np.zeros(words, np.int64)
    level[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return level.view(_U)


def _passes(level: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    at = _places(pairs, len(level) * 64, depth)
    return ((level[at >> _U(6)] >> (at & _U(63))) & _U(1)).all(axis=1)


def _passing(level: np.ndarray, depth: int):
    """A function from key hashes to whether the filter lets the key through."""

    def passes(pairs: pa.Array) -> pa.Array:
        return pa.array(_passes(level, _pairs(pairs), depth))

    return F.arrow_udf(passes, "boolean")


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> list[np.ndarray]:
    """Filters that tell the listed keys from all others in `universe`; both have one column, key.

    Only keys that a filter lets through wrongly are compared by a join, and
    only here. The filters take `bits_per_key` bits for each listed key and each
    such mistake, far less than the keys. Repeated keys count once; null keys
    are ignored; without listed keys there are no filters.
    """
    inside = listed.where("key is not null").distinct().checkpoint()
    level, levels = _level(inside, bits_per_key, 0), []
    outside = None
    while level is not None:
        levels.append(level)
        passes = _passing(level, len(levels) - 1)
        candidates = universe.where("key is not null") if outside is None else outside
        mistaken = candidates.where(passes(_hashes(F.col("key")))).distinct()
        mistaken = (mistaken.join(inside, "key", "left_anti") if outside is None else mistaken).checkpoint()
        inside, outside = mistaken, inside
        level = _level(mistaken, bits_per_key, len(levels))
    return levels


def in_cascade(levels: Sequence[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Whether each key, given by its two hashes, is listed: its first refusal is at an odd level, counted from 0."""
    depth = np.zeros(len(pairs), np.int64)
    open_ = np.arange(len(pairs))
    for i, level in enumerate(levels):
        open_ = open_[_passes(level, pairs[open_], i)]
        depth[open_] += 1
    return depth % 2 == 1


def _membership(cascade: Broadcast):
    """A function from arrays of key hashes to arrays of whether each key is listed."""

    def members(keys: pa.Array) -> pa.Array:
        sizes = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(sizes), pa.array(in_cascade(cascade.value, _pairs(keys.flatten()))))

    return F.arrow_udf(members, "array<boolean>")


def _rules_hit(listed_flags: Column, action: str) -> Column:
    """The listed keys of a row with their length, longest last, and the action they stand for."""
    hit = lambda k: F.struct(F.length(k["key"]).alias("length"), k["key"].alias("key"), F.lit(action).alias("action"))
    flagged = F.arrays_zip(F.col("_keys").alias("key"), listed_flags.alias("listed"))
    return F.transform(flagged, lambda k: F.when(k["listed"], hit(k)))


def apply_rules(urls: DataFrame, url_column: str, rules: Sequence[tuple[str, str, str]] = RULES, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row; of several rules the longest decides.

    Each action's rules have a cascade over all rule keys that the URLs make. A
    URL that no rule covers has a null rule and is allowed, as are null URLs and
    those without "://". Columns of the four names are replaced.
    """
    spark = urls.sparkSession
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    universe = urls.select(F.explode(rule_keys(host, path, rules)).alias("key"))
    hits = []
    for action in sorted({a for _, _, a in rules}):
        listed = spark.createDataFrame([(h + p,) for h, p, a in rules if a == action], "key string")
        cascade = spark.sparkContext.broadcast(build_cascade(listed, universe, bits_per_key))
        listed_flags = _membership(cascade)(F.transform("_keys", _hashes))
        hits.append(_rules_hit(listed_flags, action))
    best = F.array_max(F.concat(*hits))
    added = {"host": host, "path": path, "rule": F.col("_best.key"), "verdict": F.coalesce("_best.action", F.lit("allow"))}
    keyed = urls.withColumn("_keys", rule_keys(host, path, rules)).withColumn("_best", best)
    return keyed.select(*(c for c in urls.columns if c not in added), *(value.alias(name) for name, value in added.items()))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every URL of `pages`."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    return apply_rules(pages, "url").select("page_id", "host", "path", "rule", "verdict")
