"""License notices in documents, found by MinHash over overlapping windows of text.

A text is cut into overlapping windows of word shingles, and a notice into
pieces of a window's size. A window and a piece that share the minimum of their
shingles under one of many hash orders meet in a band, which retrieves the
notice; it counts if the text then holds enough of the notice's exact shingles.
A notice of up to five words is a single shingle of its own length and is looked
up as it is.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.license_texts import TEXTS

#: Usual one-line license notices, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    # The opening of every BSD license: alone, it does not tell which.
    "LicenseRef-BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: All that is searched for: (license, notice), several for some licenses.
TEMPLATES = [*NOTICES.items(), *((name, text) for name, texts in TEXTS.items() for text in texts)]
SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Shingles in a window, and from one window's start to the next.
WINDOW, STEP = 16, 8
#: Chance that a window which holds a notice, or as much of it as fits, fails to retrieve it.
MISS_RATE = 1e-5

_HITS = "array<struct<license:string,containment:double>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, k: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of k words; fewer words are one run."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - k + 1, F.lit(1))),
        lambda i: F.xxhash64(*(F.get(words, i - 1 + j) for j in range(k))),
    )


def _orders(n_shingles: int) -> int:
    """Hash orders, each a band of one row, that find a notice of n shingles at the set miss rate."""
    shared = CONTAINED * min(n_shingles, WINDOW - STEP + 1)
    return math.ceil(math.log(MISS_RATE) / math.log(1 - shared / (WINDOW + min(n_shingles, WINDOW) - shared)))


def _minima(members: Column, orders: Column) -> Column:
    return F.transform(orders, lambda order: F.array_min(F.transform(members, lambda m: m.bitwiseXOR(order))))


def _constant(value: list, type_name: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), type_name)


def _share(part: Column, held: Column) -> Column:
    return F.size(F.array_intersect(part, held)) / F.greatest(F.size(part), F.lit(1))


def _long_notices(spark: SparkSession, notices: list[tuple[str, list[int]]]) -> Callable[[Column], Column]:
    """A function from a text's shingles to the notices (license, containment) of several shingles that it holds."""
    n_orders = max(_orders(len(members)) for _, members in notices)
    orders = [r[0] for r in spark.range(n_orders).select(F.xxhash64("id")).collect()]
    templates = _constant(
        [
            {
                "id": i, "license": name, "members": members,
                "minima": [min(m ^ order for m in members[at : at + WINDOW]) for at in range(0, len(members), WINDOW) for order in orders],
                "rivals": [
                    {"id": j, "own": sorted(set(members) - set(other)), "others": sorted(set(other) - set(members))}
                    for j, (rival, other) in enumerate(notices) if rival != name and set(members) & set(other)
                ],
            }
            for i, (name, members) in enumerate(notices)
        ],
        "array<struct<id:int,license:string,members:array<long>,minima:array<long>,rivals:array<struct<id:int,own:array<long>,others:array<long>>>>>",
    )
    known = sorted({m for _, members in notices for m in members})

    def hits(runs: Column, places: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(F.floor(p / STEP), F.greatest(F.floor(p / STEP) - 1, F.lit(0))))))
        minima = F.flatten(F.transform(starts, lambda s: _minima(F.slice(runs, (s * STEP + 1).cast("int"), WINDOW), _constant(orders, "array<long>"))))
        # Minima under different orders are never equal, as hashes of 64 bits.
        retrieved = let(minima, lambda signs: F.filter(templates, lambda t: F.arrays_overlap(t["minima"], signs)))
        held = F.transform(retrieved, lambda t: F.struct(
            t["id"].alias("id"), t["license"].alias("license"), t["rivals"].alias("rivals"),
            F.size(t["members"]).alias("n"), F.array_intersect(t["members"], runs).alias("held"),
        ))
        enough = F.filter(held, lambda hit: F.size(hit["held"]) / hit["n"] >= CONTAINED)
        outdone = lambda hit, found: F.exists(hit["rivals"], lambda rival: F.exists(found, lambda other: (other["id"] == rival["id"]) & (
            _share(rival["own"], hit["held"]) < F.least(F.lit(CONTAINED), _share(rival["others"], other["held"]))
        )))
        kept = let(enough, lambda found: F.filter(found, lambda hit: ~outdone(hit, found)))
        return F.transform(kept, lambda hit: F.struct(hit["license"].alias("license"), (F.size(hit["held"]) / hit["n"]).alias("containment")))

    def find(runs: Column) -> Column:
        # A window without a single shingle of any notice shares no minimum with one, so it needs no signature.
        places = F.filter(F.transform(runs, lambda r, i: F.when(r.isin(known), i)), lambda p: p.isNotNull())
        return let(places, lambda p: F.when(F.size(p) > 0, hits(runs, p)).otherwise(F.array().cast(_HITS)))

    return find


def license_finder(spark: SparkSession, notices: Iterable[tuple[str, str]] = TEMPLATES) -> Callable[[Column], Column]:
    """A function from a text column to the array of licenses (license, containment) that each text has notices of.

    A notice is held if 80% of its distinct shingles are in the text. Of two
    notices that share shingles, such as those of two versions, one is left out
    if the text has less of what sets it apart than of what sets the other
    apart, and under 80% of it. A license comes once, with its best notice. Null,
    empty and blank texts hold none.
    """
    given = spark.createDataFrame(list(notices), "license string, notice string").select("license", _words(F.col("notice")).alias("words"))
    rows = given.where(F.size("words") > 0).select("license", F.size("words").alias("n"), F.array_distinct(_shingles(F.col("words"))).alias("members")).collect()
    short = [(r["license"], r["n"], r["members"][0]) for r in rows if r["n"] <= SHINGLE_WORDS]
    long = [(r["license"], r["members"]) for r in rows if r["n"] > SHINGLE_WORDS]
    find_long = _long_notices(spark, long) if long else None

    def of_length(words: Column, k: int) -> Column:
        """Notices whose shingles have k words."""
        singles = [F.struct(F.lit(name).alias("license"), F.lit(member).cast("long").alias("member")) for name, n, member in short if n == k]

        def search(runs: Column) -> Column:
            found = F.transform(
                F.filter(F.array(*singles), lambda s: F.array_contains(runs, s["member"])),
                lambda s: F.struct(s["license"].alias("license"), F.lit(1.0).alias("containment")),
            ) if singles else F.array().cast(_HITS)
            return F.concat(found, find_long(runs)) if k == SHINGLE_WORDS and find_long else found

        return let(_shingles(words, k), search)

    def best(found: Column) -> Column:
        names = F.array_distinct(F.transform(found, lambda hit: hit["license"]))
        return F.transform(names, lambda name: F.struct(
            name.alias("license"), F.array_max(F.transform(F.filter(found, lambda hit: hit["license"] == name), lambda hit: hit["containment"])).alias("containment")
        ))

    lengths = sorted({n for _, n, _ in short} | {SHINGLE_WORDS})

    def find(text: Column) -> Column:
        return let(let(_words(text), lambda words: reduce(F.concat, (of_length(words, k) for k in lengths))), best)

    return find


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license that a document has notices of, with the share of the best notice's shingles that is there."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return docs.select("doc_id", F.explode(license_finder(spark)(F.col("text"))).alias("hit")).select("doc_id", "hit.license", "hit.containment")
