"""Toxicity by two Kneser-Ney models of the beginnings of words, one of toxic and one of ordinary texts.

A word ends at white space or ASCII punctuation; a longer one counts in pieces
of ten bytes, so the whole text is read.

Each model gives the next byte of a word from all its bytes before, so an
expression counts whatever ending it carries. Both models fall back on the same
continuation counts, taken over both classes, so what is rare in both says
nothing about the class.

A word is telling if the toxic model finds it far likelier than the ordinary
one. A text's evidence is the sum over its telling words, divided by the root
of its length in words, as chance finds grow with a text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.joins import lookup
from claimscope.llm.words import WORD_CODES, find_words, mix64, parts, prefix_hashes, text_bytes

#: Bytes of a piece, the part of a word that is modelled together.
LONGEST_PREFIX = 10
#: What Kneser-Ney smoothing takes off every count and hands to the shared backoff.
DISCOUNT = 0.75
#: Difference in log-likelihood from which a word is telling.
TELLING = 4.0
#: Evidence of a text that scores 0.5, and how steeply scores rise there.
EVEN, STEEPNESS = 0.72, 3.0

_U = np.uint64
_CODES = WORD_CODES.copy()
_CODES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0
_COUNTS = "prefix long, parent long, last int, toxic long, ordinary long, low long, high long, any_bits long, all_bits long"
#: What is kept of the hashes of the toxic texts that hold a word beginning, with its value for no text.
_SUMMARIES = {
    "low": (np.minimum, np.iinfo(np.int64).max), "high": (np.maximum, np.iinfo(np.int64).min),
    "any_bits": (np.bitwise_or, 0), "all_bits": (np.bitwise_and, -1),
}


def _text_hashes(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each text, the same for copies."""
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix64(hashes), dtype=_U)])
    return mix64(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def _in_three_texts() -> Column:
    """Whether the summarised hashes are of three texts or more.

    The lowest and the highest are two of them. A third one adds or clears bits
    of the two, but for a chance of 0.75 ** 64.
    """
    low, high = F.col("low"), F.col("high")
    third = (F.col("any_bits") != low.bitwiseOR(high)) | (F.col("all_bits") != low.bitwiseAND(high))
    return (low < high) & third


def _word_pieces(data: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every piece of the words at `places`, and the word that each belongs to."""
    gaps = np.flatnonzero(_CODES[data] == 0)
    ends = np.append(gaps, len(data))[np.searchsorted(gaps, places)]
    ends = np.minimum(ends, bounds[np.searchsorted(bounds, places, side="right")])
    n = -(-(ends - places) // LONGEST_PREFIX)
    word = np.repeat(np.arange(len(places)), n)
    starts = places[word] + LONGEST_PREFIX * (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n))
    # A piece begins with a whole character.
    for _ in range(3):
        starts += data[np.minimum(starts, len(data) - 1)] >> 6 == 2
    real = starts < ends[word]
    return starts[real], word[real]


def _count_prefixes(batches):
    """Word beginnings in batches of (text, toxic), counted by class, with the marks of the toxic texts that hold them."""
    for batch in (part for whole in batches for part in parts(whole, whole.column(0))):
        data, bounds = text_bytes(batch.column(0))
        hashes, places = find_words(data, bounds, _CODES)
        if not len(hashes):
            continue
        ends = np.searchsorted(places, bounds)
        toxic = np.repeat(np.asarray(batch.column(1)) == 1, np.diff(ends))
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        starts, piece = _word_pieces(data, bounds, places[first])
        prefixes = prefix_hashes(data, bounds, starts, LONGEST_PREFIX, _CODES)
        parents = np.concatenate([np.zeros((len(starts), 1), _U), prefixes[:, :-1]], axis=1)
        last = data[np.minimum(starts[:, None] + np.arange(LONGEST_PREFIX), len(data) - 1)]
        real = prefixes != 0
        keys, at, key = np.unique(prefixes[real], return_index=True, return_inverse=True)
        by_class = [
            np.bincount(key, np.broadcast_to(np.bincount(word, chosen, len(first))[piece][:, None], real.shape)[real]).astype(np.int64)
            for chosen in (toxic, ~toxic)
        ]
        texts = np.repeat(_text_hashes(hashes, ends), np.diff(ends))[toxic]
        in_toxic = np.broadcast_to(np.isin(piece, word[toxic])[:, None], real.shape)[real]
        summaries = []
        for merge, nothing in _SUMMARIES.values():
            of_word, of_key = np.full(len(first), nothing), np.full(len(keys), nothing)
            merge.at(of_word, word[toxic], texts)
            merge.at(of_key, key[in_toxic], np.broadcast_to(of_word[piece][:, None], real.shape)[real][in_toxic])
            summaries.append(of_key)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)), pa.array(parents[real][at].view(np.int64)),
                pa.array(last[real][at].astype(np.int32)), *map(pa.array, by_class + summaries),
            ],
            names=["prefix", "parent", "last", "toxic", "ordinary", *_SUMMARIES],
        )


def fit(examples: DataFrame) -> DataFrame:
    """(prefix, step) from rows of (text, toxic): by how much the toxic model finds a word's next byte likelier.

    Holds the prefixes that at least three different toxic texts have, so that
    no word counts for being repeated in one text or in copies of it. Null texts
    and null labels are left out; with fewer than three toxic texts there are no
    rows.
    """
    counts = (
        examples.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(_count_prefixes, _COUNTS)
        .groupBy("prefix", "parent", "last").agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
            F.min("low").alias("low"), F.max("high").alias("high"),
            F.bit_or("any_bits").alias("any_bits"), F.bit_and("all_bits").alias("all_bits"),
        )
        .checkpoint()
    )
    # The shared backoff: in how many places a byte is seen to continue a word, whatever the class.
    continuations = counts.groupBy("last").agg(F.count("*").alias("places"))
    continuations = continuations.select("last", (F.col("places") / F.lit(max(1, counts.count()))).alias("backoff"))
    parents = counts.groupBy("parent").agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")),
    )

    def likelihood(c: str) -> Column:
        kept = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col("backoff")
        return F.when(F.col(f"{c}_total") > 0, kept / F.col(f"{c}_total")).otherwise(F.col("backoff"))

    return (
        counts.where(_in_three_texts()).join(parents, "parent").join(F.broadcast(continuations), "last")
        .select("prefix", F.log(likelihood("toxic") / likelihood("ordinary")).cast("float").alias("step"))
        .checkpoint()
    )


def scorer(spark: SparkSession, model: DataFrame):
    """A function from a text column to its toxicity between 0 and 1.

    The model is sent to every executor. It holds 12 bytes for each word
    beginning that recurs in texts labelled toxic, so the labelled toxic texts,
    not the corpus, set its size. Null and empty texts score as texts without
    evidence do, near 0.1.
    """
    rows = model.orderBy("prefix").toArrow()
    keys = rows["prefix"].to_numpy().view(_U)
    order = np.argsort(keys)
    table = spark.sparkContext.broadcast((keys[order], rows["step"].to_numpy()[order]))

    def evidence_of(texts: pa.Array) -> np.ndarray:
        keys, steps = table.value
        data, bounds = text_bytes(texts)
        hashes, places = find_words(data, bounds, _CODES)
        ends = np.searchsorted(places, bounds)
        evidence = np.zeros(len(texts))
        if len(hashes) and len(keys):
            _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
            starts, piece = _word_pieces(data, bounds, places[first])
            prefixes = prefix_hashes(data, bounds, starts, LONGEST_PREFIX, _CODES)
            at = np.minimum(np.searchsorted(keys, prefixes), len(keys) - 1)
            worth = np.where(keys[at] == prefixes, steps[at], 0).sum(axis=1)
            telling = np.bincount(piece, np.where(worth >= TELLING, worth, 0), len(first))[word]
            total = np.concatenate([[0.0], np.cumsum(telling)])
            evidence = (total[ends[1:]] - total[ends[:-1]]) / np.sqrt(np.maximum(np.diff(ends), 1))
        return evidence

    def score(texts: pa.Array) -> pa.Array:
        evidence = np.concatenate([np.zeros(0), *(evidence_of(part) for part in parts(texts, texts))])
        return pa.array(1 / (1 + np.exp(-STEEPNESS * (evidence - EVEN))))

    return F.arrow_udf(score, "double")


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the documents that have a label; one that is ever labelled toxic is toxic."""
    marks = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("label_id")).agg(F.max("toxic").alias("toxic")).checkpoint()
    return docs.select("doc_id", "text").join(lookup(marks), F.col("doc_id") == F.col("label_id")).select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scorer(spark: SparkSession, data_dir: str):
    """A scorer learned from the labelled `documents` that are not held out."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    return scorer(spark, fit(labelled(docs.where(~held_out(F.col("doc_id"))), labels)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every text of `documents`, and whether it is at least 0.7."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    score = document_scorer(spark, data_dir)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
