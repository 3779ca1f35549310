"""Quality rules: counts of junk signs, and how far a text's statistics are from those of its language.

Two histograms describe a text: the classes of its characters, and how many of
its words are common words of each language. The same histograms over all
documents of a language are the reference. A text passes if, for some language,
the Jensen-Shannon distance of both histograms to the reference is small.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.licenses import let
from claimscope.llm.words import SEPARATORS

#: Frequent function words, by language.
COMMON_WORDS = {
    "de": ["der", "die", "das", "und", "in", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "not", "he", "this", "are"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a", "par", "plus", "pas", "au"],
}
MIN_WORDS = 50
#: Largest distances to a reference, from 0 to 1, at which a text passes.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.26


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Sorting brings equal windows together and keeps their places.
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        same = lambda k, i, other: F.coalesce(F.get(k, i)["hash"] == F.get(k, other)["hash"], F.lit(False))
        repeated = let(placed, lambda k: F.filter(F.transform(k, lambda w, i: F.when(same(k, i, i - 1) | same(k, i, i + 1), w["place"])), lambda p: p.isNotNull()))
        return let(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(3)), F.lit(3)).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b
        ))

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))
    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(windows(w), count)))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `counts`, a struct of all that the rules look at; null counts as an empty text."""
    content = F.coalesce(text, F.lit(""))
    split = docs.withColumn("counts", F.array_remove(F.split(content, SEPARATORS), ""))
    words = F.col("counts")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = lambda listed: F.size(F.filter(words, lambda w: w.isin([f(c) for c in listed for f in (str.lower, str.capitalize, str.upper)])))
    fields = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "chars": F.length(content),
        "n_symbols": F.regexp_count(content, F.lit(r"[#*$%&|<>]")),
        "n_marks": F.regexp_count(content, F.lit(r"[.,;:!?]")),
        "n_digits": F.regexp_count(content, F.lit(r"[0-9]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_window_words(words),
        **{f"common_{lang}": common(listed) for lang, listed in COMMON_WORDS.items()},
    }
    return split.withColumn("counts", F.struct(*(value.cast("long").alias(name) for name, value in fields.items())))


def _histograms() -> dict[str, Column]:
    c = lambda name: F.col(f"counts.{name}")
    letters = c("word_chars") - c("n_symbols") - c("n_marks") - c("n_digits")
    common = [c(f"common_{lang}") for lang in COMMON_WORDS]
    rest = F.greatest(c("n_words") - reduce(F.greatest, common), F.lit(0))
    return {
        "characters": F.array(letters, c("chars") - c("word_chars"), c("n_marks"), c("n_digits"), c("n_symbols")),
        "words": F.array(*common, rest),
    }


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _shares(counts: Column) -> Column:
    """A histogram whose parts sum to 1; an empty one stays 0."""
    return let(counts, lambda x: let(F.greatest(_total(x), F.lit(1.0)), lambda n: F.transform(x, lambda v: v / n)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance, from 0 to 1, of two histograms whose parts sum to 1."""
    toward = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.sqrt(F.greatest(_total(F.zip_with(p, q, lambda x, y: (toward(x, y) + toward(y, x)) / 2)), F.lit(0.0)))


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """(id, counts, character_distance, word_distance, is_typical) for every row.

    The distances are those to the language whose references fit best; the
    references are taken over all rows, by their language column. Texts under 50
    words are too short to judge and typical, as are all texts if no row names a
    known language, and texts of a language without common words here. Common
    words also count with a first capital or in capitals. Null and empty texts
    have zero counts.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(language).alias("language"), F.col(text).alias("text"))
    counted = text_counts(named).drop("text").checkpoint()
    shares = {name: _shares(counts) for name, counts in _histograms().items()}
    known = counted.where(F.col("language").isin(list(COMMON_WORDS)) & (F.col("counts.n_words") >= MIN_WORDS))
    sums = (F.array(*(F.sum(counts[i]) for i in range(5))).alias(name) for name, counts in _histograms().items())
    references = [
        F.struct(*(F.array(*(F.lit(v / sum(r[name])) for v in r[name])).alias(name) for name in shares))
        for r in known.groupBy("language").agg(*sums).orderBy("language").collect()
    ]

    def distances(reference: Column) -> Column:
        apart = {name: jensen_shannon(F.col(name), reference[name]) for name in shares}
        return let(F.struct(*(v.alias(k) for k, v in apart.items())), lambda d: F.struct(
            F.greatest(d["characters"] / MAX_CHARACTER_DISTANCE, d["words"] / MAX_WORD_DISTANCE).alias("excess"), d.alias("apart")
        ))

    nothing = F.lit(None).cast("struct<excess:double,apart:struct<characters:double,words:double>>")
    best = F.array_min(F.transform(F.array(*references), distances)) if references else nothing
    judged = counted.withColumns(shares).withColumn("best", best)
    return judged.select(
        F.col("id").alias(id_column), "counts", F.col("best.apart.characters").alias("character_distance"), F.col("best.apart.words").alias("word_distance"),
        (
            (F.col("counts.n_words") < MIN_WORDS) | F.coalesce(F.col("best.excess") <= 1, F.lit(True))
            | F.coalesce(~F.col("language").isin(list(COMMON_WORDS)), F.lit(False))
        ).alias("is_typical"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every text of `documents`."""
    judged = judge(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *(f"counts.{name}" for name in names), failed.alias("base_failed"), (~failed & F.col("is_typical")).alias("kept"),
        "character_distance", "word_distance",
    )
