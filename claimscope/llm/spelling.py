"""Spelling variants in a corpus: words one edit apart, each led to the form that prevails.

The vocabulary is an acceptor, an automaton that reads its words and no others,
brought to its fewest states. Composed with a transducer that changes one
character, and with the acceptor again, it reads exactly the pairs of words one
edit apart.

No task needs the whole vocabulary: an edit leaves one half of a word as it is.
So words meet by their first half, which leads the acceptor to the same initial
state, and again, read backwards, by their last half. Each such partition
composes the acceptors of what follows its initial state.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import parts

RUNS = re.compile("[A-Za-z\\u00C0-\\u00FF]+")
#: A-Z to a-z and nothing else.
FOLD = {upper: upper + 32 for upper in range(65, 91)}
#: Different words that a task counts before it passes the counts on.
COUNTED_TOGETHER = 1 << 19
#: Forms are followed 2 ** ROUNDS steps. Every step multiplies n by at least 5, so no count allows more.
ROUNDS = 5


def _count_runs(least_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= least_length}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for part in parts(batch, batch.column(0)):
                for text in part.column(0).to_pylist():
                    counts.update(RUNS.findall((text or "").translate(FOLD)))
                if len(counts) >= COUNTED_TOGETHER:
                    yield passed_on()
        yield passed_on()

    return count


def vocabulary(texts: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of the words in a column of texts, that is runs of Latin letters with A-Z folded to a-z.

    Words of fewer than `least_length` characters, or with fewer than
    `least_count` occurrences in all texts, are left out.
    """
    counted = texts.mapInArrow(_count_runs(least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """The automaton with the fewest states that reads exactly the given words, which come sorted.

    State 0 accepts and leads nowhere. `steps` holds each state's next state by character.
    """

    def __init__(self, words: Iterable[str]):
        self.steps: list[dict[str, int]] = [{}]
        self.accepts = [True]
        self._known: dict[tuple, int] = {(True,): 0}
        # Steps of the states along the last word that may still grow.
        path: list[list] = [[False, {}]]
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._settle(path, last, shared)
            path += [[False, {}] for _ in range(len(word) - shared)]
            path[-1][0] = True
            last = word
        self._settle(path, last, 0)
        self.initial = self._state(*path[0])

    def _state(self, accepts: bool, steps: dict[str, int]) -> int:
        key = (accepts, *steps.items())
        if key not in self._known:
            self._known[key] = len(self.steps)
            self.steps.append(steps)
            self.accepts.append(accepts)
        return self._known[key]

    def _settle(self, path: list[list], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1][word[len(path) - 1]] = state

    def common(self, a: int, b: int) -> list[str]:
        """What both states read to the end."""
        found, waiting = [], [("", a, b)]
        while waiting:
            read, a, b = waiting.pop()
            if self.accepts[a] and self.accepts[b]:
                found.append(read)
            here, there = self.steps[a], self.steps[b]
            waiting += [(read + char, here[char], there[char]) for char in here.keys() & there.keys()]
        return found

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words one edit apart, some of them twice: the composition with the one-edit transducer.

        Before the edit both sides are in the same state, after it they read the same.
        """
        common = functools.cache(self.common)
        waiting = [("", self.initial)]
        while waiting:
            read, state = waiting.pop()
            steps = sorted(self.steps[state].items())
            for i, (char, after) in enumerate(steps):
                waiting.append((read + char, after))
                # One character more on one side.
                for rest in common(after, state):
                    yield read + char + rest, read + rest
                for other, other_after in steps[:i]:
                    for rest in common(after, other_after):
                        yield read + char + rest, read + other + rest


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart within each partition of sorted (half, backwards, length, rest) rows."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    left, right = [], []
    for (half, backwards, _), group in groupby(rows, key=itemgetter(0, 1, 2)):
        rests = [row[3] for row in group]
        if len(rests) == 1:
            continue
        for pair in Acceptor(sorted(rests)).one_edit_pairs():
            a, b = (half + rest for rest in pair)
            left.append(a[::-1] if backwards else a)
            right.append(b[::-1] if backwards else b)
        if len(left) >= 10_000:
            yield pa.RecordBatch.from_pydict({"word": left, "near": right})
            left, right = [], []
    yield pa.RecordBatch.from_pydict({"word": pa.array(left, pa.string()), "near": pa.array(right, pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): each two different words that one inserted, deleted or replaced character separates, both ways round."""
    length = F.length("word")
    # A word meets those of its own length and one longer, and those one shorter, by the halves of the shorter word.
    meetings = words.select(
        "word", F.explode(F.array(*(
            F.struct(F.lit(backwards).alias("backwards"), (length - less).alias("length")) for backwards in (False, True) for less in (0, 1)
        ))).alias("m"),
    ).select("word", "m.*")
    size = F.when(F.col("backwards"), F.col("length") - F.floor(F.col("length") / 2)).otherwise(F.floor(F.col("length") / 2)).cast("int")
    read = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    halves = meetings.select(read.alias("read"), size.alias("size"), "backwards", "length").select(
        F.substring("read", F.lit(1), F.col("size")).alias("half"), "backwards", "length",
        F.substring("read", F.col("size") + 1, F.length("read")).alias("rest"),
    )
    pairs = (
        halves.repartition("half", "backwards", "length").sortWithinPartitions("half", "backwards", "length")
        .mapInArrow(_compose, "a string, b string")
    )
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return pairs.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows of (word, form): the last form that following forms leads to."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(ROUNDS):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")).checkpoint()
        links = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return links


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of a vocabulary (word, n) of different words.

    A word's form is the most frequent word one edit away, the first in
    code-point order among equals, if it occurs at least `times` times as often;
    else null. root is where following forms ends, the word itself if it has
    none; n_near counts the words one edit away. An empty vocabulary gives no rows.
    """
    words = words.where("word is not null").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    prevails = -F.col("best.rank") >= times * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(prevails, F.col("best.near")).alias("form"), F.when(prevails, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
