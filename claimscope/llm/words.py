"""Words and word shingles of whole texts, as columns and as vectors of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The hash functions fold A-Z to a-z and nothing
else. They take Arrow string arrays and work on the UTF-8 bytes of all texts
of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
#: Bytes hashed at a time; a longer text is cut between two of its words.
PIECE_BYTES = 1 << 20
#: Text that is worked on together.
PART_BYTES = 8 << 20

_U = np.uint64


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")).cast("long")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _byte_codes() -> np.ndarray:
    codes = mix64(np.arange(1, 257, dtype=_U))
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


#: A number for each byte value; 0 separates words.
WORD_CODES = _byte_codes()
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    size = max(PIECE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[size] = tuple(tables)
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def parts(rows: pa.RecordBatch | pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """The rows in slices with about PART_BYTES of text each, so that work on a slice needs little memory."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PART_BYTES)) - 1)
        yield rows.slice(at, end - at)
        at = end


def _pieces(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end between two words or two texts."""
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        if stop < end:
            text_end = int(bounds[np.searchsorted(bounds, stop, side="right") - 1])
            if text_end > at:
                stop = text_end
            else:
                text_end = int(bounds[np.searchsorted(bounds, stop, side="right")])
                gaps = np.flatnonzero(codes[data[at:stop]] == 0)
                if len(gaps):
                    stop = at + int(gaps[-1]) + 1
                else:
                    gaps = np.flatnonzero(codes[data[stop:text_end]] == 0)
                    stop = stop + int(gaps[0]) + 1 if len(gaps) else text_end
        yield at, stop
        at = stop


def find_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray = WORD_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, and the place of its first byte."""
    hashes, places = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
    for at, stop in _pieces(data, bounds, codes):
        letters = codes[data[at:stop]]
        filled = letters != 0
        begins = filled.copy()
        begins[1:] &= ~filled[:-1]
        first, last = np.searchsorted(bounds, [at, stop])
        edges = bounds[first:last] - at
        begins[edges] = filled[edges]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _power_tables(len(letters))
            hashes.append(mix64(np.add.reduceat(letters * up[: len(letters)], starts) * down[starts]))
            places.append(starts + at)
    return np.concatenate(hashes), np.concatenate(places)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, and for each text where its words begin and end."""
    data, bounds = text_bytes(texts)
    hashes, places = find_words(data, bounds)
    return hashes, np.searchsorted(places, bounds)


def prefix_hashes(data: np.ndarray, bounds: np.ndarray, places: np.ndarray, longest: int, codes: np.ndarray = WORD_CODES) -> np.ndarray:
    """For each word its first 1, 2, ... `longest` bytes as hashes, one row per word; 0 beyond its end."""
    at = places[:, None] + np.arange(longest)
    inside = at < bounds[np.searchsorted(bounds, places, side="right")][:, None]
    letters = np.where(inside, codes[data[np.minimum(at, len(data) - 1)]], _U(0))
    inside = np.logical_and.accumulate(letters != 0, axis=1)
    return np.where(inside, mix64(np.cumsum(letters * _power_tables(longest)[0][:longest], axis=1)), _U(0))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of k words of each text, repeats included, and where each text's begin and end.

    A text of fewer than k words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    n = np.diff(bounds)
    sizes = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], sizes)
    factors = mix64(np.arange(1, k + 1, dtype=_U) << _U(32)) | _U(1)
    padded = np.concatenate([words, np.zeros(k, _U)])
    out = np.zeros(len(at), _U)
    for j in range(k):
        out += padded[at + j] * factors[j]
    short = np.flatnonzero((n > 0) & (n < k))
    if len(short):
        whole = np.zeros(len(short), _U)
        for j in range(k - 1):
            whole += np.where(j < n[short], padded[bounds[short] + j] * factors[j], _U(0))
        out[ends[short]] = whole
    return mix64(out), ends
