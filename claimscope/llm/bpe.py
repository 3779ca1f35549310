"""Byte-pair encoding of whole texts by backtracking, and decoding by an offset table.

The merges of a word leave the one row of tokens in which every two neighbours
are compatible: no merge across their border would have come before the merges
that made them. So a word is not merged step by step. An Aho-Corasick automaton
finds the longest token at every place; the encoder takes it, checks it against
the token before, falls back on the next shorter one, and steps back where none
fits. It never visits a place twice, so its time grows with the word's length.

The vocabulary is a tokenizer file with end-of-word tokens: texts are brought
to NFC and lower case, white space is dropped, and letters, digits and other
characters are encoded apart.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The parts of a normalized text that are encoded apart; what lies between them is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same in lower-case text without characters above U+00FF.
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\\x09-\\x0D\\x20\x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
#: Encoded pieces that a Python process remembers; then it starts afresh.
REMEMBERED = 1 << 19
_NEVER = 1 << 62


class Codec(dict):
    """Encoder and decoder of one vocabulary; as a dict it remembers the packed ids of pieces."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"]
        # Printable Latin-1 bytes stand for themselves in the file, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        # A word is a string of its bytes, with 256 added to the last one.
        self.contents = {vocab[c]: chr(b) for b, c in letters.items()} | {vocab[c + suffix]: chr(b + 256) for b, c in letters.items()}
        self.sides, self.merged = {}, {}
        for pair in merges:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token, a, b = vocab[left + right], vocab[left], vocab[right]
            self.contents[token] = self.contents[a] + self.contents[b]
            self.sides[token] = (a, b, len(self.merged))
            self.merged[a, b] = len(self.merged)
        self.sizes = [len(self.contents[token]) for token in range(len(self.contents))]
        self.automaton = ahocorasick.Automaton()
        for token, content in self.contents.items():
            self.automaton.add_word(content, token)
        self.automaton.make_automaton()
        tokens = {content: token for token, content in self.contents.items()}
        # For each token the longest shorter one that begins it.
        contents = (self.contents[token] for token in range(len(tokens)))
        self.shorter = [next((tokens[c[:n]] for n in range(len(c) - 1, 0, -1) if c[:n] in tokens), None) for c in contents]
        self.compatible = functools.lru_cache(REMEMBERED)(self._compatible)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        written = {token: text for text, token in (vocab | self.special).items()}
        table = [(written.get(i, "") + " ").encode() for i in range(max(written) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])])
        self.written = np.frombuffer(b"".join(table), np.uint8)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours apart.

        While they are merged, ever smaller tokens lie at their border, each
        until the merge that takes it in. Equal merges are done from left to right.
        """
        a, a_ends = left, _NEVER
        while True:
            b, b_ends = right, _NEVER
            while True:
                if (merge := self.merged.get((a, b))) is not None and merge < a_ends and merge <= b_ends:
                    return False
                if b not in self.sides:
                    break
                b, _, b_ends = self.sides[b]
            if a not in self.sides:
                return True
            _, a, a_ends = self.sides[a]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a string of bytes whose last one is raised by 256."""
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        # By the place after the token's last character less its size, so that the last one found is the longest.
        longest = {end - sizes[token]: token for end, token in self.automaton.iter(word)}
        size = len(word)
        token, at = longest[-1], sizes[longest[-1]]
        if at == size:
            return [token]
        taken, dead = [token], set()
        last, token = token, longest[at - 1]
        while True:
            while token is not None and (not compatible(last, token) or at + sizes[token] in dead):
                token = shorter[token]
            if token is not None:
                taken.append(token)
                at += sizes[token]
                if at == size:
                    return taken
                last, token = token, longest[at - 1]
                continue
            # Nothing goes on from here; the token that led here gives way to a shorter one.
            dead.add(at)
            token = taken.pop()
            at -= sizes[token]
            token = shorter[token]
            if taken:
                last = taken[-1]
                continue
            # The first token has no neighbour to fit.
            while at + sizes[token] in dead:
                token = shorter[token]
            taken.append(token)
            at = sizes[token]
            last, token = token, longest[at - 1]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        ids = self.encode_word(data[:-1] + chr(ord(data[-1]) + 256))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = packed
        return packed

    def _encode_plain(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            pieces = LATIN_PIECES.findall(text.lower())
        except UnicodeEncodeError:
            # Lower case of each character by itself, so a final sigma is like any other.
            pieces = PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Special tokens written out in it are taken as such."""
        packed, at = [], 0
        for found in self.special_pattern.finditer(text):
            packed += [self._encode_plain(text[at : found.start()]), np.uint32(self.special[found.group()]).tobytes()]
            at = found.end()
        packed.append(self._encode_plain(text[at:]))
        return np.frombuffer(b"".join(packed), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as the vocabulary writes them."""
        starts = self.offsets[ids]
        sizes = self.offsets[np.asarray(ids, np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.written[at].tobytes()[:-1].decode("utf-8", "replace")


@functools.lru_cache(2)
def _codec(tokenizer_json: bytes) -> Codec:
    return Codec(tokenizer_json)


def codec_columns(spark: SparkSession, tokenizer_path: str):
    """Two functions on columns: from text to an array of token ids, and back to the tokens' text.

    A null text has no ids, and null or no ids give an empty text. Texts of any
    length are encoded whole. The tokenizer file is read here and sent to the
    executors; its size does not depend on the texts.
    """
    with open(tokenizer_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids = [codec.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, "<u4"), *ids]).view(np.int32)))

    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([codec.decode(row) for row in _rows(ids)], pa.string())

    return F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string")


def _rows(ids: pa.Array) -> Iterator[np.ndarray]:
    flat = ids.values.to_numpy(zero_copy_only=False)
    for start, end, filled in zip(ids.offsets.to_pylist(), ids.offsets.to_pylist()[1:], ids.is_valid().to_pylist()):
        yield flat[start : end if filled else start]


def ids_sha256(ids: Column) -> Column:
    """SHA-256 in hex digits of token ids, each as four bytes, lowest first."""
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in _rows(rows)], pa.string())

    return F.arrow_udf(digest, "string")(ids)


def round_trips(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text of `documents` encoded and decoded again: its number of tokens and digests of both results.

    The folder of the tokenizer file is by default the one that the environment
    variable TOKENIZER_DIR names.
    """
    encode, decode = codec_columns(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    encoded = docs.select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256(F.col("ids")).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
