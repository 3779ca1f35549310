"""Byte-pair encoding, the conversation trie and spelling variants against plainer ways, on rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from claimscope.llm import bpe, prefix_trie, spelling

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(5)
    alphabets = ["ab", "aeinrst ", "oO!=-._ ", "aΣσßÉé日本語🙂👍🏽́ '0129\n\x1f ", ["'st", "'ll", "I've", "<|endoftext|>", "<|EndOfText|>", " ", "lower"]]
    made = ["".join(r.choice(a) for _ in range(r.randrange(60))) for a in alphabets for _ in range(60)]
    return [None, "", " \n", "a" * 5000, *made]


def test_encoding_and_decoding_equal_the_merging_tokenizer(spark, odd_texts):
    merging = Tokenizer.from_file(VOCABULARY)
    encode, decode = bpe.codec_columns(spark, VOCABULARY)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "n int, text string")
    coded = docs.select("n", encode("text").alias("ids")).select("n", "ids", decode("ids").alias("text"), bpe.ids_sha256("ids").alias("digest"))
    for row in coded.collect():
        ids = merging.encode(odd_texts[row.n] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == merging.decode(ids, skip_special_tokens=False)
        assert row.digest == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()


def test_no_ids_decode_to_an_empty_text(spark):
    decode = bpe.codec_columns(spark, VOCABULARY)[1]
    rows = spark.createDataFrame([(None,), ([],), ([320],)], "ids array<int>").select(decode("ids")).collect()
    assert [r[0] for r in rows] == ["", "", "a</w>"]


def trie_by_hand(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns) == depth))
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(i) for i, last in sorted(found) if last)
        rows.append((
            min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie_equals_all_beginnings_counted_by_hand(spark, partitions):
    r = random.Random(3)
    turns = [("user", "hello there"), ("user", "hello"), ("assistant", "well met  friend"), (None, "x y z"), ("", None)]
    made = [[r.choice(turns[: 2 + i % 4]) for _ in range(r.randrange(7))] for i in range(150)]
    snapshots = [made[0] + [turns[2]] * n for n in range(40)]
    conversations = list(enumerate([None, [], *made, *snapshots, *[made[1]] * 30]))
    frame = spark.createDataFrame(conversations, "conv_id int, turns array<struct<role string, text string>>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = [tuple(row) for row in prefix_trie.prefix_trie(frame).orderBy("conv_id", "depth").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == trie_by_hand(conversations)


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_all_pairs(spark):
    r = random.Random(4)
    words = {"".join(r.choice("abé") for _ in range(r.randrange(1, 8))) for _ in range(400)} | {"a" * n for n in (1500, 1501)}
    counts = {w: r.choice([1, 1, 2, 5, 10, 26, 130, 700]) for w in words}
    expected = {}
    near = defaultdict(list)
    for a, b in itertools.combinations(words, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {w: best for w in words if near[w] and counts[best := min(near[w], key=lambda x: (-counts[x], x))] >= 5 * counts[w]}
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        expected[w] = (forms.get(w), root, counts[w], len(near[w]), counts.get(forms.get(w)))
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {row.word: tuple(row)[1:] for row in found} == expected


def test_vocabulary_counts_folded_runs_of_whole_texts(spark, odd_texts):
    texts = [*odd_texts, "Garten GARTEN garten-Tür " * 3, "x" * 100_000 + " ÉTUDES études"]
    runs = Counter(re.sub("[A-Z]+", lambda m: m.group().lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = spelling.vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"), 4, 2)
    assert dict(map(tuple, found.collect())) == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 2}


def test_empty_tables_give_no_rows(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")).count() == 0
    assert spelling.variants(spelling.vocabulary(spark.createDataFrame([], "text string"))).count() == 0
