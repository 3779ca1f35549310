"""Whole jobs and pipeline stages over a small data folder made up for the tests, against plain Python."""

import collections
import random

import pytest

import corpus_pipeline
from claimscope.llm import chat, decontamination, sharding
from tests.llm.test_documents import WORD, groups_by_hand, prose

# A made-up word stands for an insult.
INSULT = " grumblefoo grumblefoos" * 3


def runs(text, k):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def leaks_by_hand(docs, items):
    found = set()
    for item_id, item in items:
        wanted = runs(item, max(1, min(5, len(WORD.findall(item or "")))))
        for doc_id, text in docs:
            shared = len(wanted & runs(text, len(next(iter(wanted)))) if wanted else ())
            if wanted and 100 * shared >= 80 * len(wanted):
                found.add((doc_id, item_id, len(wanted), shared))
    return found


@pytest.fixture(scope="module")
def items():
    return [(i, prose(900 + i, n)) for i, n in enumerate([3, 5, 6, 12, 20, 35, 60, 80])] + [(8, None), (9, " ")]


@pytest.fixture(scope="module")
def docs(items):
    r = random.Random(12)
    texts = [prose(i, r.randrange(20, 200)) + (INSULT if i % 6 == 0 else "") for i in range(120)]
    texts += [f"{prose(i, 90)}\n{text.upper() if i % 2 else text} {prose(i + 50, 90)}" for i, text in items if text]
    texts += [" ".join(items[6][1].split()[:n]) for n in (40, 52, 59)]
    texts += [*texts[1:5], texts[7] + " end", None, "", " \n"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def folder(spark, scratch_dir, docs, items):
    path = f"{scratch_dir}/corpus"
    rows = [(i, t, ["en", "de", None][i % 3], ["web", "books", None][i % 3], len(t or "")) for i, t in docs]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(INSULT in (t or ""))) for i, t in docs if i % 5], "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id int, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("block_shingles", [decontamination.BLOCK_SHINGLES, 60])
def test_benchmark_leaks_equal_a_search_of_every_pair(spark, folder, docs, items, monkeypatch, block_shingles):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block_shingles)
    found = decontamination.benchmark_leaks(spark, folder).collect()
    expected = leaks_by_hand(docs, items)
    assert len(found) == len(expected) >= 10
    assert {(r.doc_id, r.item_id, r.item_shingles, r.shared_shingles) for r in found} == expected
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _ in docs} - {leak[0] for leak in expected})


def test_toxic_documents_go_and_all_others_stay(spark, folder, docs):
    read = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, read, folder)
    assert kept.columns == read.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in docs if INSULT not in (t or "")]


def test_shards_of_documents_hold_equal_bytes(spark, folder, docs):
    shards = collections.defaultdict(list)
    for r in sharding.document_shards(spark, folder).collect():
        assert r["size"] == len((docs[r.doc_id][1] or "").encode()) + 1
        shards[r.shard].append((r.slot, r["size"]))
    assert sorted(shards) == list(range(16)) and sum(map(len, shards.values())) == len(docs)
    sizes = [len((t or "").encode()) + 1 for _, t in docs]
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert all(abs(sum(size for _, size in rows) - sum(sizes) / 16) <= max(sizes) for rows in shards.values())


def test_pipeline_applies_every_stage(spark, folder, docs, items):
    placed = corpus_pipeline.run(spark, folder).collect()
    clean = [(i, t) for i, t in docs if INSULT not in (t or "")]
    first = [clean[i] for i, _, _, leads in groups_by_hand([t for _, t in clean], 5, 80) if leads]
    leaking = {leak[0] for leak in leaks_by_hand(first, items)}
    possible = {i for i, _ in first} - leaking
    taken = collections.Counter(r.doc_id for r in placed)
    assert set(taken) <= possible and max(taken.values()) <= 2
    # The mix takes 150% of all words, so few documents are left out.
    assert len(taken) > 0.7 * len(possible)
    assert len({(r.shard, r.slot) for r in placed}) == len(placed)


def test_chat_examples_equal_a_comparison_of_every_pair(spark, scratch_dir):
    # Chat turns made up for the test.
    r = random.Random(3)
    logs = {c: [("user" if t % 2 == 0 else "assistant", r.choice("ab")) for t in range(r.randrange(1, 7))] for c in range(80)}
    rows = [(c, t, role, text) for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").write.parquet(f"{scratch_dir}/chats/conversations.parquet")
    longer = lambda c, o: logs[o][: len(logs[c])] == logs[c] and (len(logs[o]) > len(logs[c]) or o < c)
    expected = {
        c: "".join(chat.TURN_TEMPLATE % turn for turn in turns) for c, turns in logs.items() if not any(longer(c, o) for o in logs if o != c)
    }
    assert {x.conv_id: x.text for x in chat.chat_examples(spark, f"{scratch_dir}/chats").collect()} == expected
