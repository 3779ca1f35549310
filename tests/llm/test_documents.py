"""Corpus operators against brute force on small rows made up for the tests."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from claimscope.llm import chat, decontamination, licenses, mixing, quality, sharding, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string"


def frame(spark, texts, sources=("a", "b", None)):
    """Documents with the given texts, and columns named like those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, sources[i % len(sources)], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice("the of and to in is river stone cloud paper light house green walk under over seven night".split()) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (5, 60, 110)]
    far = " ".join(w if i % 7 else "other" for i, w in enumerate(base.split()))
    return [base, *near, far, base, base.upper(), None, "", " \n ", "two words", "Two  words", "one", prose(2, 3000), prose(3, 80), prose(3, 80) + " end"]


def groups_by_hand(texts, k, percent):
    fold = {i: i + 32 for i in range(65, 91)}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(fold))
        sets.append({tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_hilbert_curve_visits_neighbouring_cells(spark):
    cells = spark.range(512).select(*(F.expr(f"cast(pmod(shiftright(id, {3 * i}), 8) as int)").alias(f"c{i}") for i in range(3)))
    path = cells.withColumn("at", sharding.hilbert_index([F.col(f"c{i}") for i in range(3)], 3)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 20)
    texts = [prose(i, 5 + i % 40) if i % 11 else None for i in range(400)]
    placed = sharding.shard_documents(frame(spark, texts), 5).collect()
    assert len(placed) == 400
    size = lambda r: len(r.text or "") + 1
    totals = collections.Counter()
    slots = collections.defaultdict(list)
    for r in placed:
        totals[r.shard] += size(r)
        slots[r.shard].append(r.slot)
    largest = max(map(size, placed))
    assert all(abs(t - sum(totals.values()) / 5) <= largest for t in totals.values()) and len(totals) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_files_can_be_skipped_by_their_statistics(spark, scratch_dir):
    docs = frame(spark, [prose(i, 20) for i in range(300)], sources=[f"s{i}" for i in range(10)])
    sharding.write_shards(sharding.hilbert_shards(docs, ["source", "n_chars"], F.lit(1), 10, ["doc_id"]), f"{scratch_dir}/shards")
    ranges = spark.read.parquet(f"{scratch_dir}/shards").groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert len(ranges) == 10 and sum(r.n for r in ranges) < 60


def test_mix_meets_targets_and_repeats(spark):
    texts = [prose(i, 1 + i % 30) for i in range(600)] + [None, ""]
    sources = ["big"] * 7 + ["mid", "small", None]
    docs = frame(spark, texts, sources)
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")).cast("long")
    run = lambda: mixing.mix(docs, "source", size, F.lit(0.5), ["doc_id"]).select("*", "row.source").orderBy("row.doc_id").collect()
    mixed = run()
    assert mixed == run()
    total, taken, target, own = 0, collections.Counter(), {}, {}
    for r in mixed:
        assert 0 <= r["times"] <= 2
        total += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]], own[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(target[s] <= 2 * own[s] + 1e-6 and abs(taken[s] - target[s]) <= 30 for s in target)
    # Weights 3, 1, 2, 3 for big, mid, small, null: all but big reach twice their size.
    assert all(target[s] == pytest.approx(2 * own[s]) for s in ("mid", "small", None))


def test_benchmark_items_inside_long_documents(spark):
    item = prose(50, 40)
    edited = " ".join(w if i != 20 else "edit" for i, w in enumerate(item.split()))
    half = " ".join(item.split()[:20])
    docs = frame(spark, [prose(51, 4000) + " " + item.upper() + "\n" + prose(52, 10), edited, half, None, "", "a b", prose(53, 500)])
    items = spark.createDataFrame([(7, item), (7, item), (8, "a b"), (9, None), (10, prose(54, 9))], "item_id int, text string")
    [search] = decontamination.item_searches(items, "item_id", "text")
    found = docs.select("doc_id", search(F.col("text")).alias("items")).orderBy("doc_id").collect()
    assert [[h["item"] for h in r["items"]] for r in found] == [[7, 7], [7, 7], [], [], [], [8], []]
    assert found[1]["items"][0]["shared"] == 31


def test_short_benchmark_items_equal_a_search_word_by_word(spark):
    r = random.Random(8)
    words = lambda n: " ".join(r.choice("abcd") for _ in range(n))
    texts = [words(r.randrange(30)) for _ in range(60)]
    items = list(enumerate(words(1 + i % 10) for i in range(60)))
    [search] = decontamination.item_searches(spark.createDataFrame(items, "item_id int, text string"), "item_id", "text")
    found = frame(spark, texts).select("doc_id", search(F.col("text"))["item"].alias("items")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        expected = []
        for i, item in items:
            k = min(5, len(item.split()))
            runs = lambda t: {tuple(t.split()[j : j + k]) for j in range(len(t.split()) - k + 1)}
            if 100 * len(runs(item) & runs(text)) >= 80 * len(runs(item)):
                expected.append(i)
        assert sorted(row["items"]) == expected


@pytest.mark.parametrize("n", range(1, 200))
def test_sketch_holds_one_more_than_an_item_may_miss(n):
    assert decontamination.sketch_size(n, 80) >= min(n, n * 20 // 100 + 1)


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults.
    r = random.Random(4)
    text = lambda bad: " ".join([prose(r.random(), 60), *(["grumblefoo" + r.choice(["", "s", "ish"])] * 3 if bad else []), prose(r.random(), 30)])
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    learned = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    score = toxicity.scorer(spark, toxicity.fit(learned))
    tested = spark.createDataFrame([*rows[300:], (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    assert all((r.score >= 0.7) == (r.toxic == 1) and 0 <= r.score <= 1 for r in tested.withColumn("score", score("text")).collect())


def test_words_of_one_toxic_text_and_its_copies_do_not_count(spark):
    # Made-up words stand for insults; "zeppelin" is a harmless word that one toxic text repeats.
    toxic = [prose(i, 60) + " grumblefoo" * 3 for i in range(12)]
    toxic += [toxic[0] + " zeppelin zeppelin"] * 4
    rows = [*((t, 1) for t in toxic), *((prose(100 + i, 60), 0) for i in range(60))]
    score = toxicity.scorer(spark, toxicity.fit(spark.createDataFrame(rows, "text string, toxic int")))
    hidden = [prose(301, 30) + f" {before}grumblefoo{after}" for before, after in (("", ""), ("?!" * 9, "!"), ("www.river/", "/x"), ("é" * 10, ""))]
    tested = frame(spark, [prose(300, 30) + " zeppelin", *hidden])
    assert [r.score >= 0.7 for r in tested.select("doc_id", score("text").alias("score")).orderBy("doc_id").collect()] == [False] + [True] * 4


def test_word_beginnings_of_three_toxic_texts_are_counted_exactly(spark):
    r = random.Random(6)
    toxic = [" ".join(f"{r.randrange(10**6):06d}" if r.random() < 0.2 else f"w{r.randrange(4000)}" for _ in range(60)) for _ in range(300)]
    held = collections.Counter(start for text in toxic for start in {w[:n] for w in text.split() for n in range(1, len(w) + 1)})
    rows = [(t, 1) for t in toxic + toxic[:50] * 2] + [(prose(i, 20), 0) for i in range(20)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int").repartition(7))
    assert sum(n == 3 for n in held.values()) > 1000
    assert model.count() == sum(n >= 3 for n in held.values())


def test_license_notices(spark):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    docs = frame(spark, [prose(1, 300) + "\n" + mit + "\n" + prose(2, 90), gpl.replace(",", "").upper(), "Released under", None, "", prose(3, 50), mit + " " + gpl])
    found = docs.select("doc_id", licenses.license_finder(spark)(F.col("text"))["license"].alias("names")).orderBy("doc_id").collect()
    assert [sorted(r.names) for r in found] == [["MIT"], ["GPL-3.0"], [], [], [], [], ["GPL-3.0", "MIT"]]


def test_license_texts_and_short_notices_inside_documents(spark):
    inside = lambda text: prose(1, 203) + "\n" + text + "\n" + prose(2, 90)
    bsd3 = licenses.TEXTS["BSD-3-Clause"][0]
    cases = [
        (inside("All rights reserved."), ["LicenseRef-All-Rights-Reserved"]),
        ("All rights", []),
        *((inside(text), [name]) for name, texts in licenses.TEXTS.items() for text in texts),
        (inside(bsd3.replace("the copyright holder nor", "Example University nor")), ["BSD-3-Clause"]),
        (inside(bsd3) + licenses.TEXTS["BSD-2-Clause"][0], ["BSD-2-Clause", "BSD-3-Clause"]),
        (inside(licenses.NOTICES["LicenseRef-BSD"]), ["LicenseRef-BSD"]),
    ]
    found = frame(spark, [text for text, _ in cases]).select("doc_id", licenses.license_finder(spark)(F.col("text"))["license"].alias("names"))
    assert [sorted(r.names) for r in found.orderBy("doc_id").collect()] == [names for _, names in cases]


def test_quality_counts_equal_plain_python(spark, texts):
    rows = [*texts, "a b c a b c a b", "x\nx\n \n \nx y\nx y", "a#b $c\n%%% d", "z " * 70, "é è à é è à"]
    for r in quality.judge(frame(spark, rows)).collect():
        text = rows[r.doc_id] or ""
        words = WORD.findall(text)
        seen = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.counts.n_words, r.counts.word_chars, r.counts.n_symbols, r.counts.n_dup_lines, r.counts.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )


def test_quality_rejects_what_is_unlike_its_language(spark):
    r = random.Random(9)
    clean = [" ".join(r.choice(["the", "of", "and", "to", "in", "house", "river", "walking", "green"]) for _ in range(80)) for _ in range(40)]
    junk = " ".join(f"{w}%%%" for w in prose(5, 80).split())
    texts = [*clean, junk, *(c.upper() for c in clean)]
    judged = quality.judge(frame(spark, texts)).orderBy("doc_id").collect()
    assert [j.is_typical for j in judged] == [True] * 40 + [False] + [True] * 40
    other = frame(spark, [junk, *clean]).withColumn("lang", F.when(F.col("doc_id") == 0, "ru").otherwise(F.col("lang")))
    assert quality.judge(other).where("doc_id = 0").first().is_typical


def test_only_maximal_conversations_stay(spark):
    # Chat turns made up for the test.
    logs = {1: ["hi", "hello", "bye"], 2: ["hi"], 3: ["hi", "hello"], 4: ["hi", "hello", "bye"], 5: ["hello", "hi"], 6: ["hi", None], 7: ["hi", "hello", "other"]}
    rows = [(c, t * 2, "user" if t % 2 == 0 else "assistant", text, "z") for c, texts in logs.items() for t, text in enumerate(texts)]
    found = chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefix string")).orderBy("conv_id").collect()
    assert [(r.conv_id, r.n_turns) for r in found] == [(1, 3), (5, 2), (6, 2), (7, 3)]
    assert found[1].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 17 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys.where("listed").select("key"), keys.select("key"), bits_per_key=3)
    assert len(levels) > 2
    probe = url_filter._membership(spark.sparkContext.broadcast(levels))(F.array(url_filter._hashes(F.col("key"))))
    assert keys.where(probe[0] != F.col("listed")).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://example.com/de/x://y": ("example.com", "/de/x://y", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "h", 1) for u in cases], "url string, host string, verdict int")
    found = url_filter.apply_rules(rows, "url").collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
