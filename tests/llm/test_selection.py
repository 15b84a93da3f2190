"""Decontamination, mixing and sharding."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from starwright.llm import decontamination
from starwright.llm.decontamination import benchmark_matches, without_benchmark
from starwright.llm.mixing import mixed, mixture
from starwright.llm.sharding import sharded_documents
from tests.llm.corpus import ODD_TEXTS, corpus, frame, near_copy, words


def test_passages_are_found_and_clean_documents_left(spark):
    rng = random.Random(2)
    items = [words(rng, n, 10**6) for n in (14, 30, 30, 55)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, "too short"), (10, None)],
                                      "item_id long, text string")
    texts, expected = [], set()
    for i, item in enumerate(items):
        for tokens, leaks in ((item, True), ([t.upper() for t in item], True), (item[:len(item) // 2], False),
                              (item[:len(item) // 2] + ["edit"] + item[len(item) // 2 + 1:], len(item) == 55)):
            expected |= {(len(texts), i)} if leaks else set()
            texts.append(" ".join(words(rng, 40, 10**6) + tokens + words(rng, 25, 10**6)))
    expected |= {(len(texts), 0), (len(texts), 1)}
    texts.append(" ".join(items[0] + items[1]))
    docs = frame(spark, texts + ODD_TEXTS)
    found = benchmark_matches(docs, benchmark).collect()
    # An edit in the middle costs 5 shingles: 46 of 56 remain shared for 55 words, 21 of 31 for 30 words.
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.first_word == 40 for r in found if r.doc_id % 4 < 2 and r.doc_id < 16)
    left = without_benchmark(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - len({d for d, _ in expected})
    assert benchmark_matches(docs, benchmark.where("false")).count() == 0


def test_texts_shorter_than_the_passage_are_found(spark):
    item = words(random.Random(5), 55, 10**6)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [item[:-1], item[1:], item[:45], item[:44], item[:30], item[:3]]
    found = benchmark_matches(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    # 55 words have 51 shingles; 45 words have 41 of them, 44 words 40.
    assert {(r.doc_id, r.first_word, r.n_words, round(r.similarity * 51)) for r in found} == {
        (0, 0, 54, 50), (1, 0, 54, 50), (2, 0, 45, 41)}


def test_repeated_items_and_benchmark_size_change_no_verdict(spark, monkeypatch):
    rng = random.Random(6)
    item, other = words(rng, 55, 10**6), words(rng, 55, 10**6)
    related = item[:30] + words(rng, 25, 10**6)
    items = [item, item, item, other, related]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    edited = [t[:27] + ["edit"] + t[28:] for t in (item, other)]
    docs = frame(spark, [" ".join(words(rng, 20, 10**6) + t + words(rng, 20, 10**6)) for t in edited])
    whole = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_matches(docs, benchmark).collect()}
    # 26 of the item's 51 shingles are shared with the related one and weigh half: 38 in all. The edit takes
    # 3 of those and 2 others away, and adds 5 of average weight.
    changed = round((38 - 3.5) / (38 + 5 * 38 / 51), 9)
    assert whole == {(0, i, changed) for i in range(3)} | {(1, 3, round(46 / 56, 9))}
    monkeypatch.setattr(decontamination, "PART_WORDS", 60)
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_matches(docs, benchmark).collect()} == whole


def targets(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in full]
        share = {s: (total - sum(full.values())) * weights[s] / sum(weights[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return share | full
        full |= {s: 2 * sizes[s] for s in over}


def test_each_source_gives_its_target(spark):
    rng = random.Random(4)
    docs = frame(spark, [" ".join(words(rng, rng.randrange(5, 60))) for _ in range(900)] + ODD_TEXTS[:4])
    rows = mixed(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        s = source[r.doc_id]
        size[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken <= 2 * r["size"]
    assert target == pytest.approx(targets(size))
    assert all(abs(taken[s] - target[s]) <= 5 for s in size)
    assert sorted(mixed(docs.repartition(3)).collect()) == sorted(rows)
    copies = Counter(r.doc_id for r in mixture(docs).collect())
    assert copies == Counter({r.doc_id: r.repeats for r in rows if r.repeats})
    assert mixed(docs.where("false")).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = corpus(groups=30) + ["a very common text"] * 80
    rows = sharded_documents(frame(spark, texts), shards=7).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
        shards[text].add(r.shard)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(s) - 1 for s in shards.values()) <= 6  # a cut between two shards parts one group at most
    assert len(sharded_documents(frame(spark, ["a", "a", None]), shards=7).collect()) == 3
    assert sharded_documents(frame(spark, []), shards=7).count() == 0


def test_propagation_gathers_near_copies(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 60, 10**6)) for _ in range(400)]
    for _ in range(60):
        base = words(rng, 80, 10**6)
        texts += [" ".join(near_copy(rng, base, 1)) for _ in range(4)]
    docs = frame(spark, texts).coalesce(2)

    def parted(rounds):
        shard = {r.doc_id: r.shard for r in sharded_documents(docs, 8, rounds).collect()}
        assert max(Counter(shard.values()).values()) == min(Counter(shard.values()).values()) == 80
        return sum(len({shard[400 + 4 * g + i] for i in range(4)}) > 1 for g in range(60))

    assert parted(rounds=0) > 50
    assert parted(rounds=8) < 25  # quotas leave room for two documents a round, so some groups stay apart
