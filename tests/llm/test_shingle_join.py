import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.llm.shingle_join import _hub_pairs, set_sizes, signature_rows, similar_components, without_near_copies
from tests.llm.corpus import corpus, frame, near_copy, words


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def brute_force(texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_equal_all_pairs(spark):
    texts = corpus()
    assert result(similar_components(frame(spark, texts))) == brute_force(texts)


def test_large_group_whose_members_are_linked_only_through_some(spark):
    rng = random.Random(5)
    base = words(rng, 80, 10**6)
    texts = [" ".join(near_copy(rng, base, rng.choice([1, 2, 3]))) for _ in range(150)]
    assert result(similar_components(frame(spark, texts))) == brute_force(texts)


def test_one_of_each_group_stays_and_empty_tables_work(spark):
    docs = frame(spark, ["a b c d e f", "A b c d e f", "other text of five words", None, None])
    left = without_near_copies(docs.union(docs.where("doc_id = 2")))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]
    assert similar_components(docs.where("false")).count() == 0


def test_sets_of_every_size_band_get_hubs(spark):
    rng = random.Random(12)
    texts = []
    for n in (24, 44, 84, 164):
        base = words(rng, n - 1, 10**6)
        texts += [" ".join(base + [f"end{i}"]) for i in range(8)]
    docs = frame(spark, texts)
    sizes = set_sizes(docs)
    groups = signature_rows(docs).withColumn("members", F.count("*").over(Window.partitionBy("signature"))).where("members > 1")
    found = _hub_pairs(groups, sizes).join(sizes, F.col("dst") == F.col("set_id"))
    assert {r.n_shingles for r in found.collect()} == {20, 40, 80, 160}
