import random
import re
from collections import defaultdict

from starwright.llm.quality import judged, passing
from tests.llm.corpus import corpus, frame, words


def brute_force(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(w) - 7):
        places[tuple(w[i:i + 8])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_counts_equal_brute_force(spark):
    texts = corpus() + ["a b\na b\n\n a b", "x#y $ % <b> | * &", " ".join(["a b c d e f g h i"] * 4), "n\n" * 40]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in judged(frame(spark, texts)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group_and_keep_clean_documents(spark):
    rng = random.Random(3)
    clean = [" ".join(words(rng, 60)) for _ in range(200)]
    noisy = [" ".join(w + "###" for w in words(rng, 60)) for _ in range(8)]
    rows = {r.doc_id: r.kept for r in judged(frame(spark, clean + noisy)).collect()}
    assert all(rows[i] for i in range(200)) and not any(rows[i] for i in range(200, 208))
    # A source of tables, where every text has as many marks, is normal by its own measure.
    tables = frame(spark, [" | ".join(words(rng, 60)) for _ in range(150)]).selectExpr(
        "doc_id", "text", "'en' as lang", "'tables' as source")
    assert passing(tables).count() == 150
    assert judged(tables.where("false")).count() == 0
