"""Small corpora that the tests make up, with odd rows."""

import random

ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "a b c d e", "a b c d e", "É é é ß", "x" * 5000, "w " * 3000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard_note string"


def words(rng, n, stock=400):
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


def near_copy(rng, tokens, edits):
    out = list(tokens)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**6)}"
    return out


def frame(spark, texts, start=0):
    """Documents with ids from ``start``, NULL languages and sources among them, and unrelated columns."""
    rows = [(start + i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "b"][i % 4], None, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def corpus(seed=1, groups=12):
    """Texts with exact copies, near copies of several distances, and a passage shared by many."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    texts = []
    for g in range(groups):
        base = words(rng, rng.choice([6, 12, 40, 120, 300]))
        texts += [" ".join(base)] * rng.choice([1, 2])
        texts += [" ".join(near_copy(rng, base, e)) for e in (1, 2, 3, 5)]
        texts.append(" ".join(words(rng, 30) + passage + words(rng, 30)))
    return texts + ODD_TEXTS
