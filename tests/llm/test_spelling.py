"""Near words and their roots against brute force."""

import random
import re
from collections import Counter

import pytest

from starwright.llm import spelling
from starwright.llm.spelling import spelling_forms
from tests.llm.corpus import ODD_TEXTS, frame


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_letters=5, min_count=3):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= min_letters and c >= min_count}
    others = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(others[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("part", [spelling.PART, 10])
def test_forms_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    rng = random.Random(4)
    stems = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Ünder", "ünder", "x" * 300]
    texts = []
    for _ in range(500):
        word = stems[min(int(rng.expovariate(0.08)), len(stems) - 1)]
        at = rng.randrange(len(word))
        texts.append(rng.choice([word, word.upper(), word[:at] + rng.choice("abé") + word[at + 1:], word[:at] + word[at + 1:],
                                 word[:at] + rng.choice("abz") + word[at:]]) + rng.choice([" ", "-", "1"]) + word)
    texts += ["chainaaa " * 12, "chainaab " * 6, "chainabb " * 3, ("y" * 40_000 + " ") * 3] + ODD_TEXTS
    found = [tuple(r) for r in spelling_forms(frame(spark, texts)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts)
    assert ("chainabb", "chainaab", "chainaaa", 3, 1, 6) in found


def test_no_words(spark):
    assert spelling_forms(frame(spark, [None, "", "a b c", "1234567"])).count() == 0
    assert spelling_forms(frame(spark, ["a"]).where("false")).count() == 0
