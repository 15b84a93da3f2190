"""Toxic passages, personal data and repeated runs of lines."""

import hashlib
import random
import re
import time

from starwright.llm.personal_data import KINDS, personal_spans, span_digest
from starwright.llm.repeated_lines import repeated_run_lines, without_repeated_runs
from starwright.llm.toxicity import segments, toxicity_scores
from tests.llm.corpus import ODD_TEXTS, corpus, frame, words


def all_maximal_segments(values):
    """Repeatedly take the best segment and go on to its left and right."""
    best, span = 0.0, None
    for i in range(len(values)):
        total = 0.0
        for j in range(i, len(values)):
            total += values[j]
            if total > best + 1e-9:
                best, span = total, (i, j)
    if span is None:
        return []
    i, j = span
    right = [(a + j + 1, b + j + 1, s) for a, b, s in all_maximal_segments(values[j + 1:])]
    return all_maximal_segments(values[:i]) + [(i, j, best)] + right


def test_segments_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        values = [rng.choice([rng.uniform(0.5, 4), -1.0, -1.0]) for _ in range(rng.randrange(1, 25))]
        places = [i for i, v in enumerate(values) if v > 0]
        found = segments(places, [values[i] for i in places], 1.0)
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in all_maximal_segments(values)]


def test_toxicity_is_learned(spark):
    rng = random.Random(7)
    texts, toxic = [], []
    for i in range(400):
        tokens = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(60)]
        toxic.append(i % 3 == 0)
        if toxic[-1]:
            for at in rng.sample(range(60), 6):
                tokens[at] = rng.choice(["grumblesnort", "fizzlewit", "muckspout"])  # made-up insults for the test
        texts.append(" ".join(tokens))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 5], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity_scores(frame(spark, texts + ODD_TEXTS), labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows.values())
    assert sum((rows[i].score >= 0.5) == toxic[i] for i in range(0, 400, 5)) >= 78
    assert rows[400].score < 0.5
    assert {r.score for r in toxicity_scores(frame(spark, texts[:3]), labels.where("false")).collect()} == {0.0}


def test_insults_are_known_by_their_beginning(spark):
    rng = random.Random(8)
    texts = []
    for i in range(300):
        tokens = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
        if i % 3 == 0:  # a made-up insult with an ending that hardly repeats
            tokens[rng.randrange(60)] = "muckspo" + "".join(rng.choices("abcdefgh", k=4))
        texts.append(" ".join(tokens))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300) if i % 5], "doc_id long, toxic int")
    rows = toxicity_scores(frame(spark, texts), labels).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows if r.doc_id % 5 == 0) >= 58


# Patterns as stated in words: leftmost matches that do not overlap, then the checks.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or max(map(int, match.split("."))) <= 255, "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_the_patterns(spark):
    # Addresses, numbers and cards below are made up for the test.
    texts = ["a@b.c_x@d.e a@b@c.d @x.y", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255 1.2.3", "é😀 ann@b.co 😀 +1 (171) 555-0128",
             "4111 1111 1111 1111, 4111-1111-1111-1112 +49 (0)30 1234567 +1", "9" * 20_000, "a" * 50_000, "+1" + " " * 900,
             "1.2.3.4" * 40, "a@b.c"] + ODD_TEXTS
    for r in span_digest(personal_spans(frame(spark, texts))).collect():
        base = [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], texts[r.doc_id] or "") if valid(k, m[0])]
        joined = [":".join(map(str, b)) for b in base]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in KINDS] == [sum(b[0] == k for b in base) for k in KINDS]
        assert set(joined) <= set(r.spans.split(",")) | {""}


def test_a_long_text_full_of_matches_is_read_in_time_in_proportion(spark):
    # Numbers and addresses are made up for the test.
    text = "12 34, " * 140_000 + "ann@b.co " * 3_000 + "é 10.1.2.3"
    started = time.monotonic()
    row = span_digest(personal_spans(frame(spark, [text]))).first()
    assert time.monotonic() - started < 60
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (3_000, 1, 0, 0)
    assert row.spans.endswith(f"ip:{len(text) - 8}:{len(text)}")


def test_looser_forms_are_added_where_labelers_agree(spark):
    # Names and numbers are made up for the test.
    texts = [f"please call +1 ({200 + i}) 555-01{i % 90 + 10} today" for i in range(60)]
    texts += [f"order 4111 1111 1111 11{i % 90 + 10}x" for i in range(60)] + ["call (407) 555-0110 now"]
    rows = {r.doc_id: r.spans for r in span_digest(personal_spans(frame(spark, texts))).collect()}
    assert rows[120] == "phone:5:19"


def later_copies(texts, least):
    """Lines of every run of ``least`` words that repeats an earlier one, extended as far as both agree."""
    lines = [(i, n, x, len(x.encode().split())) for i, text in enumerate(texts)
             for n, x in enumerate((text or "").split("\n")) if x.encode().split()]
    gone = {i: set() for i in range(len(texts))}

    def agree(a, b, step):
        inside = min(a, b) + step >= 0 and max(a, b) + step < len(lines)
        return inside and all(lines[x + step][0] == lines[x][0] for x in (a, b)) and lines[a + step][2] == lines[b + step][2]

    for a in range(len(lines)):
        for b in range(a + 1, len(lines)):
            if lines[a][2] == lines[b][2] and not agree(a, b, -1):
                n = 0
                while agree(a + n, b + n, 1):
                    n += 1
                if sum(x[3] for x in lines[b:b + n + 1]) >= least:
                    gone[lines[b][0]] |= {x[1] for x in lines[b:b + n + 1]}
    return gone


def test_a_repeated_run_goes_to_its_end(spark):
    rng = random.Random(3)
    texts, expected = [], {}
    for sizes in ([60, 10, 10, 10], [10, 10, 10, 60], [30, 10, 30], [20, 20, 20, 5, 1], [1] * 70, [49]):
        run = [" ".join(words(rng, n, 10**9)) for n in sizes]
        expected |= {len(texts): [], len(texts) + 1: list(range(1, len(run) + 1)) if sum(sizes) >= 50 else []}
        texts += ["\n".join([f"before {len(texts)}"] + run + [f"after {len(texts)}"]), "\n".join([f"other {len(texts)}"] + run)]
    assert {r.doc_id: r.removed for r in repeated_run_lines(frame(spark, texts)).collect()} == expected


def test_later_copies_of_line_runs_go(spark):
    rng = random.Random(9)
    stock = [" ".join(words(rng, rng.randrange(1, 30))) for _ in range(40)]
    runs = [rng.sample(stock, 6) for _ in range(5)]
    texts = ["\n".join(rng.sample(stock, 3) + rng.choice(runs)[rng.randrange(3):] + ["", rng.choice(stock)]) for _ in range(60)]
    texts += corpus(groups=2)
    docs = frame(spark, texts)
    expected = later_copies(texts, 50)
    assert {r.doc_id: set(r.removed) for r in repeated_run_lines(docs).collect()} == expected
    cut = {r.doc_id: r.text for r in without_repeated_runs(docs).collect()}
    for i, text in enumerate(texts):
        assert cut[i] == (text and "\n".join(x for n, x in enumerate(text.split("\n")) if n not in expected[i]))
    assert repeated_run_lines(docs.where("false")).count() == 0
