"""Aligned tokens against both tokenizers' own libraries on whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from starwright.llm import token_alignment
from starwright.llm.token_alignment import token_alignment as aligned
from tests.llm.corpus import ODD_TEXTS, corpus, frame

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, VOCABULARY, MODEL = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))

# Byte-level vocabularies write bytes without a visible character as characters from 256 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
LETTERS = {chr(256 + i): b for i, b in enumerate(HIDDEN)} | {chr(b): b for b in range(256) if b not in HIDDEN}


def expected(texts):
    a, b = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True

    def b_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        left, right = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        spans = [[(i, bytes(LETTERS[c] for c in token)) for i, token in zip(left.ids, left.tokens)],
                 [(i, b_bytes(b.id_to_piece(i))) for i in right]]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in spans):
            found.append(([], [], [], []))
            continue
        ends = []
        for side in spans:
            at, places = 0, {}
            for i, token in side:
                at += len(token)
                places[at] = i
            ends.append(places)
        common = [e for e in ends[0] if e in ends[1]]
        groups = [[], []]
        for k, places in enumerate(ends):
            for low, high in zip([0] + common, common):
                groups[k].append([i for e, i in places.items() if low < e <= high])
        found.append((left.ids, right, list(zip(*groups)), [(ends[0][e], ends[1][e]) for e in common]))
    counts = Counter(link for *_, links in found for link in links)
    most = defaultdict(int)
    for (_, right), n in counts.items():
        most[right] = max(most[right], n)
    return [(len(left), len(right), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest()
             if groups else "") for left, right, groups, links in found]


def test_measures_equal_those_of_whole_texts(spark, monkeypatch):
    texts = corpus(groups=3) + ODD_TEXTS + [
        " a", "a ", "a  b", "  ", "a \n b", "\n\n", "x\t y  z  q", "don't we'll", "ab▁c d", "\u0001 \x1c b", "日本語 text 12,345.67",
        "é é ＡＢ 😀😀", "<|endoftext|> <s> </s> <unk> <0x41>", "a\x00b c", "trailing \n", "the the the the"]
    with open(RANKS, "rb") as ranks, open(MODEL, "rb") as model:
        files = ranks.read(), model.read()
    want = expected(texts)
    assert sum(row[0] == 0 for row in want) < 10
    for limit in (token_alignment.PAIRS_AT_ONCE, 200):  # at 200, pairs are looked up in several parts
        monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", limit)
        rows = {r.doc_id: tuple(r)[1:] for r in aligned(frame(spark, texts), *files).collect()}
        assert [rows[i] for i in range(len(texts))] == want
    assert aligned(frame(spark, texts).where("false"), *files).count() == 0
    assert [tuple(r) for r in aligned(frame(spark, [None, ""]), *files).collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(2)]
