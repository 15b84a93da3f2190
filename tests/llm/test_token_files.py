import os
import random

import numpy as np
import pytest

from starwright.llm.token_files import BLOCK_IDS, from_planes, read_tokens, to_planes, write_tokens
from tests.llm.corpus import corpus, frame


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("n", [1, 7, 4096, BLOCK_IDS])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert (from_planes(to_planes(ids, bits), n) == ids).all()


@pytest.mark.parametrize("plain_words", [False, True])
def test_files_hold_what_the_vocabulary_gives(spark, scratch_dir, plain_words):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = corpus(groups=4) + ["Don't we'll 12,3 ÀÉ ŸĞ Straße\x0bΑΣ ", "a<|endoftext|>b <|endoftext|>", "K İi ´z ªº é!?"]
    random.Random(1).shuffle(texts)
    with open(file, encoding="utf-8") as vocabulary:
        write_tokens(frame(spark, texts), f"{scratch_dir}/tokens", vocabulary.read(), plain_words, bits=1 if plain_words else 8)
    start = 0
    for row in read_tokens(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
