import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.bpe import Codec, TextCodec, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_encoding_equals_merging(tokenizer):
    with open(PATH, encoding="utf-8") as f:
        codec = Codec(f.read())
    rnd = random.Random(3)
    letters = ["a", "a", "b", "e", "th", "in", " ", " ", "\n", "'s", "é", "·", "<|endoftext|>", "0", "12", "#", "--", " ", "日", "\x1c"]
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))) for _ in range(5_000)]
    texts += ["a" * 3_000, "ab" * 2_000, "=" * 999, " " * 700]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert codec.decode(packed) == text


def test_digests_of_odd_rows(spark, odd_documents, no_documents, tokenizer):
    codec = TextCodec(spark, PATH)
    want = []
    for row in odd_documents.collect():
        text = row["text"] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want.append((row["doc_id"], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in token_digests(odd_documents, codec).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_digests(no_documents, codec).count() == 0
