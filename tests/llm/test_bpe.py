import os

import numpy as np
from tokenizers import Tokenizer

from tablescope.llm import bpe
from tests.llm.texts import SCHEMA, corpus

ODD = ["<|endoftext|>x!!<|endoftext|> y", "½ ² x² 漢字 😀😀", " \x85\x1c\x1d b", "_a_ 1_2 ٣٤ Ⅷ", "a" * 5000, "ab" * 40, " " * 3000 + "b", "it's I'LL we've"]


def test_ids_and_texts_match_the_library(spark):
    rows = corpus() + list(enumerate(ODD, start=1000))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    content = bpe.tokenizer_file()
    df = spark.createDataFrame(rows, SCHEMA)
    got = bpe.decode_ids(bpe.encode_texts(df, content), content).collect()
    assert len(got) == len(rows)
    for r in got:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_long_and_short_words_merge_alike():
    v = bpe.Vocabulary(bpe.tokenizer_file())
    rng = np.random.default_rng(3)
    words = [bytes(rng.choice(list(b"theraningo \xc3\xa9"), rng.integers(1, 60)).astype(np.uint8)) for _ in range(300)]
    for w, ids in zip(words, v.merge_short(words)):
        assert ids.tolist() == v.merge_long(w).tolist()


def test_broken_characters_and_nulls_decode(spark):
    content = bpe.tokenizer_file()
    half = bpe.Vocabulary(content).byte_ids[0xC3].item()
    df = spark.createDataFrame([([half],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in bpe.decode_ids(df, content).collect()] == ["\ufffd", "", ""]
    assert bpe.encode_texts(spark.createDataFrame([], SCHEMA), content).collect() == []
