import os

import pytest
from tokenizers import Tokenizer

from crease.llm.token_counts import count_tokens, text_tokens
from tests.llm.texts import ODD, frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up to be hard to cut: words longer than chunks, white space, special strings, letters of several bytes.
HARD = ["x" * 4000, "   " * 900 + "a<|endoftext|>" * 200 + "it's we'll   " * 90, "<|endoftext|>" * 300,
        "\n \n  　" * 500 + "é'" * 300, "naïve 日本語 text, 12345 they're \t\n" * 100, "z" * 2000 + " end" * 300]


@pytest.fixture(scope="module")
def encoder():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_library(spark, encoder):
    rows = ODD + [(i, text) for i, text in enumerate(HARD)]
    got = count_tokens(frame(spark, rows), PATH).collect()
    want = [(i or -1, len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False))) for i, t in rows]
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == sorted(want)
    assert count_tokens(frame(spark, []), PATH).collect() == []


@pytest.mark.parametrize("chunk, overlap", [(100, 70), (333, 80), (1000, 200)])
def test_spliced_chunks_equal_one_encoding(encoder, chunk, overlap):
    for text in HARD:
        assert text_tokens(encoder, text, chunk, overlap) == len(encoder.encode(text, add_special_tokens=False))
