"""Encoding agrees with the tiktoken library on the same ranks; the texts are made up."""

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulage.llm.byte_pairs import (SPLIT_PATTERN, BytePairs, rank_file, with_decoded_bytes,
                                    with_token_ids)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def both():
    data = open(PATH, "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return BytePairs(data), library


def check(both, texts):
    own, library = both
    ids, lengths = own.encode(texts)
    at = 0
    for text, n in zip(texts, lengths):
        part, at = ids[at:at + n], at + n
        assert part.tolist() == library.encode_ordinary(text or "")
        assert own.decode(part) == (text or "").encode()
    assert at == len(ids)


def test_odd_texts(both):
    check(both, ["", None, " ", "  a", "a  b", "a\n b", "a\n \n b", "x \n", "it's  I'll", "日本語のテキスト 1234567",
                 "<|endoftext|> as text", "é    x", "a b a b", "end "])


def test_long_pieces(both):
    check(both, ["a" * 5_000, "ab" * 700 + " " + "!" * 900, " " * 3_000 + "x", "word " * 50_000, "xyz" * 90])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n'tsre.,1é"), st.characters(exclude_categories=["Cs", "Cn"]))),
                max_size=8))
def test_any_text(both, texts):
    check(both, texts)


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Hello there, hello!", 5), (2, None, None), (3, "", 1)], "doc_id long, text string, ids int")
    ranks = rank_file(spark)
    rows = with_decoded_bytes(with_token_ids(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in rows] == [b"Hello there, hello!", b"", b""]
    assert [r.ids for r in rows] == [5, None, 1] and rows[1].token_ids == []
    assert with_token_ids(docs.limit(0), ranks).count() == 0
