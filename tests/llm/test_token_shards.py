"""Shard files against plain arrays and the tokenizers library; the texts are made up."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from haulage.llm import token_shards
from haulage.llm.storage import SharedFile
from haulage.llm.token_shards import Shard, read_documents, write_shard, write_shards

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (1000, 7), (3000, 50_000)])
def test_wavelet_matrix(monkeypatch, n, top):
    monkeypatch.setattr(token_shards, "BLOCK", 256)
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    out = pa.BufferOutputStream()
    write_shard(out, ids, np.arange(1), np.array([n]))
    shard = Shard(pa.BufferReader(out.getvalue()), most_blocks=5)
    assert shard.ids().tolist() == ids.tolist()
    for place in range(0, n, 97):
        token = int(ids[place])
        assert shard.access(place) == token
        assert shard.rank(token, place) == np.count_nonzero(ids[:place] == token)
        assert shard.select(token, shard.rank(token, place)) == place
    assert shard.rank(1 << 20, n) == 0
    with pytest.raises(IndexError):
        shard.select(top + 1, 0)


def test_documents_keep_order_and_ids(spark, scratch_dir, monkeypatch):
    texts = ["a  b\n\n c ", "", None, "<|endoftext|> x", "été " * 2000, "the end", "same", "same", "  ", "One.\n\nTwo, three...!\n\n\nfour", "   "]
    docs = spark.createDataFrame([(len(texts) - i if i else None, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int").repartition(3)
    rows = read_documents(write_shards(docs, SharedFile(spark, PATH), scratch_dir, end_id=2)).collect()
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    start = 0
    rows = sorted(rows, key=lambda r: -1 if r.doc_id is None else r.doc_id)
    for row, text in zip(rows, [texts[0], *texts[:0:-1]], strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(write_shards(docs, SharedFile(spark, PATH), scratch_dir, end_id=2)).count() == 0
