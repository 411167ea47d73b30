"""Packed token ids and their files, on texts made up for the tests."""
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paddock.llm import token_files

TEXTS = [None, "", " ", "  ", "a  b", " a   b ", "\n\n  x", "a\n b", "don't 'tis  I'll", "x" * 5000, "é\xa0ü  z 　", "a \n c",
         "<|endoftext|>", "12 3a4 _b", "日本語 テスト。\r\n  ok", " \n", "tab\t t\t", "the same text", "the same text",
         " ".join(f"word{i}" for i in range(40_000))]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_str(token_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("top", [1, 2, 300, 60_000, 1 << 60, (1 << 63) - 1])
@pytest.mark.parametrize("n", [0, 1, 59, 1023, 1024, 1025, 5000])
def test_packed_ids_come_back(n, top):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n, dtype=np.uint64, endpoint=True)
    ids[rng.random(n) < 0.3] = 1
    words, blocks, escapes = token_files.pack(ids)
    assert (token_files.unpack(words, blocks, escapes, n) == ids).all()
    assert len(escapes) == (ids >= 1 << 60).sum()
    if n > 2048:  # the blocks from the third on alone
        assert (token_files.unpack(words[blocks[2]:], blocks[2:] - blocks[2], escapes, n - 2048) == ids[2048:]).all()


def test_small_ids_take_little_room():
    assert len(token_files.pack(np.ones(1024, np.uint64))[0]) == 18  # 60 in a word, 4 left over


def test_texts_have_the_tokenizer_s_ids(tokenizer):
    words = token_files.WordTokenizer(token_files.tokenizer_file())
    for texts in (TEXTS, TEXTS[::-1]):  # the second time all words are known
        ids, ends = words.encode(pa.array([t or "" for t in texts]), 0)
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [tokenizer(t) for t in texts]


def test_files_hold_all_ids_in_order_of_the_key(spark, scratch, tokenizer):
    rows = [(100 - i, text, "own", i) for i, text in enumerate(TEXTS)] + [(None, "no key", "own", 0), (50, "b", "", 0), (50, "a", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, ids STRING, start INT").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/tokens", token_files.tokenizer_file())
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    assert [(r.doc_id, r.ids) for r in found] == [(i, tokenizer(text)) for i, text, *_ in expected]
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) for r in found[:-1])]).tolist()
    sums = {(r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_checksums(spark, f"{scratch}/tokens").collect()}
    assert sums == {(r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4"))) for r in found}


def test_no_documents_no_ids(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id LONG, text STRING"), f"{scratch}/none", token_files.tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
