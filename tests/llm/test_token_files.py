"""Files of token ids: exact round trips, and the ids of the tokenizer's own library. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridlens.llm import id_coder, token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


@pytest.mark.parametrize("n_kinds", [1, 2, 50, 49_408])
def test_blocks_of_any_length(n_kinds):
    rng = np.random.default_rng(n_kinds)
    for n in (0, 1, 2, 127, 128, 129, 5000, 70_001):
        for ids in (rng.integers(0, n_kinds, n), rng.zipf(1.3, n) % n_kinds, np.arange(n) // 3 % n_kinds):
            block = id_coder.encode_block(ids, n_kinds)
            assert (id_coder.decode_block(block) == ids).all()
    repeated = np.tile(rng.integers(0, n_kinds, 1000), 300)
    assert len(id_coder.encode_block(repeated, n_kinds)) < 2 * len(repeated) * 0.4


def test_damaged_blocks():
    block = id_coder.encode_block(np.arange(5000) % 700, 1000)
    rng = random.Random(2)
    for _ in range(60):
        damaged = bytearray(block)
        damaged[rng.randrange(20, len(block))] ^= 1 << rng.randrange(8)
        for wrong in (bytes(damaged), block[: rng.randrange(len(block))]):
            try:
                # The last bits of a stretch may not matter: then the ids must still be right.
                assert (id_coder.decode_block(wrong) == np.arange(5000) % 700).all()
            except id_coder.BlockDamaged:
                pass
    with pytest.raises(ValueError):
        id_coder.encode_block(np.array([5]), 5)


def test_ids_equal_the_library(tokenizer):
    library, encoder = Tokenizer.from_str(tokenizer), token_files.WordEncoder(tokenizer)
    assert encoder.separable
    rng = random.Random(1)
    parts = ["don't", "Word", "É", "é", "'", "-", "$$", " ", "  ", "\n", "\t", "　", "<|endoftext|>", "12", "ß"]
    parts += ["<|ENDOFTEXT|>", "'LL", "İ", ".", ",", "!", "日本", "x", "the", "́", "_", "\0", "\x85", "’s", "😀"]
    for _ in range(300):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(10)]
        ids, lengths = encoder.encode(pa.array([*texts, None])[1:])
        expected = [e.ids for e in library.encode_batch([*texts[1:], ""], add_special_tokens=False)]
        assert lengths.tolist() == list(map(len, expected)), texts
        assert ids.tolist() == [i for e in expected for i in e], texts


def test_files(spark, scratch, tokenizer, monkeypatch):
    """Small blocks, so that documents fill several and one is longer than a block."""
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "cat", "saw", "Zyx,", "dog."], k=rng.randint(0, 90))) for _ in range(200)]
    texts[50] = "long text " * 20_000
    rows = [(1000 - 3 * i, t, "clash") for i, t in enumerate(texts)] + [(7, "again", "x"), (7, "again", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    token_files.write_token_files(docs, scratch, tokenizer, end_id=1)
    library, at, expected = Tokenizer.from_str(tokenizer), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, at, ids))
        at += len(ids)
    got = token_files.read_token_files(spark, scratch).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    told = token_files.describe_token_files(spark, scratch).collect()
    sums = [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, s, i in expected]
    assert sorted(map(tuple, told), key=lambda r: r[1]) == sums
    assert spark.read.parquet(scratch).count() > 10


def test_no_documents(spark, scratch, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, scratch, tokenizer, end_id=1)
    assert token_files.read_token_files(spark, scratch).collect() == []
