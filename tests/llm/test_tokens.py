"""Token counts and token files against the tokenizer libraries on whole texts."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeworks.llm.token_counts import count_tokens, split_safely
from lakeworks.llm.token_files import BLOCK_IDS, TextEncoder, pack_ids, read_token_files, unpack_block, write_token_files
from tests.llm.rows import SCHEMA, make_documents, odd_texts

ODD = ["a  b", " a b ", "x \n y\n z \n\n w", "a<|endoftext|> b\n <|endoftext|> c", "tail 　 x\xa0 y \x1c z", "</s> <s> ▁ x", "\x00 a"]


@pytest.fixture(scope="module")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_whole_texts(spark):
    texts = odd_texts() + ODD
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for part in (40, 200_000):
        got = count_tokens(make_documents(spark, texts), part_characters=part, batch_bytes=500).collect()
        assert {tuple(r) for r in got} == {(i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(texts)}
    assert count_tokens(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parts_are_bounded():
    assert max(map(len, split_safely("word " * 1000, 100))) < 110


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("ab .\n\t　'é1"), max_size=30), max_size=5))
def test_words_encode_as_whole_texts(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = test_words_encode_as_whole_texts.__dict__.setdefault("encoder", TextEncoder(open(path, encoding="utf-8").read()))
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == whole


@pytest.mark.parametrize("top", [1, 2, 50_000, 2 ** 32])
@pytest.mark.parametrize("n", [0, 1, BLOCK_IDS, 3 * BLOCK_IDS + 5])
def test_blocks_round_trip(top, n):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64).astype(np.uint32)
    ids[::70] = top - 1
    data, starts = pack_ids(ids)
    back = np.concatenate([unpack_block(data, s) for s in starts]) if starts else ids
    assert (back[:n] == ids).all()


def test_files_give_back_every_document(spark, scratch, byte_tokenizer):
    texts = odd_texts() + ODD
    documents = make_documents(spark, texts).repartition(3)
    write_token_files(documents, f"{scratch}/ids", byte_tokenizer, segment_ids=500)
    tokenizer, start, expected = Tokenizer.from_file(byte_tokenizer), 0, []
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, f"{scratch}/ids").collect())) == expected
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/none", byte_tokenizer)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
