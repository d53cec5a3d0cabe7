"""Token ids against the tokenizer itself, and exact round trips of the codec and the store."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordflow.llm.id_codec import BLOCK_IDS, decode_blocks, encode_blocks
from recordflow.llm.token_store import read_token_store, write_token_store
from recordflow.llm.tokens import encoder
from recordflow.session import job_dir
from tests.llm.conftest import ODD_TEXTS

PIECES = [" ", "  ", "\n", "\t", "a", "The", "don't", "'s", "42", ".", "é", "ß", "中文", " ", " ", "　", "😀", "<|endoftext|>", "<|", "\x00", "\x85", "Ā"]


def expected_ids(tokenizer: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=8))
def test_ids_equal_the_tokenizer(tokenizer, texts):
    ids, bounds = encoder(tokenizer).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [e.ids for e in plain]


@pytest.mark.parametrize("size", [0, 1, 7, BLOCK_IDS, 3 * BLOCK_IDS + 5])
@pytest.mark.parametrize("spread", [1, 60, 65_536])
def test_blocks_restore_the_ids(size, spread):
    ids = np.random.default_rng(size).integers(0, spread, size).astype(np.uint32)
    found = decode_blocks(encode_blocks(ids))
    assert np.array_equal(np.concatenate([*found, np.zeros(0, np.uint32)]), ids)


def test_a_block_learns_from_all_its_ids():
    passage = np.random.default_rng(5).integers(0, 65_536, 3000)
    ids = np.tile(passage, 60)
    assert sum(map(len, encode_blocks(ids))) < len(ids) / 2


def test_damage_is_noticed():
    block = bytearray(encode_blocks(np.arange(500, dtype=np.uint32))[0])
    block[40] ^= 255
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([bytes(block)])
    with pytest.raises(ValueError, match="below"):
        encode_blocks(np.array([1 << 16]))


def test_store_returns_all_ids_in_order(spark, odd_docs, odd_rows, tokenizer):
    path = job_dir(spark, "store")
    write_token_store(odd_docs, path, tokenizer, end_id=2)
    found = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == sorted(i for i, _ in odd_rows)
    start = 0
    for r in found:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    texts = sorted((i, [*expected_ids(tokenizer, t), 2]) for i, t in odd_rows)
    assert sorted((r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == texts


def test_store_of_no_documents(spark, no_docs, tokenizer):
    path = job_dir(spark, "store")
    write_token_store(no_docs, path, tokenizer, end_id=2)
    assert read_token_store(spark, path).count() == 0


def test_odd_texts_have_ids(tokenizer):
    ids, bounds = encoder(tokenizer).encode(pa.array([t or "" for t in ODD_TEXTS]))
    assert [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
        zlib.crc32(np.array(expected_ids(tokenizer, t), np.uint32).tobytes()) for t in ODD_TEXTS
    ]
