"""Tests for tokenization, the wavelet matrix and the sharded token store."""

import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmentry.llm import jobs
from segmentry.llm.__main__ import main
from segmentry.llm.token_store import TokenStore
from segmentry.llm.tokenizing import Encoder, resolve_tokenizer_path
from segmentry.llm.wavelet import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, id_order
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\v\x01\x1c\x85\u00a0\u0301Σİ.,A",
    "'s",
    "'",
    "<|endoftext|>",
    "word",
    "42",
]


def encode_texts(encoder, texts):
    packed_ids = encoder.encode(pa.array([text.encode() for text in texts]))
    return [np.frombuffer(ids, np.uint32).tolist() for ids in packed_ids.to_pylist()]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize("levels", [1, 8, 16, 18])
def test_wavelet_matrix_queries_match_source_sequence(length, levels):
    rng = np.random.default_rng(length)
    tokens = [0, 2**levels - 1, *rng.integers(2**levels, size=6).tolist()]
    ids = rng.choice(tokens[:-1], length)
    original = WaveletMatrix.build(ids, levels)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*tokens, -1, 2**levels]:
        positions = matrix.select(token, np.arange(matrix.count(token)))
        assert positions.tolist() == np.flatnonzero(ids == token).tolist()


@settings(deadline=None, max_examples=300)
@given(pieces=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)))
def test_per_word_encoding_matches_full_text_encoding(plain_ids, encoder, pieces):
    texts = ["".join(pieces), *pieces]
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_latin_words_with_trailing_punctuation_match_reference_ids(plain_ids, encoder):
    characters = [*map(chr, range(0x20, 0x180))]
    punctuation = string.punctuation
    texts = [
        " ".join(f"{c}A{c}{punct}{punct}. {c}{punct}" for punct in punctuation)
        for c in characters
    ]
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_batching_and_full_cache_do_not_change_token_ids(spark, plain_ids, monkeypatch):
    monkeypatch.setattr("segmentry.llm.tokenizing._TEXT_BYTES_PER_STEP", 100)
    monkeypatch.setattr("segmentry.llm.tokenizing.MAX_CACHED_WORDS", 20)
    texts = [text or "" for _, text, _, _ in EDGE_CASE_DOCUMENTS]
    assert encode_texts(jobs.load_corpus_encoder(spark), texts) == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    with pytest.raises(ValueError, match="word by word"):
        Encoder(spark, tokenizer_path, by_word=True)
    assert (
        Tokenizer.from_file(tokenizer_path).decode(
            *encode_texts(Encoder(spark, tokenizer_path), [text])
        )
        == text
    )


def test_sample_corpus_round_trips_through_token_store(
    spark, sample_dir, plain_ids, tmp_path
):
    expected, offset = [], 0
    for doc in sorted(jobs.load(spark, sample_dir).collect()):
        ids = np.array([*plain_ids(doc.text), 1], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    main(["stored_tokens", "--data", sample_dir, "--output", str(tmp_path)])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/results/stored_tokens"), expected)
    assert TokenStore(spark, f"{tmp_path}/tokens").n_tokens == offset


@pytest.mark.usefixtures("many_ranges")
def test_edge_case_rows_are_stored_in_order_and_searchable(
    odd_docs, encoder, plain_ids, tmp_path
):
    TokenStore.write(odd_docs, str(tmp_path), encoder, end_id=1, shard_tokens=50)
    store = TokenStore(odd_docs.sparkSession, str(tmp_path))
    token_rows, stored_docs = [], []
    for doc in sorted(store.documents().collect(), key=lambda doc: doc.start):
        ids = np.frombuffer(doc.ids, "<u4").tolist()
        assert doc.start == len(token_rows)
        token_rows += [
            (doc.start + i, doc.doc_id, i, token) for i, token in enumerate(ids)
        ]
        stored_docs.append((doc.doc_id, ids))
    assert_rows_equal(
        stored_docs,
        [(i, [*plain_ids(text), 1]) for i, text, _, _ in EDGE_CASE_DOCUMENTS],
    )
    assert [i for i, _ in stored_docs] == sorted(
        (i for i, _ in stored_docs), key=id_order
    )
    assert store.n_tokens == len(token_rows)
    assert len(list(Path(tmp_path, "shards").glob("*.zstd.parquet"))) > 8

    positions = [-1, 0, 0, 77, 100_000, len(token_rows) - 1, len(token_rows)]
    assert_rows_equal(
        store.tokens_at(positions), [row for row in token_rows if row[0] in positions]
    )
    token = token_rows[100_000][3]
    occurrences = [row[:3] for row in token_rows if row[3] == token]
    assert_rows_equal(store.occurrences(token), occurrences)
    assert_rows_equal(
        store.count([token, 1, 49_000]),
        [(token, len(occurrences)), (1, 17), (49_000, 0)],
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, documents, encoder, tmp_path
):
    with pytest.raises(ValueError, match="no finished token store"):
        TokenStore(spark, str(tmp_path))
    assert (
        TokenStore.write(documents([]), str(tmp_path), encoder, 1).documents().collect()
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(documents([]), str(tmp_path), encoder, 1)
