"""Tests that byte-level BPE and SentencePiece token IDs exactly match the reference libraries."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from sensorlake.llm import jobs, segments
from sensorlake.llm.arrays import TOKEN_ID_DTYPE, RaggedArray
from sensorlake.llm.byte_bpe import ByteBpeTokenizer
from sensorlake.llm.piece_coding import BatchCodec, SentencePieceCodec, Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  \n\n\t'.,1aAsé▁\xa0\x85\x1f 漢",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "x" * 40,
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
LONG_TEXTS = [generate_text(0, 700_000), "thequickbrownfox" * 5_000]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def unchecked(pieces):
    return BatchCodec(Vocabulary(pieces.serialized_model_proto()), check=False)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.encoder()


def packed(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_segmentation_preserves_byte_bpe_ids(encoder, library_ids, texts):
    ids = encoder.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
    assert ids.to_lists().to_pylist() == list(map(library_ids, texts))


def test_cache_eviction_preserves_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_BYTES", 100)
    encoder = tokenizer.encoder()
    for text in (generate_text(seed, 200, 150) for seed in range(3)):
        assert encoder.encode(RaggedArray.from_binary(pa.array([text])))[
            0
        ].tolist() == library_ids(text)


def test_byte_bpe_handles_edge_cases_and_long_documents(spark, tokenizer, library_ids):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    result = documents(spark, texts).select("doc_id", tokenizer.ids("text", end_id=7))
    assert_same_rows(
        result, enumerate(packed([*library_ids(text), 7]) for text in texts)
    )


def test_rejects_tokenizer_that_modifies_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(spark, jobs.get_vocabulary_path("word_bpe_49k.json"))


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_bpe_merges_match_sentencepiece(unchecked, pieces, texts):
    expected = [
        packed(pieces.encode(text, add_bos=True, add_eos=True)) for text in texts
    ]
    assert unchecked.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(3, 300) | st.sampled_from([0, 28705, 31999])))
def test_decoding_arbitrary_ids_matches_sentencepiece(unchecked, pieces, ids):
    ids_with_bos_eos = [pieces.bos_id(), *ids, pieces.eos_id()]
    assert unchecked.decode(pa.array([packed(ids_with_bos_eos)])).to_pylist() == [
        pieces.decode(ids_with_bos_eos)
    ]


def test_sentencepiece_handles_edge_cases_and_long_documents(spark, pieces):
    texts = EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    codec = SentencePieceCodec(jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE))
    ids_per_text = [
        pieces.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    docs = with_clashing_columns(documents(spark, texts))
    expected = [(packed(ids), pieces.decode(ids)) for ids in ids_per_text]
    assert_same_rows(
        docs.select(codec.round_trip("text").alias("both")).select("both.*"), expected
    )
    assert_same_rows(
        docs.select(codec.decode(codec.encode("text"))), [row[1:] for row in expected]
    )


def test_decodes_invalid_utf8_and_null_ids(spark):
    codec = SentencePieceCodec(jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE))
    invalid_utf8 = lit(b"a\xffb").cast("string")
    null_ids = lit(None).cast("binary")
    decoded = spark.range(1).select(
        codec.decode(codec.encode(invalid_utf8)), codec.decode(null_ids)
    )
    assert_same_rows(decoded, [("a�b", "")])


def test_mismatch_with_sentencepiece_fails_job(spark):
    codec = SentencePieceCodec(jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE))
    codec._vocabulary.cuttable[ord("t"), ord("h")] = True
    with pytest.raises(PythonException, match="encodes this differently: 'the'"):
        documents(spark, ["the"]).select(codec.encode("text")).collect()
