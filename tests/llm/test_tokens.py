"""Identifiers and token counts equal those of the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from comanda.llm.sentencepiece_codec import WordEncoder, decode_pieces, encode_texts, read_model, round_trip
from comanda.llm.token_counts import TokenCounter, count_tokens, read_tokenizer

TEXTS = [
    None, "", " ", "  a  b \n\n c", "don't we'll I'M", "Hello  world\n a\tb", " lead", "tr  ", "日本語 テスト😀😀 é",
    "a" * 2_000, "\t\t x  y z  ", "1²½ 12 345", "x, y; z... (w)!?", "<s> </s> <unk>", "\n\n\t x", "a b", "ab" * 40_000,
    "The same text twice.", "The same text twice.",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")


@pytest.fixture(scope="module")
def corpus(spark, request):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts_of(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect() if r.doc_id is not None}


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_pieces_equal_the_library(table, request):
    docs = request.getfixturevalue(table).dropDuplicates(["doc_id"])
    model, texts = read_model(), texts_of(docs)
    library = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r.pieces for r in encode_texts(docs, model).collect() if r.doc_id is not None}
    assert got == {i: library.encode(t) for i, t in texts.items()}


def unigram_model() -> bytes:
    """The given vocabulary as a unigram one, with made-up scores that single precision adds up exactly."""
    model, draw = ModelProto.FromString(read_model()), random.Random(4)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -draw.randrange(256, 256 + 600 // len(piece.piece)) / 32
    return model.SerializeToString()


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_likeliest_pieces_equal_the_library(table, request):
    docs = request.getfixturevalue(table).dropDuplicates(["doc_id"])
    model, texts = unigram_model(), texts_of(docs)
    library = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r.pieces for r in encode_texts(docs, model).collect() if r.doc_id is not None}
    assert got == {i: library.encode(t) for i, t in texts.items()}


def test_other_models_are_rejected():
    model = ModelProto.FromString(read_model())
    model.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError):
        WordEncoder(model.SerializeToString())


def test_round_trip(docs):
    got = {r.doc_id: r for r in round_trip(docs, read_model()).collect()}
    assert {i: r.decoded_crc32 for i, r in got.items()} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert all(r.n_pieces == len(r.pieces) for r in got.values())


def test_decoding_keeps_nulls(spark):
    encoded = spark.createDataFrame([(1, None), (2, [])], "doc_id long, pieces array<int>")
    assert {r.doc_id: r.text for r in decode_pieces(encoded, read_model()).collect()} == {1: None, 2: ""}


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_counts_equal_the_library(table, request):
    docs = request.getfixturevalue(table).dropDuplicates(["doc_id"])
    tokenizer, texts = read_tokenizer(), texts_of(docs)
    library = Tokenizer.from_str(tokenizer.decode())
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, tokenizer).collect() if r.doc_id is not None}
    sizes = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert got == {i: (len(t.encode()), sizes[i], sizes[i] > 512) for i, t in texts.items()}


def test_chunks_of_any_size_give_the_same_count():
    tokenizer = read_tokenizer()
    counter, library, draw = TokenCounter(tokenizer), Tokenizer.from_str(tokenizer.decode()), random.Random(2)
    signs = ["a", "the", " ", " ", "\n", "'s", "9", "é", "!", "😀", "<|endoftext|>"]
    for _ in range(60):
        text = "".join(draw.choices(signs, k=draw.randint(1, 60)))
        whole = len(library.encode(text, add_special_tokens=False).ids)
        assert [counter.count(text, size) for size in (1, 3, 7, 1 << 16)] == [whole] * 4


def test_empty_table(docs):
    assert encode_texts(docs.limit(0), read_model()).count() == 0
    assert count_tokens(docs.limit(0), read_tokenizer()).count() == 0
