"""SentencePiece encoding and decoding of whole texts.

Text is cut into marked words: a run of word marks and what follows up to the
next mark; no piece of the vocabulary crosses that border. The distinct words of
a batch are sorted, which lays them out as a trie in depth-first order. The
forward pass walks this order and keeps one table entry per character of the
current path, so a common prefix is scored once for all words below it.

For a unigram vocabulary an entry is the last piece of the likeliest way to spell the
prefix, with its score (Viterbi). For a byte-pair vocabulary it is the one piece that
can end the prefix (see ``merges``). Following the entries back gives the pieces of
the word. The identifiers are those of the SentencePiece library. Unigram scores are
added up by word in double precision, the library's over the whole text in single
precision, so spellings that score almost the same may be chosen differently.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from comanda.llm.merges import CACHE_ENTRIES, Neighbours
from comanda.llm.words import small_batches

MARK = "▁"
_LETTER, _OTHER = r"[^\W\d_¹²³]", rf"(?:[^\w{MARK}\n]|[\d_¹²³])"
#: Marks with the letters behind them, or other characters up to the next letters' end.
_WORD = re.compile(rf"{MARK}*{_LETTER}+|{MARK}*{_OTHER}+{_LETTER}*|{MARK}+|\n")
#: How far an unknown character scores below the unlikeliest piece.
UNKNOWN_PENALTY = 10.0
_BORDER = re.compile(rf"[^{MARK}]{MARK}|\n.|.\n|{_LETTER}{_OTHER}", re.DOTALL)


class WordEncoder:
    """Pieces of marked words by a forward pass over their trie."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        kind = ModelProto.FromString(model).trainer_spec.model_type
        if kind not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("the model is neither a unigram nor a byte-pair one")
        self.extend = self._likeliest if kind == TrainerSpec.UNIGRAM else self._merged
        count = self.library.get_piece_size()
        self.bytes = {self.library.id_to_piece(i): i for i in range(count) if self.library.is_byte(i)}
        pieces = [(self.library.id_to_piece(i), i) for i in range(count)
                  if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        if crossing := [piece for piece, _ in pieces if _BORDER.search(piece)]:
            raise ValueError(f"the vocabulary has pieces that cross words: {crossing[:5]}")
        self.scores = {piece: self.library.get_score(i) for piece, i in pieces}
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        ranks = {piece: -score for piece, score in self.scores.items()}
        self.codes = {piece: np.int32(i).tobytes() for piece, i in pieces}
        self.longest = max(map(len, self.codes))
        self.neighbours = Neighbours(lambda a, b: ranks.get(a + b), list)
        self.words: dict[str, bytes] = {}

    def _spell(self, character: str) -> bytes:
        """The identifiers of a character outside the vocabulary: its bytes, or one unknown."""
        ids = [self.bytes[f"<0x{b:02X}>"] for b in character.encode()] if self.bytes else [self.library.unk_id()]
        return np.array(ids, np.int32).tobytes()

    def _likeliest(self, word: str, last: list, totals: list[float]) -> None:
        """Add the best score and last piece of each longer prefix; the longest piece wins ties."""
        for end in range(len(last), len(word) + 1):
            best, chosen = float("-inf"), None
            for begin in range(max(0, end - self.longest), end):
                piece = word[begin:end]
                score = self.scores.get(piece, self.unknown if begin == end - 1 else None)
                if score is not None and totals[begin] + score > best:
                    best, chosen = totals[begin] + score, piece
            last.append(chosen)
            totals.append(best)

    def _merged(self, word: str, last: list, totals: list[float]) -> None:
        """Add the last piece of each longer prefix after all merges."""
        codes, known = self.codes, self.neighbours.known
        for end in range(len(last), len(word) + 1):
            for begin in range(end - 1, max(-1, end - 1 - self.longest), -1):
                piece = word[begin:end]
                if piece in codes or begin == end - 1:
                    left = last[begin]
                    fits = known.get((left, piece))
                    if self.neighbours.allowed(left, piece) if fits is None else fits:
                        last.append(piece)
                        break

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in sorted order and remember their identifiers."""
        path, last, totals, codes = "", [None], [0.0], self.codes
        for word in sorted(words):
            common = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                common += 1
            del last[common + 1:], totals[common + 1:]
            self.extend(word, last, totals)
            path, ids, end = word, [], len(word)
            while end:
                piece = last[end]
                ids.append(codes.get(piece) or self._spell(piece))
                end -= len(piece)
            self.words[word] = b"".join(ids[::-1])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The identifiers of each text as 32-bit integers; null and empty texts have none."""
        marked = [_WORD.findall(self.library.normalize(t)) if t else [] for t in texts]
        if len(self.words) > CACHE_ENTRIES:
            self.words.clear()
        self.learn(set().union(*marked) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in marked]

    def decode(self, ids: np.ndarray) -> str | None:
        """The text of identifiers that ``encode`` gave."""
        if not hasattr(self, "spelled"):
            self.spelled = {i: piece.replace(MARK, " ").encode() for piece, i in
                            ((self.library.id_to_piece(i), i) for i in range(self.library.get_piece_size()))}
            self.spelled |= {i: bytes([int(piece[3:5], 16)]) for piece, i in self.bytes.items()}
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).removeprefix(b" ").decode(errors="replace")


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32k one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ``pieces``, the identifiers of the whole text, for every row.

    Null and empty texts have an empty list. Rows are independent, so nothing is
    shuffled; the model (under a few MB) travels with the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model)
        for batch in small_batches(batches):
            ids = encoder.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "pieces"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, docs.select("doc_id").schema.add("pieces", ArrayType(IntegerType())))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` with ``text`` restored from ``pieces``.

    A word mark in the original text comes back as a space; null gives null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model)
        for batch in small_batches(batches):
            texts = [None if not x.is_valid else encoder.decode(x.values.to_numpy()) for x in batch["pieces"]]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    plain = encoded.drop("text")
    return plain.mapInArrow(run, StructType([*plain.schema.fields, StructField("text", StringType())]))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_pieces, pieces and decoded_crc32, the CRC-32 of the text decoded from the pieces."""
    decoded = decode_pieces(encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                          F.crc32(F.encode("text", "UTF-8")).alias("decoded_crc32"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's identifiers, their number, and the checksum of the text decoded from them."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
