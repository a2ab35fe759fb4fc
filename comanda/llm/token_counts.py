"""Token counts of whole texts under a byte-level byte-pair vocabulary.

The merges are compiled, as texts need it, into a deterministic transducer over
bytes. A state stands for all prefixes of a word that go on alike; a transition
carries the change in the number of tokens, which sums to the word's count.

Long texts are cut into chunks anywhere. A chunk maps the open word that enters
it to a count and the open word that leaves it. Such maps compose associatively,
so a text's chunks are combined in pairs, level by level.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.merges import Neighbours

CHUNK_CHARS = 1 << 16
#: Entries after which the tables of transitions and stretches start anew; some 100 MB a worker.
CACHE_ENTRIES = 2_000_000
TOKEN_LIMIT = 512
#: The words of byte-level vocabularies: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space and the signs behind it (``re`` also takes 1C-1F for white space; the pattern above does not).
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Between a sign and white space a word always ends, whatever stands around them.
_FIRST_BORDER, _LAST_BORDER = regex.compile(r"(?<=\S)(?=\s)"), regex.compile(r"(?r)(?<=\S)(?=\s)")


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in such vocabularies.

    Printable Latin-1 signs stand for themselves, the rest for signs from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does: ``head`` ends the word that enters, ``tail`` stays open.

    ``tail`` is None when the chunk has no sure border; ``head`` is then all of it.
    """

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts tokens with a transducer that grows with the texts it has seen."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        letters = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = {tuple(bytes(letters[c] for c in part) for part in pair): i for i, pair in enumerate(pairs)}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.tokens = {a + b for a, b in merges} | {bytes([b]) for b in range(256)}
        self.prefixes = {t[:n] for t in self.tokens for n in range(len(t))}
        self.neighbours = Neighbours(lambda a, b: merges.get((a, b)), lambda w: [w[i:i + 1] for i in range(len(w))], CACHE_ENTRIES)
        self.stretches: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        #: A state lists every open token start: its bytes so far, the token before, and its count less the state's.
        self.states = [((b"", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the count."""
        grown = [(begun + bytes([byte]), before, count) for begun, before, count in self.states[state]]
        last, total = next((begun, count + 1) for begun, before, count in grown
                           if begun in self.tokens and self.neighbours.allowed(before, begun))
        after = (*((begun, before, count - total) for begun, before, count in grown if begun in self.prefixes),
                 (b"", last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        self.moves[state << 8 | byte] = found = self.numbers[after], total
        return found

    def _count_word(self, word: str) -> int:
        if len(self.moves) > CACHE_ENTRIES // 2:
            self.forget()
        state = total = 0
        for byte in word.encode():
            state, change = self.moves.get(state << 8 | byte) or self._move(state, byte)
            total += change
        return total

    def count_plain(self, text: str) -> int:
        """Tokens of a text without special tokens, from the counts of its stretches.

        A stretch is white space and the signs behind it; words end where it does.
        """
        stretches, known = _STRETCH.findall(text), self.stretches
        try:
            return sum(map(known.__getitem__, stretches))
        except KeyError:
            if len(known) > CACHE_ENTRIES:
                known.clear()
            for stretch in stretches:
                if stretch not in known:
                    known[stretch] = sum(map(self._count_word, WORD.findall(stretch)))
            return sum(map(known.__getitem__, stretches))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _FIRST_BORDER.search(chunk)
        if not first:
            return ChunkMap(chunk)
        begin, end = first.start(), _LAST_BORDER.search(chunk).start()
        return ChunkMap(chunk[:begin], self.count_plain(chunk[begin:end]), chunk[end:])

    def total(self, chunk: ChunkMap) -> int:
        """The count when nothing stands around the chunk."""
        return self.count_plain(chunk.head) + chunk.count + self.count_plain(chunk.tail or "")

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two chunks one after the other."""
        middle = self.chunk_map((left.head if left.tail is None else left.tail) + right.head)
        if left.tail is None and right.tail is None:
            return middle
        if left.tail is None:
            return ChunkMap(middle.head, middle.count + self.count_plain(middle.tail or "") + right.count, right.tail)
        if right.tail is None:
            if middle.tail is None:
                return ChunkMap(left.head, left.count, middle.head)
            return ChunkMap(left.head, left.count + self.count_plain(middle.head) + middle.count, middle.tail)
        return ChunkMap(left.head, left.count + self.total(middle) + right.count, right.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        if not text:
            return 0
        parts, specials = [text], 0
        for special in self.special:
            parts = [x for part in parts for x in part.split(special)]
            specials = len(parts) - 1
        total = specials
        for part in parts:
            maps = [self.chunk_map(part[i:i + chunk_chars]) for i in range(0, len(part), chunk_chars)]
            while len(maps) > 1:
                maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
            total += sum(map(self.total, maps))
        return total


#: The counter of the last tokenizer used in this Python worker, so its tables outlive a task.
_KEPT: dict[bytes, TokenCounter] = {}


def token_counter(tokenizer: bytes) -> TokenCounter:
    if tokenizer not in _KEPT:
        _KEPT.clear()
        _KEPT[tokenizer] = TokenCounter(tokenizer)
    return _KEPT[tokenizer]


def read_tokenizer(path: str | None = None) -> bytes:
    """A tokenizer file; by default the byte-level one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()


def count_tokens(docs: DataFrame, tokenizer: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    Null and empty texts have 0 bytes and tokens. Rows are independent, so
    nothing is shuffled; the tokenizer (a few MB) is broadcast.
    """
    known = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(known.value)
        for batch in batches:
            counts = [counter.count(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = texts.mapInArrow(run, texts.select("doc_id", "n_bytes").schema.add("n_tokens", "long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds 512 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
