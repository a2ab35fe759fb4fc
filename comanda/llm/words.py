"""Word and shingle hashes of whole text columns, read from Arrow buffers.

A batch of texts is hashed as one array of bytes, so the cost per word does
not depend on how the words are spread over documents. Letters A-Z count as
a-z. Equal words have equal 64-bit hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 17
_LOW_BITS = 12


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


_BASE = 0x9E3779B97F4A7C13
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_POWER = _powers(_BASE, 1 << _LOW_BITS)
_HIGH_BASE = pow(_BASE, 1 << _LOW_BITS, 1 << 64)
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

#: Every byte, A-Z as a-z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Bytes between words: ASCII white space, or everything ASCII but letters and digits.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of bounded length, so that arrays made from a part stay small."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin in that array.

    The second array has one entry more than there are texts. Texts without
    words have none; a text of any length is read in bounded blocks that end
    at a separator.
    """
    data, offsets = text_buffers(texts)
    words, places = located_words(data, offsets, separators)
    return words, np.searchsorted(places, offsets)


def located_words(data: np.ndarray, offsets: np.ndarray,
                  separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's place of every word in the given texts."""
    hashes, places = [], []
    begin, end, size = (int(offsets[0]), int(offsets[-1]), BLOCK_BYTES) if len(offsets) > 1 else (0, 0, 0)
    while begin < end:
        stop = min(begin + size, end)
        gap = separators[data[begin:stop]]
        if stop < end:
            last = np.flatnonzero(gap)
            if not len(last):
                size *= 2
                continue
            stop = begin + int(last[-1]) + 1
            gap = gap[:stop - begin]
        first = np.r_[True, gap[:-1]]
        inside = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, stop)] - begin
        first[inside] = True
        starts = np.flatnonzero(first & ~gap)
        if len(starts):
            lengths = np.diff(np.r_[starts, len(gap)])
            at = np.arange(starts[0], len(gap)) - np.repeat(starts, lengths)
            values = _BYTE[data[begin + starts[0]:stop]] * _POWER[at & ((1 << _LOW_BITS) - 1)]
            if lengths.max() > 1 << _LOW_BITS:
                values *= _powers(_HIGH_BASE, int(lengths.max() >> _LOW_BITS) + 1)[at >> _LOW_BITS]
            values[gap[starts[0]:]] = 0
            hashes.append(mix(np.add.reduceat(values, starts - starts[0])))
            places.append(starts + begin)
        begin, size = stop, BLOCK_BYTES
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def rolling(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words of one array."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, begins = word_hashes(texts)
    runs = rolling(words, width)
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        count = end - begin
        if 0 < count < width:
            yield mix((words[begin:end] * _PLACE[:count]).sum(keepdims=True) + np.uint64(count))
            continue
        own = np.sort(runs[begin:max(begin, end - width + 1)])
        yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) > 1 else own
