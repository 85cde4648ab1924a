"""Hashing the words of whole Arrow text columns with numpy.

Words are runs of anything but the ASCII white space ``\\x20\\x09-\\x0D``, with
A-Z lower-cased. A word's hash is a polynomial of its bytes modulo 2**64, so a
column is hashed in a few array passes and no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 16
SLICE_BYTES = 8 << 20
#: For steps that need many times a text's size while they work on it.
SMALL_SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (an invertible finalizer)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def byte_values(apart: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """What each byte stands for in a word's hash, and which bytes belong to words: all but some."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    solid = np.ones(256, dtype=bool)
    solid[apart] = False
    value[~solid] = 0
    return value, solid


SPACED = byte_values([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FIRST = np.uint64(0xD1B54A32D192ED03)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        offsets = np.append(0, np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64))
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def _hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the bytes from each start to the next, each byte standing for a value."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SEGMENT_BYTES)))
        part = data[starts[i]:starts[j] if j < len(starts) else len(data)]
        at = starts[i:j] - starts[i]
        place = np.arange(len(part)) - np.repeat(at, np.diff(np.append(at, len(part))))
        powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
        hashes[i:j] = mix(np.add.reduceat(values[part] * powers[place], at))
        i = j
    return hashes


def word_hashes(texts: pa.Array, values: tuple[np.ndarray, np.ndarray] = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (one more entry than rows)."""
    data, offsets = text_buffer(texts)
    value, solid = values
    first = solid[data]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = first[row_starts]
    first[1:] &= ~solid[data[:-1]]
    first[row_starts] = begins
    starts = np.flatnonzero(first)
    return _hashes(data, starts, value), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word shingles as sorted hashes, and where each row's set begins.

    A row with fewer words than ``width`` has its whole word sequence as its
    only shingle; a row without words has an empty set.
    """
    words, bounds = word_hashes(texts)
    runs = np.full(max(len(words) - width + 1, 0), width, np.uint64)
    for k in range(width):
        runs = mix(runs * _BASE + words[k:k + len(runs)])
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            own = np.sort(runs[a:b - width + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole * _BASE + words[k:k + 1])
            sets.append(whole)
        else:
            sets.append(words[:0])
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate([words[:0], *sets]), ends


def punctuated(data: np.ndarray, marks: str) -> np.ndarray:
    """Where a mark follows an ASCII letter, or an ASCII letter a lone line feed."""
    letter, mark = np.zeros(256, bool), np.zeros(256, bool)
    letter[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    mark[list(marks.encode())] = True
    found = np.zeros(len(data), bool)
    found[1:] = mark[data[1:]] & letter[data[:-1]]
    found[2:] |= letter[data[2:]] & (data[1:-1] == 0x0A) & (data[:-2] > 0x20) & (data[:-2] < 0x7F)
    return found


def encode_words(texts: pa.Array, starts: Callable[[np.ndarray], np.ndarray], table: dict[int, bytes],
                 code: Callable[[list[tuple[str, bool]]], list[bytes]], kind: np.dtype,
                 remembered: int) -> list[bytes]:
    """Encode whole texts word by word, each distinct word once; packed ids for each text.

    ``starts`` marks the bytes where words begin besides the start of a text; ids
    must not depend on what is beyond. ``code`` gives the packed ids of new words,
    each with whether it starts a text, and ``table`` remembers them by hash: at
    least those of the last texts, and about ``remembered`` in all.
    """
    data, offsets = text_buffer(texts)
    begins = starts(data)
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = True
    at = np.flatnonzero(begins)
    first = np.zeros(len(data), bool)
    first[rows] = True
    first = first[at]
    keys, where, word = np.unique(_hashes(data, at, _EXACT) ^ (first * _FIRST), return_index=True, return_inverse=True)
    keys, ends = keys.tolist(), np.append(at[1:], len(data))
    fresh = [(k, i) for k, i in zip(keys, where.tolist()) if k not in table]
    new = [(data[at[i]:ends[i]].tobytes().decode(), bool(first[i])) for _, i in fresh]
    table.update(zip((k for k, _ in fresh), code(new)))
    coded = [table[k] for k in keys]
    if len(table) > remembered:
        table.clear()
        table.update(zip(keys, coded))
    # Lay the words' ids out in the order of the texts.
    sizes = np.array([len(c) for c in coded], np.int64) // kind.itemsize
    begin = np.cumsum(sizes) - sizes
    length = sizes[word]
    stop = np.cumsum(length)
    ids = np.frombuffer(b"".join(coded), kind)[np.repeat(begin[word] - stop + length, length) + np.arange(length.sum())]
    bounds = np.append(0, stop)[np.searchsorted(at, offsets)] * kind.itemsize
    packed = ids.tobytes()
    return [packed[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
