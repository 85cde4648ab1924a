"""SentencePiece BPE encoding and decoding by a table of each prefix's last token.

A merge-type vocabulary gives every prefix of a text exactly one last token:
the vocabulary entry that ends there and is *compatible* with the last token
of the prefix before it, that is, merging the two side by side leaves them
apart. An automaton finds the entries that end at each position, a memoized
pair test picks the one that fits, and the ids are read backwards from the
end. Work is linear in the text, however long a word is.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landfall.llm.words import SMALL_SLICE_BYTES, encode_words, punctuated, slices

SPACE = "▁"
#: Encoded words and tested pairs that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 300_000


class PieceModel:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    The model must keep text as it is (identity normalization, a space put in
    front, no white-space folding), as such models for language models do.
    """

    def __init__(self, path: str):
        table = sentencepiece.SentencePieceProcessor(model_file=path)
        size = table.get_piece_size()
        self.begin, self.end, self.unknown = table.bos_id(), table.eos_id(), table.unk_id()
        self.piece = [table.id_to_piece(i) for i in range(size)]
        self.length = [len(p) for p in self.piece]
        special = [table.is_control(i) or table.is_unknown(i) or table.is_unused(i) or
                   table.is_byte(i) for i in range(size)]
        self.rank = {self.piece[i]: (-table.get_score(i), i) for i in range(size) if not special[i]}
        self.byte = {int(self.piece[i][3:5], 16): i for i in range(size) if table.is_byte(i)}
        self.known = {p for p in self.rank if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, (_, i) in self.rank.items():
            if self._merge(piece) == [piece]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.surface = [b"" if special[i] else self.piece[i].replace(SPACE, " ").encode()
                        for i in range(size)]
        for value, i in self.byte.items():
            self.surface[i] = bytes([value])
        self.surface[self.unknown] = " ⁇ ".encode()
        joined = {b for p in self.rank for a, b in zip(p, p[1:]) if a.isalpha()}
        #: Marks that no piece holds right after a letter: tokens end before them.
        self.tail = "".join(c for c in ".,;:!?|\n" if c not in joined)
        self._pairs: dict[int, bool] = {}
        self._words: dict[int, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge a short string pair by pair, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(self.rank[a + b][0], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.rank]
            if not ranked:
                break
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        a, b = self.piece[left], self.piece[right]
        if len(self._pairs) > REMEMBERED_PAIRS:
            self._pairs.clear()
        found = self._pairs[left << 32 | right] = self._merge(a + b) == [a, b]
        return found

    def _run(self, text: str) -> list[int]:
        """Ids of a string whose characters all stand in the vocabulary."""
        last = [-1] * (len(text) + 1)
        pairs, length = self._pairs, self.length
        done = -1
        for end, token in self.automaton.iter(text):
            if end != done:
                start = end + 1 - length[token]
                if start:
                    pair = last[start] << 32 | token
                    if not (pairs[pair] if pair in pairs else self._compatible(last[start], token)):
                        continue
                last[end + 1] = token
                done = end
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= length[last[end]]
        return ids[::-1]

    def _word(self, text: str) -> bytes:
        """Ids of a word with the spaces before it, as packed 32-bit integers."""
        if self.known.issuperset(text):
            ids = self._run(text)
        else:
            ids, start = [], 0
            for k, char in enumerate(text):
                if char not in self.known:
                    ids += self._run(text[start:k])
                    ids += [self.byte.get(b, self.unknown) for b in char.encode()] \
                        if self.byte else [self.unknown]
                    start = k + 1
            ids += self._run(text[start:])
        return struct.pack(f"<{len(ids)}I", *ids)

    def _code(self, new: list[tuple[str, bool]]) -> list[bytes]:
        """Packed ids of words with the spaces before them; a text's first word gets one more."""
        return [self._word((SPACE if first else "") + word.replace(" ", SPACE)) for word, first in new]

    def _starts(self, data: np.ndarray) -> np.ndarray:
        """Spaces that follow no other, as pieces hold them only at their start, and where letters end."""
        begins = data == 0x20
        # The mark that stands for a space ends in 0x81.
        begins[1:] &= (data[:-1] != 0x20) & (data[:-1] != 0x81)
        return begins | punctuated(data, self.tail)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of whole texts between the begin and end ids, packed little-endian, 4 bytes each."""
        begin, end = struct.pack("<I", self.begin), struct.pack("<I", self.end)
        coded = encode_words(texts, self._starts, self._words, self._code, np.dtype("<u4"), REMEMBERED_WORDS)
        return [begin + ids + end for ids in coded]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: begin and end ids vanish, and so does the space put in front."""
        ids = memoryview(packed).cast("I")
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        if first is not None and self.piece[first].startswith(SPACE):
            text = text[1:]
        return text.decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    """The model of a file, kept for all tasks of a Python worker."""
    return PieceModel(path)


def model_path(folder: str | None = None) -> str:
    """The 32,000-piece BPE model in a folder of tokenizers (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _add(df: DataFrame, read: str, name: str, kind: T.DataType, arrow: pa.DataType, convert) -> DataFrame:
    """Add a column (replacing one of that name) made from another by a function of its Arrow array."""
    kept = df.drop(name)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, read, SMALL_SLICE_BYTES):
            made = pa.array(convert(batch.column(read)), arrow)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), made], [*names, name])

    return df.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, kind)]))


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of each whole text as packed little-endian 32-bit integers.

    Begin and end ids are included; a null or empty text has only these two.
    An existing column named like the new one is replaced.
    """
    return _add(docs, text, ids, T.BinaryType(), pa.binary(), lambda column: load(path).encode(column))


def decode(encoded: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that packed ids stand for; null ids give an empty text."""
    return _add(encoded, ids, text, T.StringType(), pa.string(), lambda column: [load(path).decode(x or b"") for x in column.to_pylist()])
