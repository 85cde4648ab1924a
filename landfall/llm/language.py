"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to ``DEPTH`` bytes long. A
byte is coded in its longest known context; if that context has never seen
the byte, an escape is paid and the next shorter context is asked. A text's
language is the one whose frozen tree codes the whole text in the fewest bits.
With frozen statistics the bits of a byte depend on the few bytes before it
alone, so each distinct window of bytes is coded once and looked up after.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.words import SMALL_SLICE_BYTES, slices

#: Bytes of context that the longest branch of a tree holds.
DEPTH = 3
#: Learning takes about this many documents of each language, or all if there are fewer.
SAMPLE_DOCUMENTS = 1000
UNDETERMINED = "und"
_PAD = b"\n" * DEPTH
_SLOTS = 18


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` bytes before it as an integer, and each text's bounds.

    A-Z are lower-cased, and a text starts as if after line feeds. Bounds
    alternate between a text's start and its end.
    """
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(_PAD + _PAD.join(parts) + _PAD, np.uint8).astype(np.uint32)
    packed = data.copy()
    for k in range(1, DEPTH + 1):
        packed[k:] |= data[:-k] << np.uint32(8 * k)
    lengths = np.array([len(p) for p in parts], np.int64)
    starts = DEPTH + np.cumsum(lengths + DEPTH) - lengths - DEPTH
    return packed, np.stack([starts, starts + lengths], axis=1).ravel()


class ContextTrees:
    """The frozen byte-context trees of all languages, looked up together."""

    def __init__(self, languages: list[str], language: np.ndarray, window: np.ndarray,
                 count: np.ndarray):
        """Build from how often each window (a byte and its context) occurs in each language."""
        self.languages = languages
        self.orders = []
        for depth in range(DEPTH + 1):
            grams, sums = self._sums(window & self._mask(depth + 1), language, count)
            contexts, totals = self._sums(grams >> 8, None, sums)
            _, kinds = self._sums(grams >> 8, None, (sums > 0).astype(float))
            self.orders.append((grams, sums, contexts, totals, kinds))
        self._keys = self._bits = None

    @staticmethod
    def _mask(size: int) -> int:
        return (1 << 8 * size) - 1

    def _sums(self, keys, language, values) -> tuple[np.ndarray, np.ndarray]:
        """Sum values (one row per language column, or given as a matrix) by key."""
        found, at = np.unique(keys, return_inverse=True)
        sums = np.zeros((len(found), len(self.languages)))
        np.add.at(sums, at if language is None else (at, language), values)
        return found, sums

    @staticmethod
    def _look(keys, rows, wanted) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted)[:, None], rows[at], 0.0)

    def bits(self, window: np.ndarray) -> np.ndarray:
        """Bits that each language needs for a window's last byte after the bytes before it."""
        window = window.astype(np.int64)
        chance = np.full((len(window), len(self.languages)), 1 / 256)
        for depth, (grams, sums, contexts, totals, kinds) in enumerate(self.orders):
            gram = window & self._mask(depth + 1)
            seen = self._look(grams, sums, gram)
            total, kind = (self._look(contexts, x, gram >> 8) for x in (totals, kinds))
            room = np.maximum(total + kind, 1)
            own = np.where(seen > 0, seen / room, kind / room * chance)
            chance = np.where(total > 0, own, chance)
        return -np.log2(chance)

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits that each language needs for each whole text: one row per text."""
        window, bounds = windows(texts)
        if self._keys is None:
            self._keys = np.full(1 << _SLOTS, -1, np.int64)
            self._bits = np.zeros((len(self.languages), 1 << _SLOTS), np.float32)
        slot = (window * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)
        missed = np.flatnonzero(self._keys[slot] != window)
        fresh, at = np.unique(window[missed], return_inverse=True)
        coded = self.bits(fresh).T
        lengths = np.zeros((len(texts), len(self.languages)))
        empty = bounds[::2] == bounds[1::2]
        for k in range(len(self.languages)):
            each = self._bits[k][slot]
            each[missed] = coded[k][at]
            lengths[:, k] = np.add.reduceat(each, bounds, dtype=np.float64)[::2]
        # Only now may new windows take the places of those looked up above.
        places = (fresh * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)
        self._keys[places], self._bits[:, places] = fresh, coded
        lengths[empty] = 0
        return lengths

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_keys": None, "_bits": None}


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Learn the trees from labelled documents (columns doc_id, text, lang).

    Rows with a null text or lang are left out. Documents are picked by a hash
    of doc_id, about ``sample`` of each language, so the counts that reach
    Spark's driver are bounded whatever the corpus holds; a rerun picks the same.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = sorted(known.groupBy("lang").count().collect())
    if not sizes:
        return ContextTrees([], *np.zeros((3, 0), np.int64))
    languages = [lang for lang, _ in sizes]
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    picked: Column = reduce(Column.__or__, (
        (F.col("lang") == lang) & (place < sample / n) for lang, n in sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            names = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(names)):
                texts = batch.column("text").filter(pa.array(names == lang)).to_pylist()
                packed, bounds = windows(texts)
                inside = np.zeros(len(packed) + 1, np.int8)
                np.add.at(inside, bounds[::2], 1)
                np.add.at(inside, bounds[1::2], -1)
                found, n = np.unique(packed[np.cumsum(inside[:-1]) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                     pa.array(n)], ["lang", "window", "n"])

    counted = (known.where(picked).select("lang", "text")
               .mapInArrow(count, "lang string, window bigint, n bigint")
               .groupBy("lang", "window").agg(F.sum("n").alias("n")).toPandas())
    number = {lang: k for k, lang in enumerate(languages)}
    return ContextTrees(languages, counted["lang"].map(number).to_numpy(np.int64),
                        counted["window"].to_numpy(np.int64), counted["n"].to_numpy(float))


def identify(docs: DataFrame, trees: ContextTrees, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, judged by their whole text alone.

    ``keep`` names the columns to carry along (default: all); existing columns
    named like the new ones are replaced. A text that is null or has no letter,
    or any text if nothing was learned, is ``und`` with score 0. The score is
    the language's probability among those learned, all equally likely before;
    ties go to the first language in order.
    """
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if trees.languages:
                bits = trees.code_lengths(texts)
                best = bits.argmin(axis=1)
                odds = np.exp2(bits.min(axis=1)[:, None] - bits)
                for i, text in enumerate(texts):
                    if text and any(c.isalpha() for c in text):
                        names[i], scores[i] = trees.languages[best[i]], 1 / odds[i].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(names, pa.string()), pa.array(scores)],
                kept + ["lang_pred", "score"])

    read = docs.select(*dict.fromkeys([*kept, "text"]))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return read.mapInArrow(run, f"{fields}, lang_pred string, score double")
