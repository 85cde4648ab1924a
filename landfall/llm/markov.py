"""Scoring texts with a hidden Markov language model.

Latent states follow one another and each emits word classes (a hash of the
word); within its class a word has the share that its count gives it. Baum-Welch
counts are gathered from all partitions and added up; a text's likelihood comes
from the scaled forward recursion over all its words.

Texts are encoded once, in blocks: each holds a sorted list of its distinct words
and its texts as positions in that list. So the corpus' word counts, a table as
large as the vocabulary, reach each block with one join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.scratch import written
from landfall.llm.words import SMALL_SLICE_BYTES, slices, word_hashes

STATES = 6
#: Word classes that states emit, as bits of the word's hash.
CLASS_BITS = 14
CLASSES = 1 << CLASS_BITS
#: Passes over one block to part the states, then over all texts learned from.
FIRST_PASSES, PASSES = 30, 3
BLOCK_BYTES = 8 << 20
#: Words of a text that one run of the recursion covers; runs are then chained.
RUN = 256
_BATCH = 2048
_END = np.int64(0x5851F42D4C957F2D)
#: Words of usual taste that every state starts with.
_PRIOR = 3000.0


def encode(docs: DataFrame, learned: Column) -> DataFrame:
    """Blocks of texts (doc_id, text) with their words and how often texts to learn from hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size, rows = TaskContext.get().partitionId(), 0, 0, []

        def block() -> pa.RecordBatch:
            tokens = np.concatenate([r[0] for r in rows])
            lengths = np.concatenate([r[1] for r in rows])
            train = np.concatenate([r[2] for r in rows])
            words, codes = np.unique(tokens, return_inverse=True)
            counts = np.bincount(codes[np.repeat(train, lengths)], minlength=len(words))
            ids = pa.concat_arrays([r[3] for r in rows])
            whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            packed = pa.compress(codes.astype("<u4").tobytes(), "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | number]), whole(ids), whole(pa.array(train)), whole(pa.array(lengths)),
                 pa.array([packed], pa.binary()), pa.array([words.tobytes()], pa.binary()),
                 pa.array([counts.astype("<i8").tobytes()], pa.binary())],
                ["block", "doc_ids", "learned", "lengths", "codes", "words", "counts"])

        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            hashes, bounds = word_hashes(batch.column("text"))
            lengths = np.diff(bounds) + 1
            tokens = np.insert(hashes.view(np.int64), bounds[1:], _END)
            train = batch.column("learned").to_numpy(zero_copy_only=False).astype(bool)
            rows.append((tokens, lengths, train, batch.column("doc_id")))
            size += batch.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                number, size, rows = number + 1, 0, []
        if rows:
            yield block()

    return docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(
        run, "block long, doc_ids array<long>, learned array<boolean>, lengths array<long>, "
             "codes binary, words binary, counts binary")


def word_classes(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _texts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's words as positions in its list, and the texts' lengths."""
    lengths = np.array(row["lengths"], np.int64)
    codes = pa.decompress(row["codes"], 4 * int(lengths.sum()), "zstd", asbytes=True)
    return np.frombuffer(codes, "<u4"), lengths


@dataclass
class Model:
    """Start, transition and emission chances; the class after the last stands for no word."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> Model:
        """From expected counts: a row for each class, then one for each state left, then the starts."""
        emitted, moves, starts = np.split(counts, [CLASSES, CLASSES + STATES])
        usual = (emitted.sum(axis=1, keepdims=True) + 1) / (emitted.sum() + CLASSES)
        emit = (emitted + _PRIOR * usual) / (emitted.sum(axis=0) + _PRIOR)
        part = lambda x: (x + 0.1) / (x + 0.1).sum(axis=-1, keepdims=True)
        return Model(part(starts[0]), part(moves), np.vstack([emit, np.ones(STATES)]))

    @staticmethod
    def first(counts: np.ndarray) -> Model:
        """Before any pass: sticky states, each with its own taste in words."""
        taste = np.random.default_rng(3).gamma(1.0, 1.0, (CLASSES, STATES))
        moves = np.full((STATES, STATES), 0.02) + np.eye(STATES)
        return Model.of(np.vstack([counts[:, None] * taste, 1000 * moves, np.ones((1, STATES))]))

    def expected(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch: expected counts over texts, cut into runs of ``RUN`` words."""
        total = np.zeros((CLASSES + 1 + STATES + 1, STATES))
        for seen in _runs(classes, lengths)[0]:
            ahead = np.empty((*seen.shape, STATES))
            state = np.broadcast_to(self.start, (seen.shape[1], STATES))
            emit = self.emit[seen]
            scale = np.empty(seen.shape)
            for t in range(len(seen)):
                state = (state @ self.move if t else state) * emit[t]
                scale[t] = state.sum(axis=1)
                state = state / scale[t][:, None]
                ahead[t] = state
            back = np.ones((seen.shape[1], STATES))
            moves = np.zeros((STATES, STATES))
            for t in range(len(seen) - 1, 0, -1):
                weighed = back * emit[t] / scale[t][:, None]
                real = (seen[t] < CLASSES)[:, None]
                moves += (ahead[t - 1] * real).T @ weighed
                back = weighed @ self.move.T
                ahead[t - 1] *= back
            for s in range(STATES):
                total[:CLASSES + 1, s] += np.bincount(seen.ravel(), ahead[..., s].ravel(), CLASSES + 1)
            total[CLASSES + 1:-1] += moves * self.move
            total[-1] += ahead[0].sum(axis=0)
        return np.delete(total, CLASSES, axis=0)

    def likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 of each text's chance, over its whole length.

        Each run's recursion starts from every state at once, so that all runs go
        side by side; a text's runs are then chained.
        """
        products, scales = [], []
        batches, first, count = _runs(classes, lengths)
        for seen in batches:
            emit = self.emit[seen]
            state = np.eye(STATES) * emit[0][:, None, :]
            scale = np.zeros(seen.shape[1])
            for t in range(1, len(seen)):
                state = (state.reshape(-1, STATES) @ self.move).reshape(state.shape) * emit[t][:, None, :]
                if t % 16 == 0 or t == len(seen) - 1:
                    size = state.max(axis=(1, 2))
                    state /= size[:, None, None]
                    scale += np.log10(size)
            products.append(state)
            scales.append(scale)
        products, scales = np.concatenate(products), np.concatenate(scales)
        result = np.zeros(len(lengths))
        state = np.broadcast_to(self.start, (len(lengths), STATES)).copy()
        for k in range(int(count.max(initial=0))):
            on = np.flatnonzero(count > k)
            at = first[on] + k
            now = state[on] @ self.move if k else state[on]
            now = np.einsum("ns,nst->nt", now, products[at])
            size = now.sum(axis=1)
            result[on] += np.log10(size) + scales[at]
            state[on] = now / size[:, None]
        return result


def _runs(classes: np.ndarray, lengths: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Cut texts into runs side by side (word by run), padded with ``CLASSES``.

    Also each text's first run and its number of runs.
    """
    count = -(-lengths // RUN)
    first = np.cumsum(count) - count
    starts = np.cumsum(lengths) - lengths
    run_start = np.repeat(starts, count) + RUN * (np.arange(count.sum()) - np.repeat(first, count))
    run_end = np.minimum(run_start + RUN, np.repeat(starts + lengths, count))
    batches = []
    for i in range(0, len(run_start), _BATCH):
        a, b = run_start[i:i + _BATCH], run_end[i:i + _BATCH]
        at = a + np.arange((b - a).max())[:, None]
        batches.append(np.where(at < b, classes[np.minimum(at, len(classes) - 1)], CLASSES))
    return batches, first, count


_COUNTS = ["row", *(f"s{s}" for s in range(STATES))]


def _pass(blocks: DataFrame, model: Model | None, passes: int = 1) -> np.ndarray:
    """Expected counts of all blocks' texts to learn from, added up across partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, lengths = _texts(row)
                train = np.array(row["learned"], bool)
                classes = word_classes(np.frombuffer(row["words"], "<i8"))[codes[np.repeat(train, lengths)]]
                now = model or Model.first(np.bincount(classes, minlength=CLASSES).astype(float))
                for left in range(passes, 0, -1):
                    counts = now.expected(classes, lengths[train])
                    now = Model.of(counts) if left > 1 else now
                kept = np.flatnonzero(counts.any(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept), *(pa.array(counts[kept, s]) for s in range(STATES))], _COUNTS)

    spread = blocks.select("learned", "lengths", "codes", "words").mapInArrow(
        run, "row long, " + ", ".join(f"{c} double" for c in _COUNTS[1:]))
    added = spread.groupBy("row").agg(*(F.sum(c).alias(c) for c in _COUNTS[1:])).toPandas()
    counts = np.zeros((CLASSES + STATES + 1, STATES))
    counts[added["row"]] = added[_COUNTS[1:]]
    return counts


def learn(blocks: DataFrame) -> Model | None:
    """Train on encoded blocks; None if there is nothing to learn from.

    What reaches Spark's driver is one row per word class, whatever the corpus holds.
    """
    taught = blocks.where(F.exists("learned", lambda x: x))
    one = taught.agg(F.min("block")).first()[0]
    if one is None:
        return None
    model = Model.of(_pass(taught.where(F.col("block") == one), None, FIRST_PASSES))
    for _ in range(PASSES):
        model = Model.of(_pass(taught, model))
    return model


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text (doc_id, text) after learning from those that ``learned`` picks.

    Tokens are lower-cased words and one end per text; a null text is an empty one.
    Returns doc_id, learned, n_tokens, n_known (tokens seen while learning),
    train_tokens (all of those), base_score (log10 chance by add-one word counts) and
    score (log10 chance by the model). Rows that repeat a doc_id are scored each.
    """
    blocks = written(encode(docs, learned), "blocks")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = (np.frombuffer(row[c], "<i8") for c in ("words", "counts"))
                for i in range(0, len(words), 1 << 16):
                    part = words[i:i + (1 << 16)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part), pa.array(np.full(len(part), row["block"])), pa.array(counts[i:i + (1 << 16)])],
                        ["word", "block", "n"])

    listed = blocks.select("block", "words", "counts").mapInArrow(entries, "word long, block long, n long")
    same = Window.partitionBy("word")
    counted = written(listed.select(
        "word", "block", F.sum("n").over(same).alias("n"),
        (F.min("block").over(same) == F.col("block")).alias("first")), "counted")
    by_class = counted.where("first and n > 0").groupBy(
        F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")).agg(F.sum("n"), F.count("*")).collect()
    tokens, kinds = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for number, n, distinct in by_class:
        tokens[number], kinds[number] = n, distinct
    every, distinct = int(tokens.sum()), int(kinds.sum())
    model = learn(blocks)

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        codes, lengths = _texts(row)
        words = np.frombuffer(row["words"], "<i8")
        counts = right["n"].to_numpy()[np.argsort(right["word"].to_numpy())]
        classes = word_classes(words)
        starts = np.cumsum(lengths) - lengths
        add = lambda x: np.add.reduceat(x[codes], starts)
        base = np.log10((counts + 1) / (every + distinct + 1))
        within = np.log10((counts + 1) / (tokens[classes] + kinds[classes] + 1))
        chance = add(base) if model is None else add(within) + model.likelihood(classes[codes], lengths)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "learned": pa.array(row["learned"], pa.bool_()),
            "n_tokens": lengths, "n_known": add((counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(lengths), every), "base_score": add(base), "score": chance})

    return blocks.drop("counts").groupBy("block").cogroup(
        counted.select("block", "word", "n").groupBy("block")).applyInArrow(
        scored, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
