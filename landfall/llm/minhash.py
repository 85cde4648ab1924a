"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Documents with equal sets form one class at once. Classes that share a band of
minima become candidates; a packed signature of the minima's low bits estimates
their similarity by bit counts, and the full sets decide. A bucket's classes
first meet its hub, the member with the fullest buckets: of one text and its many
copies that is the text itself. Wherever a bucket still holds several components,
all its pairs between them are compared, in blocks of bounded size. Shingles that
no other text holds, and outlines of the sets, bound what two texts can share, which
rules out nearly all pairs under the threshold while they are joined. Those left whose signatures are near enough are decided, the nearest first, until
none is left that could join two components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected, extended
from landfall.llm.scratch import written
from landfall.llm.words import SMALL_SLICE_BYTES, mix, shingle_sets, slices

WORDS, PERCENT = 5, 80
#: 32 bands of 4 minima: two documents at 80 % share none with a chance of 5e-8.
BANDS, ROWS, BITS = 32, 4, 2
HASHES = BANDS * ROWS
#: Estimates vary by 0.04 around the truth; candidates this far below are left out.
MARGIN = 0.2
#: Bits of a set's outline. Sets of a few hundred shingles leave most of them free, so that few shingles hide.
OUTLINE = 2048
#: Members on each side of a block in which a bucket's signatures are compared.
BLOCK = 512
#: Pairs whose full texts are compared at a time; links found drop others of the same components.
PAIRS = 1 << 21
_TILE = 1 << 15


def minima(sets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value of each of ``HASHES`` hash functions over each set, one row per set."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
    found = np.full((HASHES, len(ends) - 1), np.iinfo(np.uint32).max, np.uint32)
    values = (sets >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(ends[1:] > ends[:-1])
    starts, i = ends[filled], 0
    while i < len(filled):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _TILE)))
        part = values[starts[i]:starts[j] if j < len(filled) else len(values)]
        at = starts[i:j] - starts[i]
        for k in range(HASHES):
            found[k, filled[i:j]] = np.minimum.reduceat(part * factors[k] + shifts[k], at)
        i = j
    return found.T


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, the packed signature and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            sets, ends = shingle_sets(batch.column("text"), width)
            sizes = np.diff(ends)
            low = minima(sets, ends)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(low), 1))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, row::ROWS].astype(np.uint64))
            lanes = (low & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(low), -1, 64 // BITS)
            packed = (lanes << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)
            sums = [np.append(np.uint64(0), np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
            whole = [pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums]
            many = lambda x: pa.ListArray.from_arrays(
                np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *whole, many(packed), many(keys)],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>, bands array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: agreeing lanes, less those that agree by chance."""
    ones = F.lit(sum(1 << k for k in range(0, 63, BITS)))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for k in range(1, BITS):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, k))
        return F.bit_count(bits.bitwiseAND(ones))

    apart = reduce(Column.__add__, (differing(F.get(a, F.lit(k)), F.get(b, F.lit(k))) for k in range(HASHES * BITS // 64)))
    chance = 1 / (1 << BITS)
    return (1 - apart / HASHES - chance) / (1 - chance)


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", SMALL_SLICE_BYTES):
            (left, l_ends), (right, r_ends) = (shingle_sets(batch.column(c), width) for c in ("text_a", "text_b"))
            linked = []
            for i in range(len(batch)):
                x, y = left[l_ends[i]:l_ends[i + 1]], right[r_ends[i]:r_ends[i + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long")


def unshared(texts: DataFrame, width: int) -> DataFrame:
    """How many shingles of each text (node, text) no other text holds: ``alone``, if there are any.

    They can't be in common with anything, which bounds the text's similarity to all
    others. Nodes with several texts have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            sets, ends = shingle_sets(batch.column("text"), width)
            node = batch.column("node").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(ends))))
            yield pa.RecordBatch.from_arrays([node, pa.array(sets.view(np.int64))], ["node", "shingle"])

    held = texts.select("node", "text").mapInArrow(run, "node long, shingle long").groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node"))
    single = texts.groupBy("node").agg(F.count("*").alias("rows")).where("rows = 1").select("node")
    return held.where("n = 1").groupBy("node").agg(F.count("*").alias("alone")).join(single, "node", "left_semi")


def outlines(texts: DataFrame, width: int) -> DataFrame:
    """Per node with one text (node, text): ``outline``, with a bit set for each shingle, and its number of ``ones``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            sets, ends = shingle_sets(batch.column("text"), width)
            bits = np.zeros((len(batch), OUTLINE), np.uint8)
            bits[np.repeat(np.arange(len(batch)), np.diff(ends)), (sets % np.uint64(OUTLINE)).astype(np.int64)] = 1
            packed = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * packed.shape[1], packed.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), lists, pa.array(bits.sum(axis=1, dtype=np.int64))], ["node", "outline", "ones"])

    found = texts.select("node", "text").mapInArrow(run, "node long, outline array<long>, ones long")
    return found.join(texts.groupBy("node").agg(F.count("*").alias("rows")).where("rows = 1"), "node", "left_semi")


def most_common() -> Column:
    """The most shingles that sides a and b of a pair can share; null if one has no outline.

    A bit that only one side has stands for at least one shingle that the other lacks.
    """
    both = reduce(Column.__add__, (F.bit_count(F.get("outline_a", F.lit(k)).bitwiseAND(F.get("outline_b", F.lit(k))))
                                   for k in range(OUTLINE // 64)))
    return F.least(F.col("size_a") - F.col("ones_a"), F.col("size_b") - F.col("ones_b")) + both


def _across(placed: DataFrame, side: Callable[..., DataFrame]) -> DataFrame:
    """Every pair of a bucket's members (a > b) from different components.

    Members are dealt into parts of about ``BLOCK``, and each two parts of a bucket
    meet under a key of their own, so that a large bucket is spread over tasks.
    """
    parts = F.ceil(F.col("size") / BLOCK)
    dealt = placed.withColumn("own", F.pmod(F.xxhash64("node"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    left = side(dealt, "a", "bucket", F.col("own").alias("i"), F.col("other").alias("j"), F.col("component").alias("x"))
    right = side(dealt, "b", "bucket", F.col("other").alias("i"), F.col("own").alias("j"), F.col("component").alias("y"))
    return left.join(right, ["bucket", "i", "j"]).where("a > b and x != y")


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id and whether it is kept.

    Documents are linked if their sets of distinct ``width``-word shingles share at
    least ``percent`` of their union; component_id is the smallest doc_id reachable,
    and that document is kept. A document without words links with nothing.
    Every row comes back. Rows that repeat a doc_id count as one document in links.
    A null doc_id names no component: such a row takes its group's id, or, alone,
    null, and is kept only then.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(sketch(docs, width), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    classes = written(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
            F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
            F.first("bands").alias("bands")), "classes")

    banded = classes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(banded.join(shared, "bucket"), "members")
    # As a written table, its size is known: while it is small, no text is shuffled to find those of members.
    nodes = written(members.select("node").distinct(), "nodes")
    texts = written(docs.withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi"), "texts")
    signatures = classes.select("node", "n_shingles", "signature", F.col("n_shingles").alias("common"))
    near = estimate(F.col("signature_a"), F.col("signature_b"))
    # Sets of too different sizes cannot share enough, nor those with too little in common with any.
    most = F.least("common_a", "common_b")
    likely = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (
        100 * most >= percent * (F.col("size_a") + F.col("size_b") - most)) & (near >= percent / 100 - MARGIN)

    def side(rows: DataFrame, name: str, *others: str) -> DataFrame:
        return rows.select(*others, F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                           F.col("signature").alias(f"signature_{name}"), F.col("common").alias(f"common_{name}"))

    fullness = members.groupBy("node").agg(F.sum("size").alias("fullness"))
    hubs = members.join(fullness, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("fullness", "node")).alias("b"))
    first = members.withColumnRenamed("node", "a").join(hubs, "bucket").where("a != b").select("a", "b").distinct()
    first = first.join(side(signatures, "a"), "a").join(side(signatures, "b"), "b").where(likely).select("a", "b")
    labels = connected(confirm(first, texts, width, percent))

    placed = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    placed = written(placed.join(mixed.select("bucket"), "bucket"), "mixed")
    crowded = texts.join(written(placed.select("node").distinct(), "nodes"), "node", "left_semi")
    able = signatures.join(unshared(crowded, width), "node", "left").withColumn(
        "common", F.col("common") - F.coalesce("alone", F.lit(0))).where(100 * F.col("common") >= percent * F.col("n_shingles"))
    placed = written(placed.join(able.join(outlines(crowded, width), "node", "left"), "node"), "placed")

    def outlined(rows: DataFrame, name: str, *others: str) -> DataFrame:
        return side(rows, name, *others, F.col("outline").alias(f"outline_{name}"), F.col("ones").alias(f"ones_{name}"))

    enough = F.coalesce(
        (100 + percent) * most_common() >= percent * (F.col("size_a") + F.col("size_b")), F.lit(True))
    left = written(_across(placed, outlined).where(likely & enough).select("a", "b", near.alias("near")).distinct(), "pairs")
    turn = 0
    while count := left.count():
        if turn == 0:
            now = left.groupBy("a").agg(F.max_by("b", "near").alias("b"))
        else:
            now = left.where(F.pmod(F.xxhash64("a", "b", F.lit(turn)), F.lit(count)) < PAIRS).select("a", "b")
        now = written(now, "tested")
        links = written(confirm(now, texts, width, percent), "links")
        if not links.isEmpty():
            labels = extended(labels, links)
        at = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
        left = written(left.join(now, ["a", "b"], "left_anti").join(at("a"), "a", "left").join(at("b"), "b", "left").where(
            F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b", "near"), "pairs")
        turn += 1

    grouped = classes.select(*same, "node").join(labels, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    return sketches.select("doc_id", *same).join(written(grouped, "groups"), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))
