"""Ranked lexical search that reads impact-sorted lists until the best documents are certain.

A document's score for a query is a sum over the query's terms, each term's
weight times its impact in the document. The corpus is indexed in shards of
documents. In a shard, a query reads its terms' lists side by side, highest
impact first, and never looks a document up. What has been read gives a
document's lower bound; the upper bound adds, for every list in which it has not
turned up, the impact that the list stands at. Reading goes on until no other
document can reach the best ones, nor any of these still change: so membership,
ties and scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.scratch import written
from landfall.llm.words import byte_values, slices, word_hashes

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERMS = byte_values([b for b in range(128) if not chr(b).isalnum()])
#: Text that one shard of the index covers, about.
SHARD_BYTES = 8 << 20
#: Terms of queries that are searched together; their lists of weights go to all tasks.
TOGETHER = 1 << 18
#: Entries read from each list at first; every further step doubles what has been read.
FIRST_READ = 64
_INDEX = "doc_ids array<long>, lengths array<long>, terms binary, ends binary, docs binary, counts binary"


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and by term and text how often the text holds it."""
    hashes, bounds = word_hashes(texts, TERMS)
    hashes = hashes.view(np.int64)
    lengths = np.diff(bounds)
    row = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((row, hashes))
    hashes, row = hashes[order], row[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(fresh)
    return lengths, hashes[at], row[at], np.diff(np.append(at, len(row)))


def index(docs: DataFrame) -> DataFrame:
    """Shards of whole texts (doc_id, text): the documents' lengths and, by term, who holds it how often.

    Texts without a term, null ones too, have a length of 0. Lists are packed:
    ``terms`` as 64-bit hashes, ``ends`` of their lists in ``docs`` and ``counts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SHARD_BYTES):
            lengths, term, row, count = _counted(batch["text"])
            last = np.flatnonzero(np.append(term[1:] != term[:-1], True)) if len(term) else np.zeros(0, np.int64)
            whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            packed = lambda x, kind: pa.array([x.astype(kind).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [whole(batch["doc_id"].cast(pa.int64())), whole(pa.array(lengths, pa.int64())), packed(term[last], "<i8"),
                 packed(last + 1, "<u4"), packed(row, "<u4"), packed(count, "<u4")],
                ["doc_ids", "lengths", "terms", "ends", "docs", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, _INDEX)


def best(lists: list[tuple[np.ndarray, np.ndarray]], size: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents of highest score above 0, then smallest id, and all of equal rank: (documents, scores).

    Each list holds the documents of a term and their parts of the score, highest
    first. Only the lists' next entries are ever read.
    """
    lower, read = np.zeros(size, np.int64), FIRST_READ
    begun, open_ = 0, lists
    while True:
        for docs, parts in open_:
            lower[docs[begun:read]] += parts[begun:read]
        open_ = [x for x in open_ if len(x[0]) > read]
        # What each unfinished list can still give, and to whom: all that it has not shown yet.
        ahead = [parts[read] for _, parts in open_]
        upper = lower + sum(ahead)
        for (docs, _), part in zip(open_, ahead):
            upper[docs[:read]] -= part
        bar = max(1, np.partition(lower, -k)[-k]) if size > k else 1
        found = np.flatnonzero(upper >= bar)
        if (upper[found] == lower[found]).all():
            break
        begun, read = read, 2 * read
    order = found[np.lexsort((ids[found], -lower[found]))][:k]
    return order, lower[order]


def _search(shards: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], average: tuple[int, int], k: int) -> DataFrame:
    """The k best of every shard for each query, given as its terms and their weights."""
    every, words = average

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                names, lengths = batch["doc_ids"][i].values, batch["lengths"][i].values.to_numpy()
                ids = names.fill_null(-1 << 63).to_numpy()
                terms, ends, docs, counts = (
                    np.frombuffer(batch[c][i].as_py(), kind) for c, kind in
                    (("terms", "<i8"), ("ends", "<u4"), ("docs", "<u4"), ("counts", "<u4")))
                counts = counts.astype(np.int64)
                length = 50 + 50 * lengths * every // words
                impact = 1_000_000_000 * counts // (1000 * counts + 20 * length[docs])
                # Every list by falling impact.
                term = np.repeat(np.arange(len(terms)), np.diff(ends, prepend=np.uint32(0)).astype(np.int64))
                order = np.lexsort((-impact, term))
                docs, impact = docs[order], impact[order]
                found = []
                for query, (own, weights) in queries.items():
                    at = np.minimum(np.searchsorted(terms, own), len(terms) - 1) if len(terms) else own[:0]
                    lists = [(docs[a:b], w * impact[a:b]) for t, o, w in zip(at, own, weights) if terms[t] == o
                             for a, b in [(int(ends[t - 1]) if t else 0, int(ends[t]))]]
                    if lists:
                        some, score = best(lists, len(ids), ids, k)
                        found.append((np.full(len(some), query), some, score))
                query, some, score = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), names.take(pa.array(some)), pa.array(score)], ["query", "doc_id", "score"])

    return shards.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Each item's k best documents (doc_id, text) by the terms of the item's text (item_id, text).

    With N documents that hold a term and L terms in all of them, a term that df
    documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))). Its impact, where
    a document of n terms holds it tf times, is 10**9 tf div (1000 tf + 20 m), with
    m = 50 + 50 n N div L. Letters A-Z count as lower case; all else counts as it is.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0: the
    highest first, equal ones by smaller doc_id. Items without a known term have
    no rows. Rows that repeat an item_id form one item with the terms of all; a
        null item_id is one like any other. Documents that repeat a doc_id are ranked
    each; a null one comes before others of equal score. Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    shards = written(index(docs), "index")
    every, words = shards.select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends in zip(batch["terms"], batch["ends"]):
                terms, ends = np.frombuffer(terms.as_py(), "<i8"), np.frombuffer(ends.as_py(), "<u4")
                for i in range(0, len(terms), 1 << 16):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(terms[i:i + (1 << 16)]),
                         pa.array(np.diff(ends, prepend=np.uint32(0))[i:i + (1 << 16)].astype(np.int64))], ["term", "n"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, term, row, _ = _counted(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(row)), pa.array(term)], ["item_id", "term"])

    wanted = items.select(F.col("item_id").cast("long"), "text").mapInArrow(asked, "item_id long, term long").distinct()
    held = shards.select("terms", "ends").mapInArrow(listed, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(every) + 2) / (2 * F.col("df") + 1)))
    by_item = wanted.join(held, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0").groupBy(
        "item_id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("terms"))
    queries = written(by_item, "queries")
    # Queries go to all tasks in blocks of bounded size.
    blocks = (queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // TOGETHER + 1
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        own = {i: tuple(np.array(x, np.int64) for x in zip(*r.terms)) for i, r in enumerate(rows)}
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query long, item_id long")
        part = _search(shards, own, (every, words or 1), k).join(F.broadcast(names), "query").drop("query")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
