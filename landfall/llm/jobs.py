"""Runnable jobs over a corpus folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (balltree, collisions, kmeans, language, lexical, markov, minhash, mixing, pieces, records,
                          sharding, urls, vectors)
from landfall.llm.scratch import written
from landfall.sources.tables import read_table


def _remainder(divisor: int):
    """A document's fold: the crc32 of its doc_id as text, modulo a divisor."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    path = pieces.model_path()
    ids = pieces.encode(docs, path).select("doc_id", "ids")
    return pieces.decode(ids, path).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    trees = language.learn(docs.where(_remainder(3) != 1))
    return language.identify(docs, trees, ["doc_id"]).select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    sized = written(read_table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    targets = written(mixing.source_targets(sized), "targets")
    return mixing.mix(sized, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL, and the site rule behind it."""
    return urls.judge(read_table(spark, root, "pages").select("page_id", "url")).drop("url")


def write_records(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as binary records and describe them as read back."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return records.read(records.write(docs, records.tokenizer_path())).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def _twentieth():
    return F.col("id") % 20 == 0


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest products of a twentieth of the vectors with all others, in 64ths."""
    rows = vectors.usable(read_table(spark, root, "embeddings"))
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * 64))
    found = balltree.top_products(written(rows.withColumn("vector", steps), "steps"), _twentieth(), 20)
    return found.withColumn("score", F.col("score").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest found for a twentieth of the vectors among all others."""
    rows = vectors.usable(read_table(spark, root, "embeddings")).where(F.exists("vector", lambda x: x != 0))
    return collisions.nearest(written(rows, "vectors"), _twentieth(), 20)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles, and the one of each that stays."""
    return minhash.near_duplicates(read_table(spark, root, "documents"), width=4)


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document by a model learned from six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    return markov.score(docs, _remainder(7) != 2).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors of 64 components, in 256ths, in 40 clusters after five moves of the centroids."""
    whole = (F.size("embedding") == 64) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = written(read_table(spark, root, "embeddings").where(whole).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")), "steps")
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    starts = [r.vector for r in steps.orderBy(drawn.asc_nulls_last(), "vector").limit(40).collect()]
    found, centres = kmeans.cluster(steps, starts, 5)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each of the 40 clusters.
    each = centres.join(sums, "cluster").select(
        "cluster", "cluster_inertia", F.lit(sums.agg(F.sum("cluster_inertia")).first()[0]).alias("inertia"),
        F.sha2(F.array_join(F.col("centre").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(each), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, alike in length and script."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (size + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same"), (size / F.greatest(F.length(text), F.lit(1))).alias("script"))
    placed = sharding.shard(docs, F.col("size"), [F.log("size"), F.col("script")], F.col("same"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item by shared terms."""
    return lexical.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), 50)
