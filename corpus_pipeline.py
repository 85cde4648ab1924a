"""Turning raw documents into token ids to train on, stage by stage.

``run`` applies the stages to a corpus folder's ``documents``; each stage reads
what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import language, minhash, mixing, pieces
from landfall.llm.scratch import written
from landfall.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter. Fill in missing labels."""
    found = language.identify(docs, language.learn(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 %.

    Rows without a doc_id can't be told apart and stay.
    """
    found = minhash.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows"))
    # Most documents are kept and come once. Only the others' ids are looked up, and only repeated rows compared.
    others = written(found.where("not kept or rows > 1"), "others")
    repeated = docs.join(others.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others, "doc_id", "left_anti").unionByName(repeated).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares of words."""
    sized = written(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    taken = mixing.mix(sized, written(mixing.source_targets(sized), "targets"))
    copies = written(taken.groupBy("doc_id", "source").agg(F.max("copies").alias("copies")).where("copies > 0"), "copies")
    # Whole documents travel as one column, so that none of theirs can clash with those of the mix.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
    mixed = whole.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return mixed.select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's packed SentencePiece ids, and whether they decode to the same text."""
    path = pieces.model_path()
    coded = pieces.decode(pieces.encode(docs, path), path)
    return coded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
