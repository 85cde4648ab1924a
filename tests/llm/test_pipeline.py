"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import collections

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import mixing, pieces
from tests.llm.test_texts import COMMON

GERMAN = "der schnelle braune Fuchs springt über den faulen Hund während sieben Zauberer Tee kochen und lachen".split()


def test_pipeline_keeps_mixes_and_encodes(spark, tmp_path):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(240):
        lang, words = (("en", COMMON), ("de", GERMAN))[i % 2]
        rows.append((i, " ".join(rng.choice(words, 40 + i % 50)), lang if i % 5 else None, "abc"[i % 3]))
    rows += [(1000 + i, rows[i][1], "en", "a") for i in range(30)]  # exact copies
    rows += [(2000 + i, rows[i][1] + " end", "en", "b") for i in range(30)]  # near copies
    rows += [(3000, None, "en", "a"), (3001, "", "en", "a"), (3002, "12 34 !", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("id", "own", "copies", "copy", "node", "size"):
        docs = docs.withColumn(name, F.lit("kept"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    times = collections.Counter(r.doc_id for r in found)
    assert set(times) <= set(range(240)) and max(times.values()) <= 2
    unique = spark.createDataFrame([(r[3], len(r[1].split())) for r in rows[:240]], "source string, size long")
    taken = collections.Counter()
    for r in found:
        taken[r.source] += len(r.text.split())
    for r in mixing.source_targets(unique).collect():
        assert abs(taken[r.source] - r.target) < 40
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    for r in found:
        assert r.exact and r.own == r.copy == r.id == "kept" and r.text == rows[r.doc_id][1]
        assert r.lang == ("en", "de")[r.doc_id % 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == [1, *library.encode(r.text), 2]


def test_dropping_copies_shuffles_repeated_rows_only(spark):
    rng = np.random.default_rng(10)
    texts = [" ".join(rng.choice(COMMON, 40)) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, "another text"), (None, texts[4]), (None, None), (50, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(set(rows) - {(50, texts[5])})
    plan = kept._jdf.queryExecution().toString()
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())


def test_small_documents_make_up_for_a_long_one(spark):
    rows = [(i, "a", 7 + i % 5) for i in range(900)] + [(5000, "a", 3000), (5001, "b", 900), (5002, "b", 13)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(sized, mixing.source_targets(sized)).where("source = 'a'")
    total, target = mixed.agg(F.sum(F.col("copies") * F.col("size")), F.max("target")).first()
    assert abs(total - target) <= 6
