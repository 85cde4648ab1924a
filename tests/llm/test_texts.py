"""Text operators against the tokenizer libraries and brute-force versions, on small made-up rows."""

from __future__ import annotations

import collections
import math
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import components, language, markov, minhash, mixing, pieces, records

# Made up for the tests: odd white space, control strings, scripts and lengths.
ODD = ["", None, " ", "  a   b ", "a\n\nb \n c", "<s> </s> <0x41> <|endoftext|>", "▁x ▁▁", "日本語 テスト 🙂",
       "it's don't", "x" * 3000, "a\x00b", "end.\nStart, again", "word " * 2000]
COMMON = "the quick brown fox jumps over the lazy dog while seven wizards boil tea near an old river".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, ODD[3]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))


def test_piece_ids_equal_the_library(odd_docs):
    path = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode(pieces.encode(odd_docs, path), path).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        want = [1, *library.encode(row.text or ""), 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)


def test_records_hold_the_librarys_ids_in_order(odd_docs):
    path = records.tokenizer_path()
    library = Tokenizer.from_file(path)
    index = records.write(odd_docs, path)
    rows = sorted(records.read(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(ODD))]
    at = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at and ids == library.encode(text, add_special_tokens=False).ids + [0]
        at += len(ids)
    one = index.where("doc_id = 4").first()
    with open(one.file.removeprefix("file:"), "rb") as file:
        file.seek(one.offset)
        payload = records.read_frame(file)
        assert len(payload) == 8 + 2 * one.n_tokens and one.length == len(payload) + 16
        file.seek(one.offset + 1)
        with pytest.raises(ValueError):
            records.read_frame(file)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(COMMON, 60)) for _ in range(30)]
    for base in texts[:8]:  # near copies on both sides of the threshold
        for edits in (0, 1, 1, 2, 3):
            words = base.split()
            for at in rng.integers(0, 60, edits):
                words[at] = "changed"
            texts.append(" ".join(words))
    texts += ["", None, "one two", "One  TWO", "one"]
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    for i, own in enumerate(sets):
        assert (got[i + 10].n_shingles, got[i + 10].component_id) == (len(own), root[i] + 10)
        assert got[i + 10].kept == (root[i] == i)


def test_copies_that_resemble_only_their_original_are_all_linked(spark):
    # Made-up texts: each copy changes two other places, so that two copies share under 80 %.
    rng = np.random.default_rng(11)
    base = [f"w{k}" for k in range(124)]
    texts = []
    for _ in range(1200):
        words = base.copy()
        for at in rng.choice(np.arange(4, 120), 2, replace=False):
            words[at] = f"changed{rng.integers(1 << 40)}"
        texts.append(" ".join(words))
    texts.insert(700, " ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert minhash.near_duplicates(docs).where("component_id != 0").count() == 0


def test_outlines_bound_what_two_texts_share(spark):
    # Made-up texts: each changes ten places of one text, so that any two are near each other but under 80 %.
    rng = np.random.default_rng(12)
    texts = []
    for i in range(40):
        words = [f"w{k}" for k in range(200)]
        for k in rng.choice(200, 10, replace=False):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    texts += [texts[0] + " end", "", "one two"]
    sets = [{tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for w in map(str.split, texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    sized = minhash.outlines(docs, 5).join(spark.createDataFrame([(i, len(s)) for i, s in enumerate(sets)], "node long, size long"), "node")
    side = lambda name: sized.select(*(F.col(c).alias(f"{c}_{name}") for c in sized.columns))
    found = side("a").join(side("b"), F.col("node_a") > F.col("node_b")).select(
        "node_a", "node_b", minhash.most_common().alias("most")).collect()
    assert len(found) == 43 * 42 // 2
    possible = 0
    for r in found:
        a, b = sets[r.node_a], sets[r.node_b]
        assert r.most >= len(a & b)
        possible += bool(a and b) and 180 * r.most >= 80 * (len(a) + len(b))
    linked = sum(bool(a and b) and 100 * len(a & b) >= 80 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert 1 <= linked <= possible <= linked + 5


def test_components_of_paths_stars_and_later_links(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    links += [tuple(map(int, rng.integers(300, 400, 2))) for _ in range(60)]
    later = [(120, 210), (1, 350), (500, 501), (501, 502), (7, 230), (205, 206)]

    def smallest(pairs):
        root = {n: n for pair in pairs for n in pair}
        for _ in root:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return {n: r for n, r in root.items() if n != r}

    table = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    rows = lambda labels: [tuple(r) for r in labels.select("node", "component").collect()]
    labels = components.connected(table(links))
    assert sorted(rows(labels)) == sorted(smallest(links).items())
    more = components.extended(labels, table(later))
    assert sorted(rows(more)) == sorted(smallest(links + later).items())
    assert rows(components.connected(table([]))) == []


def test_mix_meets_targets_with_whole_copies(spark):
    rows = [(i, "abc"[min(i % 5, 2)] if i % 7 else None, 10 + i * 37 % 400) for i in range(3000)] + [(9000, "a", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sized).collect()
    every = sum(r[2] for r in rows)
    assert sum(t.target for t in targets) == pytest.approx(1.5 * every)
    assert all(t.target <= 2 * t.source_size for t in targets)
    mixed = mixing.mix(sized, mixing.source_targets(sized)).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    for target in targets:
        own = [r for r in mixed if r.source == target.source]
        assert abs(sum(r.copies * r.size for r in own) - target.target) <= 10
        assert all(math.floor(target.target / target.source_size) <= r.copies <= 2 for r in own if r.size)
    again = mixing.mix(sized.repartition(7), mixing.source_targets(sized)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix(sized.limit(0), mixing.source_targets(sized.limit(0))).count() == 0


def test_languages_of_held_out_texts(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    trees = language.learn(docs.where("doc_id % 3 != 0"))
    held = language.identify(docs.where("doc_id % 3 = 0"), trees, ["lang"])
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, trees).collect()} == {("und", 0.0)}
    assert language.learn(docs.limit(0)).languages == []


def test_code_lengths_do_not_depend_on_texts_before():
    # Made-up texts of random letters, with more distinct windows than are remembered.
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 200_000)) for _ in range(6)]
    packed, _ = language.windows(texts[:1])
    found, n = np.unique(packed, return_counts=True)
    learned = lambda: language.ContextTrees(["one", "two"], np.arange(len(found)) % 2, found.astype(np.int64), n)
    used = learned()
    for other in texts[1:4]:
        used.code_lengths([other])
    alone = np.concatenate([learned().code_lengths([text]) for text in texts])
    assert np.array_equal(used.code_lengths(texts), alone)


def test_word_counts_and_likelihood(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect()
    counts = collections.Counter()
    tokens = {d.doc_id: [*(d.text or "").encode().lower().split(), None] for d in docs}
    learned = lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    for i, words in tokens.items():
        counts.update(words if learned(i) else [])
    every = sum(counts.values())
    frame = spark.createDataFrame(docs)
    rows = markov.score(frame, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2).collect()
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (every + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.train_tokens == every and row.base_score == pytest.approx(base)
    held = [r for r in rows if not r.learned]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_likelihood_equals_the_plain_recursion():
    rng = np.random.default_rng(2)
    model = markov.Model.first(rng.integers(0, 50, markov.CLASSES).astype(float))
    lengths = np.array([1, 5, markov.RUN, markov.RUN + 1, 900])
    classes = rng.integers(0, markov.CLASSES, lengths.sum())
    for got, text in zip(model.likelihood(classes, lengths), np.split(classes, np.cumsum(lengths)[:-1])):
        state, want = model.start, 0.0
        for k, c in enumerate(text):
            state = (state @ model.move if k else state) * model.emit[c]
            want += math.log10(state.sum())
            state = state / state.sum()
        assert got == pytest.approx(want)
