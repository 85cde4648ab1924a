"""The jobs over a corpus folder against the tokenizer libraries and plain Python, on made-up tables."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import re
import string
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from landfall.llm import jobs, pieces, records
from tests.llm.test_pipeline import GERMAN
from tests.llm.test_texts import COMMON

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
HOSTS = ("a.net", "example.net", "WWW.Example.NET", "example.com", "notexample.com", "x.org", "org", "net", "anet")
PATHS = ("", "/", "/en/", "/en", "/de/x", "/DE/", "/fr/1", "/?q=/fr/", "#/en/", "?/de/")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def fold(doc_id: int, divisor: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % divisor


def found(df) -> dict:
    rows = df.collect()
    by_key = {row[0]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


@pytest.fixture(scope="module")
def docs() -> dict:
    """doc_id to (text, lang, source), with copies, near copies, missing and unusual texts."""
    rng = np.random.default_rng(3)
    made = {}
    for i in range(90):
        lang, known = (("en", COMMON), ("de", GERMAN))[i % 2]
        made[i] = (" ".join(rng.choice(known, 30 + i)), lang, ("a", "b", "c", None)[i % 4])
    for i in range(12):
        made[100 + i] = (made[i][0].upper() if i % 3 else made[i][0] + "\tend", made[i][1], "b")
    odd = [None, "", " \n", "12 34 !", "one two", "One  TWO", "É é x", "日本語 🙂"]
    return made | {200 + i: (text, None, "a") for i, text in enumerate(odd)}


@pytest.fixture(scope="module")
def corpus(spark, docs, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, *row) for i, row in docs.items()],
                          "doc_id long, text string, lang string, source string").write.parquet(
        str(folder / "documents.parquet"))
    urls = [None, "", "no scheme", *(f"http://{h}{p}" for h in HOSTS for p in PATHS)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(
        str(folder / "pages.parquet"))
    return str(folder)


def test_token_ids_and_records(spark, docs, corpus):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    rows = found(jobs.encode_pieces(spark, corpus))
    assert set(rows) == set(docs)
    for i, (text, *_) in docs.items():
        ids = [1, *library.encode(text or ""), 2]
        assert tuple(rows[i][1:4]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                       hashlib.sha256(library.decode(ids).encode()).hexdigest())
    library = Tokenizer.from_file(records.tokenizer_path())
    rows, start = found(jobs.write_records(spark, corpus)), 0
    for i in sorted(docs):
        ids = library.encode(docs[i][0] or "", add_special_tokens=False).ids + [0]
        assert tuple(rows[i][1:4]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_near_duplicates_by_four_words(spark, docs, corpus):
    sets = {}
    for i, (text, *_) in docs.items():
        w = words(text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in docs}
    for a, b in itertools.combinations(docs, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    rows = found(jobs.near_duplicates(spark, corpus).select("doc_id", "n_shingles", "component_id", "kept"))
    assert {i: tuple(r[1:]) for i, r in rows.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in docs}
    # Four near copies, the four English ones in capitals (Ä and Ü stay as they are), and "One  TWO".
    assert sum(group[i] != i for i in docs) == 4 + 4 + 1


def test_mix_takes_whole_copies_near_the_targets(spark, docs, corpus):
    rows = found(jobs.mix_sources(spark, corpus))
    sizes, taken = collections.Counter(), collections.Counter()
    for i, (text, _, source) in docs.items():
        assert rows[i].size == len(words(text)) and rows[i].taken in {k * rows[i].size for k in range(3)}
        sizes[source] += rows[i].size
        taken[source] += rows[i].taken
    # Weights 5, 2, 1 and, for the missing source, 5 again; none may exceed twice its source's size.
    targets, rest, free = {}, 1.5 * sum(sizes.values()), dict(zip(("a", "b", "c", None), (5, 2, 1, 5)))
    while over := [s for s in free if rest * free[s] / sum(free.values()) > 2 * sizes[s]]:
        targets |= {s: 2.0 * sizes[s] for s in over}
        rest -= sum(targets[s] for s in over)
        free = {s: w for s, w in free.items() if s not in over}
    targets |= {s: rest * w / sum(free.values()) for s, w in free.items()}
    for i, (_, _, source) in docs.items():
        assert rows[i].source_size == sizes[source] and math.isclose(rows[i].target, targets[source])
    assert all(abs(taken[s] - targets[s]) <= 10 for s in sizes)


def test_languages_and_held_out_documents(spark, docs, corpus):
    rows = found(jobs.identify_languages(spark, corpus))
    assert all(r.held_out == (fold(i, 3) == 1) and 0 <= r.score <= 1 for i, r in rows.items())
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {200, 201, 202, 203}
    right = [rows[i].lang_pred == lang for i, (_, lang, _) in docs.items() if lang and fold(i, 3) == 1]
    assert np.mean(right) > 0.95


def test_word_counts_of_scored_texts(spark, docs, corpus):
    counts = collections.Counter()
    for i, (text, *_) in docs.items():
        if fold(i, 7) != 2:
            counts.update([*words(text), None])
    total, kinds = sum(counts.values()), len(counts)
    rows = found(jobs.score_texts(spark, corpus))
    assert set(rows) == set(docs)
    for i, (text, *_) in docs.items():
        tokens = [*words(text), None]
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            fold(i, 7) == 2, len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_site_rules_of_pages(spark, corpus):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = found(jobs.judge_urls(spark, corpus))
    assert len(rows) == 3 + len(HOSTS) * len(PATHS)
    for row, (host, path) in zip([rows[k] for k in range(3, len(rows))], itertools.product(HOSTS, PATHS)):
        host, path = host.translate(LOWER), re.split("[?#]", path)[0]
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0])
                and path.startswith("/" + r.partition("/")[2])]
        best = max(fits, key=len, default=None)
        assert tuple(row[1:5]) == (host, path, best, rules.get(best, "allow"))
    assert all(tuple(rows[k][1:5]) == ("", "", None, "allow") for k in range(3))


def test_shards_hold_every_document_once(spark, docs, corpus):
    rows = found(jobs.shard_documents(spark, corpus))
    slots, weights = collections.defaultdict(list), collections.Counter()
    for i, (text, *_) in docs.items():
        raw = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[rows[i].shard].append(rows[i].slot)
        weights[rows[i].shard] += rows[i].size
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(weights.values()) - min(weights.values()) <= 2 * max(r.size for r in rows.values())
