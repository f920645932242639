"""Vector codes, similar documents and importance draws against plain-Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from logweave.llm import corpus_jobs, jaccard_join, vector_codes
from logweave.llm.jaccard_join import jaccard_groups
from logweave.llm.resampling import importance_ranks, resampled
from logweave.llm.vector_codes import build_ball_tree, encode_vectors, entry_of_points, entry_totals


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def made_up_texts():
    """Edited copies of a few texts, with repeated, short, empty, null and very long ones among them."""
    draw = random.Random(5)
    words = [f"Word{i}" for i in range(400)] + ["the", "of", "É", "x,y", "10"]
    texts = [None, "", " \n\t", "one two", "ONE  two", "one two three four five", "Shared passage " * 30]
    for size in (12, 30, 60, 200):
        base = draw.choices(words, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = draw.choice(words)
            texts.append(" ".join(copy[draw.randrange(3):]))
    return [*texts, texts[-1] + " more", "long text of many words, " * 30_000]


# `row`, `key`, `rank`, `n` and `found` are names that the operators use themselves.
DOCUMENTS = "doc_id bigint, text string, row int, key int, rank int, n int, found int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, 1, 2, 3, 4, 5) for i, t in enumerate(made_up_texts())]
    table(spark, folder, "documents", [*rows, rows[9], rows[12]], DOCUMENTS)
    table(spark, folder, "benchmark", [("a", "word1 WORD2 the the of"), ("b", None), (None, "É 10 new")],
          "item_id string, text string")
    return folder


def expected_groups(rows, words=5, percent=80):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return Counter((d, len(s), min(r[0] for r, h in zip(rows, group) if h == g))
                   for (d, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("unit_shingles", [4_000_000, 150])
def test_similar_documents(spark, folder, unit_shingles, monkeypatch):
    monkeypatch.setattr(jaccard_join, "UNIT_SHINGLES", unit_shingles)  # the smaller one cuts blocks into tiles
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = expected_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert max(Counter(e[2] for e in expected).values()) > 4
    assert Counter(map(tuple, corpus_jobs.similar_document_groups(spark, folder).collect())) == expected
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_other_similarities_and_null_ids(spark):
    rows = [(None, "a b c d e f g"), (None, "a b c d e f g"), (3, "a b c d e f h"), (4, "a b c d"), (5, None)]
    docs = spark.createDataFrame(rows, "id int, body string")
    found = jaccard_groups(docs, 2, 50, "id", "body").collect()
    assert Counter(map(tuple, found)) == Counter([(None, 6, 3), (None, 6, 3), (3, 6, 3), (4, 3, 3), (5, 0, 5)])
    assert {r.component_id for r in jaccard_groups(docs, 2, 90, "id", "body").collect()} == {None, 3, 4, 5}


def test_documents_like_a_benchmark(spark, folder):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def bucket(word):
        return zlib.crc32(word.encode()) % 10_000

    corpus = Counter(bucket(w) for _, t in docs for w in words(t))
    target = Counter(bucket(w) for t in items for w in words(t))
    s, t = sum(corpus.values()), sum(target.values())
    expected = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
                 for b in map(bucket, words(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[3], e[0]))
    ranks = {}
    for rank, e in enumerate(able[:10 * len(able) // 100], 1):
        ranks.setdefault(e[0], []).append(rank)
    found = corpus_jobs.benchmark_like_documents(spark, folder).collect()
    assert Counter(tuple(r[:4]) for r in found) == Counter(expected)
    assert len(ranks) > 1
    assert {r.rank: r.doc_id for r in found if r.rank} == {n: d for d, ns in ranks.items() for n in ns}


def test_draws_by_runs_of_words(spark, folder):
    rows = [(i, "a rare phrase here" if i % 10 == 0 else "here phrase rare a", i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int")
    wanted = spark.createDataFrame([("A rare\nphrase here",)] * 200, "body string")
    settings = {"min_doc_words": 4, "max_words": 2, "target_text": "body"}
    drawn = resampled(docs, wanted, 0.05, **settings)
    assert drawn.columns == docs.columns and drawn.count() == 20
    # Both texts have the same words; only their order can tell them apart.
    assert drawn.where("text like 'a rare%'").count() > 4
    assert importance_ranks(docs, wanted, 0.05, **settings).first().n_features == 7
    assert importance_ranks(docs.limit(0), wanted.limit(0), 0.5, target_text="body").count() == 0


def test_ball_trees_find_the_nearest_entry():
    draw = np.random.default_rng(2)
    for n, dims, high in ((1, 4, 5), (700, 2, 9), (3000, 3, 60), (500, 16, 900), (100, 2, 1)):
        points = draw.integers(-high, high, (n, dims)).astype(np.int32)
        tree, entries = build_ball_tree(points), points[:50].astype(np.int64)
        away = ((points[:, None].astype(np.int64) - entries) ** 2).sum(axis=2)
        codes, errors = entry_of_points(tree, entries)
        assert codes.tolist() == away.argmin(axis=1).tolist() and errors.tolist() == away.min(axis=1).tolist()
        sums, counts = entry_totals(tree, entries)
        assert counts.tolist() == np.bincount(codes, minlength=len(entries)).tolist()
        assert all(sums[e].tolist() == points[codes == e].sum(axis=0).tolist() for e in range(len(entries)))


def test_vector_codes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 200)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(20, 8))
    rows = [(i, [float(x) for x in np.round(centres[i % 20] + draw.normal(size=8) / 9, 3)], i % 3 or None)
            for i in range(900)]
    odd = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 1),
           (-5, [], 1), (950, [1.0] * 4, 1), (10, rows[10][1], 1)]
    table(spark, str(tmp_path), "embeddings", rows + odd, "vec_id bigint, embedding array<float>, label int")
    kept = sorted([*rows, odd[-1]], key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 1024).astype(int)
    books, codes, errors = [], [], 0
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            near = away.argmin(axis=1)
            if turn < 4:
                for e in set(near.tolist()):
                    book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        books.append(book)
        codes.append(near)
        errors = errors + away.min(axis=1)
    by_label = Counter()
    for r, e in zip(kept, errors.tolist()):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    expected = Counter((r[0], "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), by_label[r[2]], digest)
                       for i, r in enumerate(kept))
    assert Counter(map(tuple, corpus_jobs.vector_codes(spark, str(tmp_path)).collect())) == expected


def test_vectors_that_have_no_codes(spark):
    none = spark.createDataFrame([(1, None, "a")], "id int, v array<double>, kind string")
    found = encode_vectors(none, vec_id="id", vector="v", label="kind")
    assert found.codes.count() == 0 and found.codes.columns == ["vec_id", "label", "code", "error"]
    with pytest.raises(ValueError):
        encode_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1)], "vec_id int, embedding array<double>, label int"))
