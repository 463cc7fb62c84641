"""Ranked search, whitening and repetition on small tables, against brute force.  All rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketscope.llm import jobs, lexical_search, repetition, whitening

WORDS = "the house and they were walking through this Old town where NOTHING ever changed much é ü 42 x1".split()
DOCS = "doc_id long, text string, source string, doc string, id int, n int, found string, length int"


def documents(spark, texts, ids=None):
    """Documents with columns whose names could clash with those that the operators use."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "s", "x", 7, 8, "y", 9) for i, text in zip(ids, texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty and very long texts, ties and repeated rows."""
    draw = random.Random(5)
    drawn = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(150)]
    copies = ["the same old house, again and again"] * 30
    return [None, "", " \n", "?!", "the-house.town", "x1 " * 30_000, "a b c", *drawn, *copies, "much\n\nmuch\n much \nmuch"]


# ---- ranked search -------------------------------------------------------------------


def terms_of(text):
    lower = str.maketrans(lexical_search.CAPITALS, lexical_search.SMALL)
    return re.findall(lexical_search.TERM, (text or "").translate(lower))


def ranked_by_brute_force(docs, items, top):
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            parts = [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms & c.keys()
            ]
            if sum(parts) > 0:
                scores.append((-sum(parts), math.inf if i is None else i))
        ranked = enumerate(sorted(scores)[:top], 1)
        found += [(item, rank, None if i == math.inf else i, -score) for rank, (score, i) in ranked]
    return found


def searched(spark, monkeypatch, texts, items, ids, top=10, **settings):
    for name, value in settings.items():
        monkeypatch.setattr(lexical_search, name, value)
    asked = spark.createDataFrame(items, "item_id string, text string")
    found = lexical_search.search(documents(spark, texts, ids).repartition(3), asked, top).collect()
    order = lambda row: tuple((x is None, x) for x in row)
    return sorted(map(tuple, found), key=order), sorted(ranked_by_brute_force(zip(ids, texts), items, top), key=order)


def test_search_ranks_as_brute_force(spark, monkeypatch, texts):
    ids = [*range(1, len(texts)), None]
    items = [("a", "The house where nothing changed"), ("b", "same house again"), ("c", None), ("d", "unheard of"),
             ("e", "x1"), ("a", "much"), (None, "42 é"), ("f", "the the the")]
    # Small buckets, so that bounds from the first ones have to rule documents out of the later ones.
    found, expected = searched(spark, monkeypatch, texts, items, ids, FIRST_BUCKET=5, BUCKET_GROWTH=2)
    assert found == expected


def test_search_in_blocks_of_items(spark, monkeypatch, texts):
    items = [(str(i), " ".join(WORDS[i : i + 4])) for i in range(12)]
    found, expected = searched(spark, monkeypatch, texts, items, list(range(len(texts))), top=3, TERMS_TOGETHER=9)
    assert found == expected


def test_search_of_nothing(spark):
    some, none = spark.createDataFrame([("a", "house")], "item_id string, text string"), documents(spark, [])
    assert lexical_search.search(none, some).collect() == []
    assert lexical_search.search(documents(spark, ["house"]), some.limit(0)).collect() == []


def test_lengths_bound_scores_and_rule_out_most_documents():
    draw = np.random.default_rng(2)
    edges = np.arange(0, 4001, 4)
    terms = np.concatenate([np.sort(draw.choice(200, 4, replace=False)) for _ in range(1000)])
    weights = draw.integers(1, 9000, 200)
    impacts = weights[terms] * draw.integers(1, 10_000, 4000)
    lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2 / weights[terms], edges[:-1]))
    bucket = lexical_search.Bucket(np.arange(1000), lengths, edges, terms, impacts)
    asked = np.sort(draw.choice(200, 12, replace=False))
    queries = lexical_search.Queries.of(np.array([0]), [asked], weights)
    exact = np.add.reduceat(np.where(np.isin(terms, asked), impacts, 0), edges[:-1])
    assert (exact <= lengths * queries.bounds[0][0] * (1 + 1e-9)).all()
    least = np.sort(exact)[-10]
    [(query, ids, scores)] = lexical_search.search_bucket(bucket, queries, np.array([least]))
    assert query == 0 and ids.tolist() == np.flatnonzero(exact >= least).tolist()
    assert scores.tolist() == exact[ids].tolist()
    assert list(lexical_search.search_bucket(bucket, queries, np.array([exact.max() * 100]))) == []


# ---- whitening -----------------------------------------------------------------------


VECTORS = "vec_id long, embedding array<float>, doc string, deviation int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, row, "x", 1) for i, row in enumerate(rows)], VECTORS)


def test_whitening_matches_dense_algebra(spark):
    draw = np.random.default_rng(4)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [1.0] * 5 + [math.inf], [1.0, 2.0], [1e30] * 6]
    found = whitening.whiten(vectors(spark, [*good, good[0], *odd]).repartition(3), components=4).collect()
    used = [*good, good[0]]
    x = [[math.floor(1024 * c) + 100_000 for c in row] for row in used]
    n, totals = len(x), [sum(column) for column in zip(*x)]
    assert {r.doc.vec_id: int(r.deviation) for r in found} == {
        i: sum((n * c - s) ** 2 for c, s in zip(row, totals)) for i, row in enumerate(x)
    }
    matrix = np.cov(np.array(x, float).T, bias=True)
    values, directions = np.linalg.eigh(matrix)
    whitened = np.array([r.whitened for r in sorted(found, key=lambda r: r.doc.vec_id)])
    expected = (np.array(x, float) - np.mean(x, axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(found[0].explained, values[::-1][:4] / np.trace(matrix))
    assert found[0].n == n and found[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert [(r.whitened, r.explained, r.deviation) for r in found] == [([], [], 0)] * sum(row is not None for row in rows)


def test_covariance_is_exact_for_large_entries():
    rows = np.array([[2**40, -(2**40) + 1], [-(2**41), 5], [7, 2**40]], np.int64)
    n, (a, b) = len(rows), rows.astype(object).sum(axis=0)
    found = whitening.covariance(n, [a, b], whitening.squares(rows).tolist())
    product = sum(int(x) * int(y) for x, y in rows)
    assert found[0, 1] == found[1, 0] == (n * product - a * b) / n**2


# ---- repetition ----------------------------------------------------------------------


def repeat_lengths_by_brute_force(words, shortest):
    def common(i, j):
        length = 0
        while max(i, j) + length < len(words) and words[i + length] == words[j + length]:
            length += 1
        return length

    best = [max((common(i, j) for j in range(len(words)) if i != j), default=0) for i in range(len(words))]
    return [length if length >= shortest else 0 for length in best]


def test_repeat_lengths():
    draw = random.Random(3)
    for _ in range(400):
        words = draw.choices(range(draw.choice([1, 2, 4, 9])), k=draw.randint(0, 40))
        for shortest in (1, 2, 3, 5):
            found = repetition.repeat_lengths(np.array(words, np.int64), shortest)
            assert found.tolist() == repeat_lengths_by_brute_force(words, shortest), (words, shortest)


def test_repetition_of_texts(spark, texts, monkeypatch):
    found = repetition.measure_repetition(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert {i for start, n in r.repeats for i in range(start, start + n)} == covered


def test_long_or_frequent_repeats_fail(spark):
    draw = random.Random(8)
    fresh = lambda n: " ".join(str(draw.random()) for _ in range(n))
    pasted, phrase = fresh(51), "as was said here before"
    texts = [fresh(600), f"{pasted} {fresh(900)} {pasted}", f"{phrase} {fresh(100)} {phrase}", f"{phrase} {fresh(20)} {phrase}", "too short"]
    found = repetition.measure_repetition(documents(spark, texts)).select(
        "doc.doc_id", repetition.is_too_short_or_repetitive(), repetition.repeats_within_limits()
    )
    assert sorted(map(tuple, found.collect())) == [
        (0, False, True), (1, False, False), (2, False, True), (3, True, False), (4, True, True)
    ]


def test_registered_columns(spark, tmp_path):
    """The jobs' results follow from the operators' and keep every row."""
    folder = str(tmp_path)
    documents(spark, ["the house", None, "again " * 20]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "house")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors(spark, [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]).write.parquet(f"{folder}/embeddings.parquet")
    [best] = jobs.ranked_documents(spark, folder).collect()
    assert (best.item_id, best["rank"], best.doc_id) == (1, 1, 0) and best.score > 0
    rows = jobs.repetitive_documents(spark, folder).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_repeat_words, r.base_failed, r.kept) for r in rows] == [(2, 0, True, False), (0, 0, True, False), (20, 20, True, False)]
    rows = jobs.whitened_embeddings(spark, folder)
    assert rows.count() == 6 and rows.agg(F.max("component")).first()[0] == 2
