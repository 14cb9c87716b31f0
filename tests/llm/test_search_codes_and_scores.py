"""Ranked search and vector codes against brute force, the quality trees on held-out labels."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.llm import quality_trees, ranked_search, vector_codes
from courtline.llm.hot_keys import join_spread

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, items, best):
    terms = {i: Counter(t.translate(SMALL) for t in TERM.findall(text or "")) for i, text in docs}
    terms = {i: held for i, held in terms.items() if held}
    n, total = len(terms), sum(held.total() for held in terms.values())
    holders = Counter(t for held in terms.values() for t in held)
    for item, text in items:
        asked, scores = [t.translate(SMALL) for t in TERM.findall(text or "")], []
        for i, held in terms.items():
            m = 100 - 75 + 75 * held.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t in asked if held[t]), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:best]):
            yield item, rank + 1, i, -score


def test_search_equals_brute_force(spark, data_root, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 16)
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text").collect()]
    items += [(900, "Öl öl ÖL, a_b-c 7x7"), (901, None), (902, ""), (903, "?!"), (904, "nowhere-to-be-found"), (905, "the the of")]
    odd = [(90_000 + i, "öl ÖL A b\x00c 7X7") for i in range(40)] + [(91_000, None), (91_001, ""), (91_002, "..."), (91_003, "the " * 300_000)]
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id long, text string"))
    found = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), best=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search([tuple(r) for r in docs.collect()], items, 7))


def test_search_of_odd_tables_and_in_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([("b", "red fox", 1), (None, "red fox", 2), ("a", "red fox", 3), ("c", "blue whale", 4), ("c", "blue", 5)], "doc_id string, text string, score int")
    items = spark.createDataFrame([(1, "fox"), (1, "whale"), (None, "fox"), (2, "blue")], "item_id int, text string")
    expected = [(1, 1, None), (1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "c"), (2, 2, "c"), (None, 1, None), (None, 2, "a"), (None, 3, "b")]
    for chars in (1000, 5):
        monkeypatch.setattr(ranked_search, "QUERY_CHARS", chars)
        found = [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.best_documents(docs, items).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def plain_codes(vectors):
    """Codes, errors and codebooks for (id, label, vector) rows, each part compared with every entry."""
    rows = sorted(vectors)
    numbers = np.floor(np.array([v for *_, v in rows], float) * 1024).astype(np.int64)
    width, codes, errors, books = numbers.shape[1] // 4, [], 0, []
    for part in np.split(numbers, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            squares = ((part[:, None] - book) ** 2).sum(2)
            owner = squares.argmin(1)
            for entry in set(owner.tolist()) if turn < 4 else ():
                book[entry] = part[owner == entry].sum(0) // (owner == entry).sum()
        codes.append(owner)
        errors = errors + squares.min(1)
        books += book.ravel().tolist()
    assert len(books) == 4 * min(256, len(rows)) * width
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, (i, *_) in enumerate(rows)}, books


@pytest.mark.parametrize("n", [40, 1500])
def test_codes_equal_exhaustive_comparison(spark, n, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAF", 8)
    draw = np.random.default_rng(n)
    vectors = np.where(np.arange(n)[:, None] % 3, draw.normal(0, 0.2, (n, 8)), 0.125)  # a third are equal
    rows = [(i, None if i % 5 == 0 else i % 5, v) for i, v in zip(draw.permutation(n).tolist(), vectors.astype(np.float32).tolist(), strict=True)]
    codes, books = plain_codes([(i, label or 0, v) for i, label, v in rows])
    odd = [(-1, 1, None), (-2, 1, []), (-3, 1, [None] * 8), (-4, 1, [float("nan")] + [0.0] * 7), (-5, None, [float("-inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").repartition(3)
    found = vector_codes.code_report(table).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == n
    labels, by_label = {i: label for i, label, _ in rows}, defaultdict(int)
    for i, (_, error) in codes.items():
        by_label[labels[i]] += error
    assert all(r.label_error == by_label[labels[r.vec_id]] for r in found)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}


def test_codes_of_an_empty_table(spark):
    assert vector_codes.code_report(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_join_spread_equals_a_plain_join(spark, monkeypatch):
    monkeypatch.setattr("courtline.llm.hot_keys.HOT", 2)
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else min(i % 11, 4)) for i in range(500)] + [(500, 77)], "id int, k int")
    totals = rows.where("k is null or k < 77").groupBy("k").count().selectExpr("k as key", "count as size")
    expected = {r.k: r["count"] for r in rows.groupBy("k").count().collect()} | {77: None}
    found = join_spread(rows, rows.k, totals).collect()
    assert len(found) == 501 and all((r.found and r.found["size"]) == expected[r.k] for r in found)


def test_quality_trees_predict_held_out_labels(spark, data_root, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    found = quality_trees.quality_scores(documents, labels)
    marks = {r.doc_id: r.quality for r in labels.collect()}
    rows = [r for r in found.collect() if r.held_out and r.doc_id in marks]
    assert len(rows) > 50 and np.mean([r.predicted == marks[r.doc_id] for r in rows]) >= 0.95
    # the labels of held-out documents change nothing
    turned = labels.withColumn("quality", quality_trees.F.when(quality_trees.held_out(labels.doc_id), 1 - labels.quality).otherwise(labels.quality))
    assert sorted(map(tuple, quality_trees.quality_scores(documents, turned).collect())) == sorted(map(tuple, found.collect()))


def test_quality_trees_on_odd_rows(spark):
    good, bad = "Some words, and more of them. " * 5, "### $$$ %%% &&& " * 5
    rows = [(i, good + str(i) if i % 2 else bad + str(i), 9) for i in range(80)] + [(100, None, 1), (101, "", 1), (None, good, 1), (102, good * 20_000, 1), (103, " \n ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(1, 1), (3, None), (None, 0)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_trees.quality_scores(docs, labels).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert all(found[i].predicted == i % 2 for i in range(80)) and found[102].predicted == 1
    assert found[100].score == found[101].score == found[103].score and not found[None].held_out
    same = {r.score for r in quality_trees.quality_scores(docs, labels.where("quality = 1")).collect()}
    assert len(same) == 1  # one kind of label teaches nothing
    assert quality_trees.quality_scores(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality_trees.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_flattened_trees_equal_a_walk_through_each():
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(400, len(quality_trees.STATISTICS)))
    model = quality_trees.fit(rows, rows[:, 0] + rows[:, 3] > 0)
    for row, score in zip(rows[:50], model.scores(rows[:50]), strict=True):
        total = model.start
        for statistic, bound, value in zip(model.statistic, model.bound, model.value, strict=True):
            at = 0
            while at < len(statistic):
                at = 2 * at + (2 if row[statistic[at]] > bound[at] else 1)
            total += value[at - len(statistic)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
