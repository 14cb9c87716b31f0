"""The best documents for each query text, by an exact BM25 score in whole numbers.

Documents become sparse vectors over the queries' terms.  Each task builds ball
trees over the documents it reads.  A ball knows its documents' mean vector and how
far the furthest lies from it, so no document inside can score above
``query . mean + |query| * radius``.  Each query opens the most promising balls first and
stops when none can hold a better document than those it has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from courtline.functions.workers import ship_by_value
from courtline.llm.components import stored

BEST = 10
#: Documents that share a tree, and that a ball may hold without being divided.
BLOCK, LEAF = 8192, 256
#: Characters of queries that are searched in one pass over the documents.
QUERY_CHARS = 20_000_000
#: Letters and digits stay, capital letters become small, other ASCII characters separate terms; bytes of other characters stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))


def term_counts(text: bytes | None) -> Counter:
    """How often each term is in a UTF-8 text."""
    return Counter((text or b"").translate(TERM_BYTES).split())


class SparseRows:
    """Rows of (column, value) pairs, one after another."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, sizes: np.ndarray):
        self.columns, self.values, self.sizes = columns, values, sizes
        self.row, self.ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)

    def some(self, chosen: np.ndarray) -> SparseRows:
        sizes = self.sizes[chosen]
        at = np.repeat(self.ends[chosen] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return SparseRows(self.columns[at], self.values[at], sizes)

    def one(self, i: int, width: int) -> np.ndarray:
        dense, inside = np.zeros(width), slice(self.ends[i] - self.sizes[i], self.ends[i])
        dense[self.columns[inside]] = self.values[inside]
        return dense

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Each row's inner product with a dense vector."""
        return np.bincount(self.row, self.values * dense[self.columns], len(self.sizes))


class Leaf:
    """A ball's documents, listed by term."""

    def __init__(self, places: np.ndarray, rows: SparseRows, points: np.ndarray):
        order = np.argsort(rows.columns, kind="stable")
        self.places, self.terms, self.row, self.points = places, rows.columns[order], rows.row[order], points[order]

    def scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The exact score of each document for a query."""
        low, high = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right")
        sizes = high - low
        at = np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        out = np.zeros(len(self.places), np.int64)
        np.add.at(out, self.row[at], self.points[at] * np.repeat(counts, sizes))
        return out


def ball_tree(terms: np.ndarray, points: np.ndarray, sizes: np.ndarray, weights: np.ndarray, queries: SparseRows) -> tuple[list, np.ndarray]:
    """Balls, each a pair of balls' places or a ``Leaf``, and the most that a document in each could score for each query.

    ``points`` is what a term adds to a document's score each time it is in the
    query. In the geometry the term's weight is on the query's side, which rules out more balls than having it on the documents'.
    """
    weights = np.maximum(weights, 1)
    weighted = SparseRows(queries.columns, queries.values * weights[queries.columns], queries.sizes)
    squared = SparseRows(queries.columns, weighted.values**2, queries.sizes)
    whole = SparseRows(terms, points / weights[terms], sizes)
    exact = SparseRows(terms, points, sizes)
    balls, most, waiting = [None], [None], [(0, np.arange(len(sizes)))]
    while waiting:
        at, places = waiting.pop()
        rows = whole.some(places)
        squares = np.bincount(rows.row, rows.values**2, len(places))
        mean = np.bincount(rows.columns, rows.values, len(weights)) / len(places)
        radius = np.sqrt(np.maximum(squares - 2 * rows.dot(mean) + mean @ mean, 0).max() + 1e-9 * (squares.max() + 1))
        lengths = np.sqrt(squared.dot((mean > 0).astype(float)))  # terms that no document inside has can't add to a score
        most[at] = (weighted.dot(mean) + lengths * radius) * (1 + 1e-9)  # never too low for rounding
        if len(places) <= LEAF:
            balls[at] = Leaf(places, rows, exact.some(places).values)
            continue
        away = lambda i: squares - 2 * rows.dot(rows.one(i, len(weights)))
        first = int(away(0).argmax())
        from_first = away(first)
        order = np.argsort(from_first - away(int(from_first.argmax())), kind="stable")
        balls[at] = len(balls), len(balls) + 1
        waiting += [(len(balls) + i, places[half]) for i, half in enumerate(np.array_split(order, 2))]
        balls += [None, None]
        most += [None, None]
    return balls, np.array(most)


def search(balls: list, most: np.ndarray, terms: np.ndarray, counts: np.ndarray, ids: list, found: list[tuple], best: int) -> list[tuple]:
    """The ``best`` of ``found`` and the tree's documents for a query: (-score, whether it has an id, id), in order."""
    waiting = [(-most[0], 0)]
    while waiting:
        bound, at = heappop(waiting)
        least = -found[-1][0] if len(found) == best else 1
        if -bound < least:
            break
        if isinstance(balls[at], Leaf):
            scores = balls[at].scores(terms, counts)
            good = np.flatnonzero(scores >= least)
            more = [(-score, ids[i] is not None, ids[i]) for score, i in zip(scores[good].tolist(), balls[at].places[good].tolist(), strict=True)]
            found = sorted(found + more)[:best]
        else:
            for half in balls[at]:
                heappush(waiting, (max(bound, -most[half]), half))
    return found


def term_vectors(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and the numbers and ``counts`` of the ``terms`` that are in the vocabulary."""
    ship_by_value(__name__)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for body in batch.column(1).cast(pa.binary()):
                held = term_counts(body.as_py())
                known = held.keys() & vocabulary.keys()
                lengths.append(held.total())
                sizes.append(len(known))
                terms += map(vocabulary.__getitem__, known)
                counts += map(held.__getitem__, known)
            ends = pa.array(np.cumsum(sizes), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


def search_pass(docs: DataFrame, doc_id: str, text: str, items: pa.Table, best: int) -> DataFrame:
    """``item_id``, ``query`` (its place in ``items``), ``doc_id`` and ``score`` of each task's best documents for each item."""
    ship_by_value(__name__)
    held = [term_counts(x.as_py()) for x in items.column(1).cast(pa.binary())]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held)))}
    queries = SparseRows(np.array([vocabulary[t] for q in held for t in q], np.int64), np.array([n for q in held for n in q.values()], np.int64), np.array([len(q) for q in held], np.int64))
    vectors = stored(term_vectors(docs, doc_id, text, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the queries
        weights[term] = int(1000 * log((2 * n_docs + 2) / (2 * holders + 1)))
    item_ids = items.column(0).combine_chunks()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, kind = [[] for _ in held], None
        for whole in batches:
            kind = whole.schema.field(0).type
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                sizes = batch.column(2).value_lengths().to_numpy()
                terms, times = (c.flatten().to_numpy().astype(np.int64) for c in batch.columns[2:])
                length = 25 + 75 * batch.column(1).to_numpy() * n_docs // max(1, n_terms)  # in hundredths of the mean
                points = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
                balls, most = ball_tree(terms, points, sizes, weights, queries)
                ids = batch.column(0).to_pylist()
                for q, end in enumerate(queries.ends):
                    own = slice(end - queries.sizes[q], end)
                    found[q] = search(balls, most[:, q], queries.columns[own], queries.values[own], ids, found[q], best)
        rows = [(q, doc, -score) for q, listed in enumerate(found) for score, _, doc in listed]
        if rows:
            query, doc, score = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(query)), pa.array(query, pa.int64()), pa.array(doc, kind), pa.array(score, pa.int64())], names=["item_id", "query", "doc_id", "score"])

    kinds = from_arrow_type(item_ids.type).simpleString(), vectors.schema["doc_id"].dataType.simpleString()
    return vectors.where(F.size("terms") > 0).mapInArrow(find, "item_id {}, query long, doc_id {}, score long".format(*kinds))


def best_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each row of ``items``.

    Only scores above 0 count, and equal ones rank by ascending id, a null id
    first. Null and empty texts hold no terms: such items have no rows, and such documents are
    never found. Rows with a repeated id are searched, and found, each for itself. Items are
    searched in passes of about QUERY_CHARS characters, so that what is sent to the tasks has a bound.
    """
    asked = items.select(items[item_id].alias("item_id"), items[item_text].alias("text")).where(F.length("text") > 0)
    chars = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = -(-chars // QUERY_CHARS) or 1
    own_pass = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    by_item = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = None
    for i in range(passes):
        found = search_pass(docs, doc_id, text, asked.where(own_pass == i).toArrow(), best)
        found = found.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
        ranked = found if ranked is None else ranked.unionAll(found)
    return ranked
