"""A quality score for texts: gradient-boosted trees over counts that any language has.

Each text becomes a few statistics, such as word lengths, repetition, and shares of kinds of
characters.  Training cuts every statistic into at most BINS ranges, and adds trees one by
one, each fitted to what the trees before it left unexplained; splits are found
on histograms of the ranges.  All trees are complete, so they are plain arrays,
and a batch of texts walks down all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.workers import ship_by_value

#: Labelled texts that the trees are fitted to, at most; their statistics reach the driver (8 bytes each).
MAX_TRAINING = 50_000
TREES, DEPTH, BINS = 60, 4, 64
RATE, LEAST_WEIGHT, SHRINK = 0.15, 1.0, 1.0
#: Score from which a text counts as good.
GOOD = 0.7
#: Of four groups of ids, the one that is never learned from.
HELD_OUT = 2

KINDS = ["upper case", "lower case", "digits", "sentence ends", "other punctuation", "symbols", "spaces", "line ends", "other characters"]
STATISTICS = ["characters", "words", "mean word length", "longest word", "distinct words", "distinct pairs", "commonest word", "repeated lines", "words a line", *KINDS]


def kind_of(byte: int) -> int:
    c = chr(byte)
    tests = ["A" <= c <= "Z", "a" <= c <= "z", c.isdigit() and byte < 128, c in ".!?", c in ",;:'\"-()", 32 < byte < 127, c in " \t", c in "\n\r"]
    return next((i for i, fits in enumerate(tests) if fits), len(tests))


#: For each byte of UTF-8, which kind of character it belongs to.
KIND_OF_BYTE = np.eye(len(KINDS))[[kind_of(b) for b in range(256)]]


def statistics(text: str | None) -> list[float]:
    """The STATISTICS of a whole text; all 0 without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.split("\n") if line.strip()]
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(data, minlength=256) @ KIND_OF_BYTE / len(data)
    n, lengths = len(words), [len(w) for w in counts]
    letters = len(text) - text.count(" ") - text.count("\n")
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    return [len(text), n, letters / n, max(lengths), len(counts) / n, pairs, max(counts.values()) / n, 1 - len(set(lines)) / len(lines), n / len(lines), *shares]


class Trees(NamedTuple):
    """Complete trees of DEPTH levels: for each tree, the inner nodes' statistics and bounds, and the leaves' values, from the top."""

    start: float
    statistic: np.ndarray
    bound: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row's text is good."""
        trees, at = np.arange(len(self.value)), np.zeros((len(rows), len(self.value)), np.int64)
        for _ in range(DEPTH):
            above = np.take_along_axis(rows, self.statistic[trees, at], 1) > self.bound[trees, at]
            at = 2 * at + 1 + above
        total = self.start + self.value[trees, at - (2**DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-total))


def best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of a level's nodes, the statistic and the last range below the split that explain the most; the last range if none does."""
    shape = nodes, bins.shape[1], BINS
    cell = ((node[:, None] * shape[1] + np.arange(shape[1])) * BINS + bins).ravel()
    slopes, weights = (np.bincount(cell, np.repeat(x, shape[1]), nodes * shape[1] * BINS).reshape(shape).cumsum(2) for x in (slope, weight))
    all_slopes, all_weights = slopes[..., -1:], weights[..., -1:]
    gain = slopes**2 / (weights + SHRINK) + (all_slopes - slopes) ** 2 / (all_weights - weights + SHRINK) - all_slopes**2 / (all_weights + SHRINK)
    gain[(weights < LEAST_WEIGHT) | (all_weights - weights < LEAST_WEIGHT)] = 0
    gain[..., -1] = 1e-9  # no split: everything is below
    return np.divmod(gain.reshape(nodes, -1).argmax(1), BINS)


def fit(rows: np.ndarray, good: np.ndarray) -> Trees:
    """Trees for rows of statistics and whether each text is good. Without both kinds of text, every score is the same."""
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    trees = TREES if 0 < good.sum() < len(good) else 0
    model = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not trees:
        return model
    bounds = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    bins = np.stack([np.searchsorted(b, x) for b, x in zip(bounds, rows.T, strict=True)], 1)  # x > bounds[k] exactly if its range is above k
    bounds = np.concatenate([bounds, np.full((len(bounds), 1), np.inf)], 1)
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight, at = good - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first = 2**level - 1
            statistic, last = best_splits(bins, at - first, 2**level, slope, weight)
            model.statistic[tree, first : 2 * first + 1], model.bound[tree, first : 2 * first + 1] = statistic, bounds[statistic, last]
            at = 2 * at + 1 + (bins[np.arange(len(rows)), statistic[at - first]] > last[at - first])
        leaf = at - inner
        model.value[tree] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + SHRINK)
        total += model.value[tree][leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learned from; a null id is not held out, but has no label either."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT, F.lit(False))


def training_marks(labels: DataFrame, doc_id: str, quality: str, most: int = MAX_TRAINING) -> DataFrame:
    """``id`` and ``good`` of about ``most`` labelled documents at most, chosen by hash; with several labels, the worst counts."""
    known = labels.where(labels[doc_id].isNotNull() & labels[quality].isNotNull() & ~held_out(labels[doc_id]))
    marks = known.groupBy(known[doc_id].alias("id")).agg(F.min(known[quality]).alias("good"))
    share = min(1.0, most / max(1, marks.count()))
    return marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> Trees:
    """Trees fitted to the labelled documents that aren't held out."""
    ship_by_value(__name__)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["good", "found"])

    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).join(F.broadcast(training_marks(labels, doc_id, quality)), "id")
    rows = texts.select(F.col("good").cast("int"), "text").mapInArrow(measure, "good int, found array<double>").toArrow()
    found = rows.column("found").combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    order = np.lexsort((*found.T, rows.column("good").to_numpy()))  # the same sums in every run
    return fit(found[order], rows.column("good").to_numpy()[order] == 1)


def scored(docs: DataFrame, trees: Trees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, of every document. Null texts are empty ones."""
    ship_by_value(__name__)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(text.as_py()) for text in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.scores(rows))], names=["doc_id", "score"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score and prediction, and whether it was held out of training."""
    found = scored(docs, train(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
