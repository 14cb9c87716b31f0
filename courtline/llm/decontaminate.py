"""Find benchmark items inside documents.

An inverted index of the benchmark is small and is sent to every task; every
passage of every document is a query against it.  Scores are BM25 shares: what a
passage scores for an entry, divided by what the entry scores for itself.  So one
threshold fits entries of any length.  Entries lie in blocks, and each term
keeps its highest weight in each block.  Only blocks whose summed maxima reach
the threshold are scored, which loses no entry.  An entry above the threshold is
then checked against the document by runs of five words.  A question counts
without its answer, too.  Items of fewer than five words have no such runs; they
are found where all their words stand in a row.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.workers import ship_by_value
from courtline.llm.words import WordNumbers, shingles

#: Words in an index entry, at most; longer items have several entries.
ENTRY_WORDS = 48
#: Words in a passage, and from one passage's start to the next: every run of ENTRY_WORDS lies in one passage.
PASSAGE_WORDS, PASSAGE_STEP = 128, 80
BLOCK_ENTRIES = 8
#: BM25 share from which an entry's item is checked, and share of the five-word runs of the item, or of its question, that makes a match.
MIN_SCORE, MIN_OVERLAP = 0.5, 0.8
K1, B = 1.2, 0.75
#: Characters of benchmark text in one index; a larger benchmark is searched in several passes.
INDEX_CHARS = 50_000_000
#: The number of every word that the benchmark lacks.
OTHER = -2
#: Words that are scored at once; longer texts are searched piece by piece.
PIECE_WORDS = 1600 * PASSAGE_STEP
#: Pairs of a passage and a block that are summed at once; with a large benchmark, fewer words are scored at once.
MOST_SUMS = 1 << 23
#: Words in an item, at least; fewer can't be told from ordinary prose.  In scripts without spaces each character counts as one.
FEWEST_WORDS = 3
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
SINGLE_WORDS = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")


def question_and_answer(text: str) -> tuple[str, str]:
    """The item up to its last line, and the last line: the answer; an item of one line is all question."""
    question, _, answer = text.strip().rpartition("\n")
    return (question, answer) if question else (answer, "")


def words_in_a_row(text: str) -> str:
    """The words of a text in lower case, with a space around each."""
    return f" {' '.join(SINGLE_WORDS.findall(text.lower()))} "


class Vocabulary(dict):
    """Numbers of the benchmark's words; other words have ``OTHER``."""

    def number(self, word: str) -> int:
        return self.get(word, OTHER)


class BenchmarkIndex:
    """Block-max inverted index of benchmark items, and the five-word runs to verify them by."""

    def __init__(self, items: list[tuple[int | None, str]]):
        short: dict[str, list[tuple]] = {}
        self.hashes, vocabulary = WordNumbers(), {}
        numbers = WordNumbers(lambda word: vocabulary.setdefault(word, len(vocabulary)))
        self.items, self.runs, entries, self.owner = [], [], [], []
        for item_id, text in items:
            parts = [np.unique(shingles(self.hashes.of(part))) for part in question_and_answer(text or "")]
            words = numbers.of(text)
            if len(words) < 5:
                if (row := words_in_a_row(text)).count(" ") > FEWEST_WORDS:
                    short.setdefault(row, []).append((item_id, 1.0, 1.0, float(bool(question_and_answer(text)[1]))))
                continue
            question = numbers.of(question_and_answer(text)[0])
            for part in (words, question)[: 1 + (5 <= len(question) < len(words))]:
                for start in range(0, max(1, len(part) - ENTRY_WORDS // 2), ENTRY_WORDS // 2):
                    if part is words or start + ENTRY_WORDS > len(part):  # the question's other entries are the whole item's, too
                        entries.append(part[start : start + ENTRY_WORDS])
                        self.owner.append(len(self.items))
            self.items.append(item_id)
            self.runs.append((np.unique(shingles(self.hashes.of(text))), *parts))
        self.short = ahocorasick.Automaton() if short else None
        for row, found in short.items():
            self.short.add_word(row, found)
        if short:
            self.short.make_automaton()
        self.owner = np.array(self.owner, np.int64)
        self.numbers = WordNumbers(Vocabulary(vocabulary).number)
        self.n_terms, self.n_entries, self.n_blocks = len(vocabulary), len(entries), -(-len(entries) // BLOCK_ENTRIES)
        self.piece_words = min(PIECE_WORDS, max(1, MOST_SUMS // max(1, self.n_blocks)) * PASSAGE_STEP)
        if entries:
            self._post(entries)

    def _post(self, entries: list[np.ndarray]) -> None:
        lengths = np.array([len(e) for e in entries], float)
        entry = np.repeat(np.arange(self.n_entries), [len(e) for e in entries])
        pair, tf = np.unique(np.concatenate(entries) * self.n_entries + entry, return_counts=True)
        term, self.entry = pair // self.n_entries, pair % self.n_entries
        df = np.bincount(term, minlength=self.n_terms)[term]
        norm = 1 - B + B * lengths[self.entry] / lengths.mean()
        weight = np.log1p((self.n_entries - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * norm)
        self.weight = weight / np.bincount(self.entry, weight)[self.entry]  # an entry's own words add up to 1
        self.first = np.searchsorted(term, np.arange(self.n_terms + 1))
        block, at = np.unique(term * self.n_blocks + self.entry // BLOCK_ENTRIES, return_index=True)
        self.block, self.block_max = block % self.n_blocks, np.maximum.reduceat(self.weight, at)
        self.block_first = np.searchsorted(block // self.n_blocks, np.arange(self.n_terms + 1))

    def candidates(self, pieces: list[np.ndarray]) -> list[np.ndarray]:
        """For each piece, given as word numbers, the items to check.

        These are the items of which some entry reaches MIN_SCORE in some passage.
        """
        if not pieces:
            return []
        sizes = np.array([len(p) for p in pieces])
        passages = np.maximum(1, -(-(sizes - PASSAGE_WORDS) // PASSAGE_STEP) + 1)
        start, base = np.cumsum(sizes) - sizes, np.cumsum(passages) - passages
        words = np.concatenate(pieces)
        place = np.flatnonzero(words >= 0)
        piece = np.repeat(np.arange(len(pieces)), sizes)[place]
        term, place = words[place], place - start[piece]
        queries = []
        for back in range(-(-PASSAGE_WORDS // PASSAGE_STEP)):
            number = np.minimum(place // PASSAGE_STEP, passages[piece] - 1) - back
            inside = (number >= 0) & (place - number * PASSAGE_STEP < PASSAGE_WORDS)
            queries.append((number + base[piece])[inside] * self.n_terms + term[inside])
        passage, term = np.divmod(np.unique(np.concatenate(queries)), self.n_terms)

        def postings(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Places of the postings of each queried term, and the passage each is for."""
            counts = first[term + 1] - first[term]
            skip = first[term] - (np.cumsum(counts) - counts)
            return np.arange(counts.sum()) + np.repeat(skip, counts), np.repeat(passage, counts)

        at, of = postings(self.block_first)
        hot = np.bincount(of * self.n_blocks + self.block[at], self.block_max[at], minlength=passages.sum() * self.n_blocks) >= MIN_SCORE - 1e-9
        live = hot.reshape(-1, self.n_blocks).any(axis=1)[passage]
        passage, term = passage[live], term[live]
        at, of = postings(self.first)
        scored = hot[of * self.n_blocks + self.entry[at] // BLOCK_ENTRIES]
        at, of = at[scored], of[scored]
        scores, where = np.unique(of * self.n_entries + self.entry[at], return_inverse=True)
        reached = scores[np.bincount(where, self.weight[at], minlength=len(scores)) >= MIN_SCORE - 1e-9]
        found = np.unique(np.searchsorted(base, reached // self.n_entries, "right").astype(np.int64) * len(self.items) + self.owner[reached % self.n_entries])
        return np.split(found % len(self.items), np.searchsorted(found // len(self.items), np.arange(2, len(pieces) + 1)))

    def matches(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, float, float, float]]]:
        """For each text the items found in it: id, and the shares of all, question and answer runs that it holds."""
        if not self.items:
            yield from map(self._short_items, texts)
            return
        held: list[tuple[str | None, set[int]]] = []
        pieces: list[np.ndarray] = []
        owners: list[set[int]] = []

        def search() -> None:
            for owner, found in zip(owners, self.candidates(pieces), strict=True):
                owner.update(found.tolist())
            pieces.clear(), owners.clear()

        waiting = 0
        for text in texts:
            numbers = self.numbers.of(text)
            held.append((text, set()))
            for start in range(0, len(numbers), self.piece_words):
                pieces.append(numbers[start : start + self.piece_words + PASSAGE_WORDS - PASSAGE_STEP])
                owners.append(held[-1][1])
                waiting += len(pieces[-1])
                if waiting >= self.piece_words:
                    search()
                    waiting = 0
            if len(held) >= 200:
                search()
                yield from (self._verified(*x) for x in held)
                held.clear()
        search()
        yield from (self._verified(*x) for x in held)

    def _short_items(self, text: str | None) -> list[tuple[int | None, float, float, float]]:
        if not self.short or not text:
            return []
        found = {id(items): items for _, items in self.short.iter(words_in_a_row(text))}  # each once, however often it occurs
        return [item for items in found.values() for item in items]

    def _verified(self, text: str | None, items: set[int]) -> list[tuple[int, float, float, float]]:
        out = self._short_items(text)
        if not items:
            return out
        here = np.unique(shingles(self.hashes.of(text)))
        for k in sorted(items):
            shares = [float((here[np.minimum(np.searchsorted(here, part), len(here) - 1)] == part).mean()) if len(part) else 0.0 for part in self.runs[k]]
            if max(shares[:2]) >= MIN_OVERLAP:  # a question gives the item away without its answer
                out.append((self.items[k], *shares))
        return out


def _indexes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[BenchmarkIndex]:
    """One index for each INDEX_CHARS of benchmark text, so that what is broadcast stays bounded."""
    items = benchmark.select(benchmark[item_id].cast("long").alias("item"), benchmark[text].alias("text")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = max(1, -(-2 * chars // INDEX_CHARS)) if chars > INDEX_CHARS else 1
    for part in range(parts):
        yield BenchmarkIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item found in it, with the overlaps of question and answer.

    Null and empty texts match nothing, nor do items of one or two words.
    Items with equal ids, or without one, count one by one.
    """
    ship_by_value(__name__)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id long, overlap double, question_overlap double, answer_overlap double"
    found = None
    for index in _indexes(benchmark, item_id, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))  # with its classes, which workers may lack

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = pickle.loads(sent.value)
            for batch in batches:
                out = [(i, *m) for i, found in enumerate(index.matches(t.as_py() for t in batch.column(1))) for m in found]
                columns = list(zip(*out, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), *[pa.array(c, pa.float64()) for c in columns[2:]]],
                    names=["doc_id", "item_id", "overlap", "question_overlap", "answer_overlap"],
                )

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns; nothing is shuffled."""
    ship_by_value(__name__)
    at = docs.columns.index(text)
    for index in _indexes(benchmark, item_id, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))  # with its classes, which workers may lack

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = pickle.loads(sent.value)
            for batch in batches:
                yield batch.filter(pa.array([not found for found in index.matches(t.as_py() for t in batch.column(at))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
