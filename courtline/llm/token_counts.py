"""How many tokens a unigram tokenizer makes of each text, without making them.

The text is cut at its spaces, as the tokenizer does.  For each part an automaton
lists the vocabulary's pieces in it, and dynamic programming carries the best
score and its number of pieces from one position to the next.  Nothing is traced
back.  Of equal scores the one with the longest last piece wins, and characters
without a piece count as one unknown each, or as their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from courtline.functions.workers import ship_by_value

#: What stands for a space in the pieces.
SPACE = "▁"
#: By how much an unknown character scores lower than the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Parts of texts whose counts a task remembers; beyond this it starts anew.
MOST_CACHED = 1_000_000


def read_pieces(path: str) -> tuple[dict[str, float], bool]:
    """The pieces of a model file and their scores, and whether unknown characters become bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
    return plain, any(map(model.is_byte, ids))


class PieceCounter(dict):
    """The number of pieces of each part met so far."""

    def __init__(self, scores: dict[str, float], to_bytes: bool):
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown, self.to_bytes = min(scores.values()) - UNKNOWN_PENALTY, to_bytes

    def __missing__(self, part: str) -> int:
        if len(self) >= MOST_CACHED:
            self.clear()
        self[part] = value = self._count(part)
        return value

    def _count(self, part: str) -> int:
        best, count = [0.0], [0]  # score and pieces of the best way to each position
        runs = {0: False}  # positions that an unknown character ends at, and others asked for
        at, single = 0, True  # the position worked on, and if a piece of one character ends there
        for last, (size, score) in self.pieces.iter(part):  # at each position the longest piece comes first
            if last >= at:
                if not single:
                    self._unknown(part, at, best, count, runs)
                while at < last:
                    at += 1
                    self._unknown(part, at, best, count, runs)
                at += 1
                best.append(best[at - size] + score)
                count.append(count[at - size] + 1)
            elif (total := best[at - size] + score) > best[at]:
                best[at], count[at] = total, count[at - size] + 1
            single = size == 1
        if not single:
            self._unknown(part, at, best, count, runs)
        while at < len(part):
            at += 1
            self._unknown(part, at, best, count, runs)
        return count[-1]

    def _unknown(self, part: str, at: int, best: list[float], count: list[int], runs: dict[int, bool]) -> None:
        """Let the character before ``at`` be unknown, if no better way leads there."""
        total = best[at - 1] + self.unknown
        if len(best) > at and total <= best[at]:
            return
        del best[at:], count[at:]
        size = len(part[at - 1].encode("utf-8", "surrogatepass")) if self.to_bytes else not runs.get(at - 1, False)
        best.append(total)
        count.append(count[at - 1] + size)
        runs[at] = True

    def of(self, text: str | None) -> int:
        """The number of tokens of a text; 0 for null and empty ones."""
        if not text:
            return 0
        parts = text.replace(SPACE, " ").split(" ")
        if not parts[0]:
            del parts[0]  # a text that starts with a space gets no other before it
        return sum(map(self.__getitem__, map(SPACE.__add__, parts)))


def token_counts(docs: DataFrame, scores: dict[str, float], to_bytes: bool, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document."""
    ship_by_value(__name__)
    sent = docs.sparkSession.sparkContext.broadcast((scores, to_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([counter.of(t.as_py()) for t in batch.column(1)], pa.int64())], names=["doc_id", "n_tokens"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(count, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_tokens long")
