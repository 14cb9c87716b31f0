"""Drop lines that many documents share.

Each line is reduced to a key, each document's distinct keys are hashed and
counted, and lines whose key is too common go, except from the last document
that holds it.  Only 16-byte hashes and line positions are shuffled for the
counts; the texts move once, to meet the positions of their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.columns import BLANKS, let, packed, unpacked

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_CHARS = 20
MIN_DOCS = 3


def lines_of(text: Column) -> Column:
    """The text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer white space and with ASCII capitals in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def _hashes(text: Column, min_chars: int) -> Column:
    """For each line the hash of its key, or null if the key is too short to count."""

    def hashed(line: Column) -> Column:
        return let(line_key(line), lambda key: F.when(F.char_length(key) >= min_chars, F.md5(key)))

    return F.transform(lines_of(text), hashed)


def without(lines: Column, positions: Column) -> Column:
    """``lines`` without those at the ascending ``positions`` (from 0), in linear time.

    What stays between two dropped lines is taken as one slice.
    """

    def run(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(positions, i - 1) + 1)
        end = F.when(i == F.size(positions), F.size(lines)).otherwise(F.get(positions, i))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(positions)), run))


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """One row per key that at least ``min_docs`` documents hold: hash, documents, largest id."""
    keys = docs.select(
        docs[doc_id].alias("id"), F.explode(F.array_distinct(_hashes(docs[text], min_chars))).alias("line_hash")
    )
    counts = keys.where(F.col("line_hash").isNotNull()).groupBy("line_hash")
    return counts.agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper")).where(F.col("n_docs") >= min_docs)


def mark_shared_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``row`` (all input columns), ``lines`` and ``dropped``, the ascending positions to drop.

    A line is dropped if its key has at least ``min_chars`` code points, at least
    ``min_docs`` documents hold the key, and this isn't the document with the
    largest id among them.  Null and empty texts have one empty line, which
    stays.  A document with a null id counts, and keeps all its lines.  Rows that
    repeat an id count as documents of their own.
    """
    shared = shared_lines(docs, doc_id, text, min_chars, min_docs)
    whole = F.xxhash64(docs[text])  # tells rows that repeat an id apart
    held = docs.select(
        docs[doc_id].alias("id"), whole.alias("whole"), F.posexplode(_hashes(docs[text], min_chars)).alias("at", "line_hash")
    )
    dropped = (
        held.where(F.col("line_hash").isNotNull())
        .join(shared.select("line_hash", "keeper"), "line_hash")
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "whole")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    rows = packed(docs, id=docs[doc_id], whole=whole).join(dropped, ["id", "whole"], "left")
    return rows.select(
        "row", lines_of(F.col("row").getField(text)).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )


def kept_text() -> Column:
    return F.array_join(without(F.col("lines"), F.col("dropped")), "\n")


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str | None = "n_chars") -> DataFrame:
    """The documents without the lines that ``mark_shared_lines`` finds; other columns stay.

    Texts that lose no line stay as they are, nulls included.  ``n_chars`` names
    the column with the text's length, brought up to date if the input has it.
    """
    kept = F.when(F.size("dropped") == 0, F.col("row").getField(text)).otherwise(kept_text())
    changed = {text: kept}
    if n_chars in docs.columns:
        length = F.char_length(kept).cast(docs.schema[n_chars].dataType)
        changed[n_chars] = F.when(F.size("dropped") == 0, F.col("row").getField(n_chars)).otherwise(length)
    return unpacked(mark_shared_lines(docs, doc_id, text), docs.columns, **changed)


def line_dedup_digest(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of what stays."""
    return mark_shared_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(kept_text().cast("binary"), 256).alias("kept_sha256"),
    )
