"""Byte-level BPE of texts of any length, and back.

A text is first cut into pre-tokens by a pattern, and each is then merged by the
ranks.  A long text is spread over tasks in overlapping chunks.  Each chunk is
pre-tokenised by itself; where the boundaries of two neighbours first meet within
their overlap, both go on alike, since the pattern never looks back.  The chunks
are cut there, and the pieces encoded on their own.  Shorter texts are a piece of
their own and aren't shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from courtline.functions.workers import ship_by_value

#: Contractions, then letters, digits or other signs after one space at most, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points in a chunk, and in the part that it shares with the next.
CHUNK, OVERLAP = 65_536, 512
#: Texts that are encoded before their ids are handed on.
ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def boundaries(text: str, start: int = 0) -> list[int]:
    """Where pre-tokens end, in code points from ``start``, if a character other than white space is before.

    More text might change the last three pre-tokens, so their ends are left out.
    Beyond a boundary that is kept, the pre-tokens don't depend on what is before it.
    """
    ends = [m.end() for m in regex.finditer(SPLIT, text)][:-3]
    return [start + end for end in ends if not text[end - 1].isspace()]


def _pre_tokenised(rows: DataFrame) -> DataFrame:
    """Each text as chunks, with the boundaries in the overlaps at their start (``head``) and end (``tail``)."""
    starts = F.sequence(F.lit(0), F.char_length("text") - 1, F.lit(CHUNK))
    cut = F.transform(starts, lambda at: F.struct(at.alias("start"), F.substring("text", at + 1, F.lit(CHUNK + OVERLAP)).alias("chunk")))
    chunks = rows.select("key", F.posexplode(cut).alias("n", "part")).select("key", "n", "part.start", "part.chunk").repartition("key", "n")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, chunk in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                ends = boundaries(chunk, start)
                heads.append([e for e in ends if e <= start + OVERLAP])
                tails.append([e for e in ends if e > start + CHUNK])
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]], names=[*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(split, "key string, n int, start int, chunk string, head array<int>, tail array<int>")


def _pieces(rows: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``piece``: the texts cut where neighbouring chunks' boundaries meet.

    A chunk that meets no boundary of the one before, as in a word longer than the
    overlap, can't be cut there; its text then stays one piece.
    """
    text, in_order = Window.partitionBy("key"), Window.partitionBy("key").orderBy("n")
    met = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    cut = _pre_tokenised(rows).withColumn("from", F.when(F.col("n") == 0, F.lit(0)).otherwise(met))
    cut = cut.withColumn("to", F.lead("from").over(in_order)).withColumn("unmet", F.max(F.col("from").isNull()).over(text))
    length = F.coalesce(F.col("to") - F.col("from"), F.char_length("chunk"))
    pieces = cut.where("not unmet").select("key", "n", F.substring("chunk", F.col("from") - F.col("start") + 1, length).alias("piece"))
    whole = rows.join(cut.where("unmet and n = 0").select("key"), "key", "left_semi")
    return pieces.unionAll(whole.select("key", F.lit(0).alias("n"), F.col("text").alias("piece")))


def _encoded(rows: DataFrame, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """``rows`` with ``ids`` and ``decoded`` in place of the text."""
    ship_by_value(__name__)
    sent = rows.sparkSession.sparkContext.broadcast(ranks)
    others, at = [c for c in rows.columns if c != text], rows.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids = [encoding.encode_ordinary(t.as_py() or "") for t in part.column(at)]
                columns = [part.column(i) for i in range(part.num_columns) if i != at]
                decoded = pa.array([encoding.decode_bytes(x) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32())), decoded], names=[*others, "ids", "decoded"])

    return rows.mapInArrow(encode, rows.drop(text).schema.add("ids", ArrayType(IntegerType())).add("decoded", "binary"))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, the text's token ``ids``, and ``decoded``, the bytes that these stand for.

    Null and empty texts have no ids. Rows that repeat each other are each returned.
    """
    ship_by_value(__name__)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    is_long = F.coalesce(F.char_length("text") > CHUNK, F.lit(False))
    row_id = F.col("doc_id").cast("string")
    key = F.md5(F.concat_ws(" ", row_id.isNull().cast("string"), F.char_length(row_id).cast("string"), row_id, "text"))  # tells any two rows apart
    long = rows.where(is_long).groupBy(key.alias("key")).agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.count("*").cast("int").alias("copies"))
    pieces = _encoded(_pieces(long).repartition("key", "n"), "piece", ranks)
    joined = pieces.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "ids", F.hex("decoded").alias("decoded")))).alias("pieces"))
    joined = joined.join(long.select("key", "doc_id", "copies"), "key").select(
        "doc_id", F.flatten("pieces.ids").alias("ids"), F.unhex(F.array_join("pieces.decoded", "")).alias("decoded"), F.explode(F.sequence(F.lit(1), "copies"))
    )
    return _encoded(rows.where(~is_long), "text", ranks).unionAll(joined.drop("col"))


def encoding_digest(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: the number of its tokens, and SHA-256 of the ids joined by commas and of the decoded bytes."""
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
