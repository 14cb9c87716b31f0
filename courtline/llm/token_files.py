"""Token ids in compressed files from which single documents can be read.

A file holds one zstandard frame for each document, with its ids as little-endian
unsigned 32-bit integers.  Documents of over FRAME_BYTES have several frames.  Two
skippable frames follow, which any zstandard reader passes over: the frames'
document ids (signed 64-bit), and the seek table of the seekable format: each
frame's compressed size, size and checksum (low 32 bits of xxh64), then the
number of frames, a descriptor and a magic number.  A reader gets the tables from the
file's end and then decompresses only what it is asked for.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.workers import ship_by_value
from courtline.llm.components import stored
from courtline.session import run_folder

FRAME_BYTES = 1 << 30
SKIPPABLE_IDS, SKIPPABLE_TABLE, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Stands for a null document id.
NULL_ID = -(2**63)
#: Documents that are read at once.
ROWS = 256
#: Pieces whose ids are remembered at first hand; as many older ones are kept until they are used again or displaced.
MOST_CACHED = 400_000
#: Unicode's white space, as a tokenizer's patterns know it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from U+0100 on.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b and b != 173))}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI names, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class PieceIds(dict):
    """Each piece's ids as little-endian 32-bit integers, encoded once by the tokenizer.

    A piece is a run of white space and the run of other characters after it. The
    pattern of byte-level tokenizers never joins what stands before white space
    with it, so the pieces' ids are those of the whole text. Tokenizers of any other
    kind get the whole text as one piece.
    """

    def __init__(self, tokenizer_json: str):
        self.older: dict[str, bytes] = {}
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenize = self.tokenizer.model.tokenize
        about = json.loads(tokenizer_json)
        before = about["pre_tokenizer"] or {}
        self.byte_level = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not about["normalizer"] and about["model"]["type"] == "BPE"
        self.uneven = re.compile(f"[{BLANK}]{{2}}|\0").search
        self.word_and_symbols = re.compile(r"(.*[^\W_])([!#$%&*+,./:;<=>?@^|~-]+)", re.S).fullmatch
        self.pieces = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+").findall

    def __missing__(self, piece: str) -> bytes:
        known = self.older.get(piece)
        if known is not None:
            return self._remember(piece, known)
        word = piece[1:] if piece[0] in " \n" else piece
        if word.isalpha():  # a match of the pattern, with the space before it but not with a line break
            if piece[0] == "\n":
                return self._remember(piece, self["\n"] + self[word])
            written = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [t.id for t in self.tokenize(chr(BYTE_CHARACTERS[32]) + written if word is not piece else written)]
        elif ends := self.word_and_symbols(piece):  # symbols are never joined with the letter or digit before them
            return self._remember(piece, self[ends[1]] + self[ends[2]])
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return self._remember(piece, struct.pack(f"<{len(ids)}I", *ids))

    def _remember(self, piece: str, ids: bytes) -> bytes:
        if len(self) >= MOST_CACHED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        if not text or not self.byte_level:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # the first way is faster, and right where white space comes in single characters
        pieces = self.pieces(text) if self.uneven(text) else text.replace(" ", "\0 ").replace("\n", "\0\n").strip("\0").split("\0")
        return b"".join(map(self.__getitem__, pieces))


def lasting_piece_ids(shared: dict) -> PieceIds:
    """The piece ids of the tokenizer in ``shared``, a broadcast value.

    A worker keeps a broadcast value from task to task, and with it the tokenizer and the pieces it has encoded.
    """
    if "pieces" not in shared:
        shared["pieces"] = PieceIds(shared["tokenizer"])
    return shared["pieces"]


class TokenFileWriter:
    """Writes documents' ids, one after another."""

    def __init__(self, out):
        self.out, self.table, self.owners, self.compressor = out, [], [], zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        data = memoryview(ids)
        for start in range(0, max(1, len(data)), FRAME_BYTES):
            part = data[start : start + FRAME_BYTES]
            frame = self.compressor.compress(part)
            self.out.write(frame)
            self.table.append((len(frame), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
            self.owners.append(NULL_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        owners = np.array(self.owners, "<i8").tobytes()
        table = np.array(self.table, "<u4").tobytes() + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, TABLE_END)
        for magic, content in ((SKIPPABLE_IDS, owners), (SKIPPABLE_TABLE, table)):
            self.out.write(struct.pack("<II", magic, len(content)) + content)


class TokenFile:
    """An open token file: the documents it holds, and their ids."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != TABLE_END:
            raise ValueError("not a token file, or cut short")
        table = size - 9 - 12 * frames
        sizes = np.frombuffer(self._read(table, 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.sizes, self.checks = sizes.T
        self.offsets = np.cumsum(self.packed) - self.packed
        self.owners = np.frombuffer(self._read(table - 8 - 8 * frames, 8 * frames), "<i8")
        # a document's later frames follow full ones
        self.first = np.flatnonzero(np.concatenate([[True], (self.owners[1:] != self.owners[:-1]) | (self.sizes[:-1] < FRAME_BYTES)])) if frames else np.zeros(0, int)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, n: int) -> np.ndarray:
        """The ids of the file's ``n``-th document; raises ``ValueError`` if a checksum doesn't fit."""
        last = self.first[n + 1] if n + 1 < len(self.first) else len(self.owners)
        parts = []
        for k in range(self.first[n], last):
            part = zstandard.ZstdDecompressor().decompress(self._read(int(self.offsets[k]), int(self.packed[k])), max_output_size=int(self.sizes[k]))
            if len(part) != self.sizes[k] or xxhash.xxh64_intdigest(part) & 0xFFFFFFFF != self.checks[k]:
                raise ValueError(f"frame {k} is damaged")
            parts.append(part)
        return np.frombuffer(b"".join(parts), "<u4")

    def documents(self) -> list[int | None]:
        return [None if x == NULL_ID else x for x in self.owners[self.first].tolist()]


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending order of documents.

    Returns ``part``, ``path``, ``n_documents`` and ``n_tokens`` of each file; part
    numbers follow the documents' order.  A task that is run again writes a file
    of a new name, and only files in the returned table count.  Null texts are
    empty ones, and null ids come first.
    """
    ship_by_value(__name__)
    sent = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        ids_of, end = lasting_piece_ids(sent.value), struct.pack("<I", end_id)
        part = TaskContext.get().partitionId()
        store, root = file_system(folder)
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
        n_documents = n_tokens = 0
        store.create_dir(root)
        with store.open_output_stream(path, compression=None) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                for one, text in zip(*batch.columns, strict=True):
                    ids = ids_of.of(text.as_py() or "") + end
                    writer.add(one.as_py(), ids)
                    n_documents, n_tokens = n_documents + 1, n_tokens + len(ids) // 4
            writer.finish()
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, f"{folder}/{path.rpartition('/')[2]}", n_documents, n_tokens)], names=["part", "path", "n_documents", "n_tokens"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part long, path string, n_documents long, n_tokens long")
    return stored(files, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), and ``ids``, read from the files of a table like ``write_token_files`` returns."""
    ship_by_value(__name__)
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inside = file_system(path)
                with store.open_input_file(inside) as source:
                    tokens = TokenFile(source)
                    owners = tokens.documents()
                    for first in range(0, len(owners), ROWS):
                        ids = [tokens.ids(n) for n in range(first, min(first + ROWS, len(owners)))]
                        starts = start + np.cumsum([0, *map(len, ids)])
                        start = int(starts[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(owners[first : first + ROWS], pa.int64()), pa.array(starts[:-1], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                            names=["doc_id", "start", "ids"],
                        )

    offsets = files.where("n_documents > 0").select("path", before.alias("start"), "part")
    spread = offsets.select("path", "start").repartition(max(1, files.count()))  # a fixed number, so that tasks aren't merged
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_round_trip(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Write all documents' ids to files, read them back, and return each document's place, length and CRC-32."""
    files = write_token_files(docs, tokenizer_json, run_folder(docs.sparkSession, "token-ids"), end_id)
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
