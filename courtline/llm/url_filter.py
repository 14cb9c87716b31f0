"""Filter URLs by rules, and by a large blocklist held as a sorted digest array.

The list is one file: the entries' 64-bit xxhash digests in ascending order, the
places of their texts, and the texts.  Every executor gets the file once and
maps it into memory, so its Python workers share one copy.  A batch of URLs is
looked up by one binary search over all its keys, and a hit counts only if the
stored text is the key itself.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.workers import ship_by_value
from courtline.llm.line_dedup import UPPER
from courtline.session import run_folder

#: Entries in one file; a longer list is looked up file by file.
MOST_ENTRIES = 5_000_000


def host_of(url: Column) -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to a verdict) that fits the URL, or null.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """
    fits = lambda name, start: ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
    found = [F.when(fits(*rule.split("/", 1)), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def digest_array(entries: Iterable[str]) -> bytes:
    """The file's content for these entries."""
    ordered = sorted((digest(e), e.encode("utf-8", "surrogatepass")) for e in set(entries))
    places = np.cumsum([0, *(len(text) for _, text in ordered)], dtype="<u8")
    return struct.pack("<Q", len(ordered)) + np.array([d for d, _ in ordered], "<u8").tobytes() + places.tobytes() + b"".join(text for _, text in ordered)


class DigestArray:
    """A digest file in memory, or mapped from a path."""

    def __init__(self, source: str | bytes):
        data = np.memmap(source, np.uint8, "r") if isinstance(source, str) else np.frombuffer(source, np.uint8)
        n = int(data[:8].view("<u8")[0])
        self.digests, self.places, self.texts = data[8 : 8 + 8 * n].view("<u8"), data[8 + 8 * n : 16 + 16 * n].view("<u8"), data[16 + 16 * n :]

    def holds(self, keys: list[str]) -> np.ndarray:
        """For each key whether it is an entry."""
        wanted = np.array([digest(k) for k in keys], np.uint64)
        at, found = np.searchsorted(self.digests, wanted), np.zeros(len(keys), bool)
        for i in self._hits(at, wanted):
            k, text = int(at[i]), keys[i].encode("utf-8", "surrogatepass")
            while k < len(self.digests) and self.digests[k] == wanted[i] and not found[i]:  # entries may share a digest
                found[i] = self.texts[int(self.places[k]) : int(self.places[k + 1])].tobytes() == text
                k += 1
        return found

    def _hits(self, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        inside = np.flatnonzero(at < len(self.digests))
        return inside[self.digests[at[inside]] == wanted[inside]]


def keys_of(host: str, path: str) -> list[str]:
    """What a list may hold to block a URL: its host, each domain above that, and the host with the path."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))] + [host + path] if host else []


def _shipped(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared folder and have every executor fetch it; returns its name there."""
    name = f"url-digests-{uuid.uuid4().hex}"
    jvm, folder = spark.sparkContext._jvm, run_folder(spark, "url-digests")
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(content), 1 << 24):
        out.write(bytearray(content[start : start + (1 << 24)]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def blocked(urls: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``urls`` with ``listed``: if an entry in the only column of ``blocklist`` covers the URL.

    ``urls`` has the columns ``host`` and ``path``, never null.  An empty list blocks nothing.
    """
    ship_by_value(__name__)
    entries = blocklist.select(blocklist[blocklist.columns[0]].alias("entry")).where("entry is not null").distinct()
    files = max(1, -(-entries.count() * 5 // (4 * MOST_ENTRIES)))  # the hash deals them out with a fifth to spare
    urls, at = urls.withColumn("listed", F.lit(False)), [urls.columns.index(c) for c in ("host", "path")]
    for k in range(files):
        part = entries.where(F.pmod(F.xxhash64("entry"), F.lit(files)) == k)
        name = _shipped(urls.sparkSession, digest_array(r.entry for r in part.toLocalIterator()))

        def look_up(batches: Iterator[pa.RecordBatch], name=name) -> Iterator[pa.RecordBatch]:
            listed = DigestArray(SparkFiles.get(name))
            for batch in batches:
                keys = [keys_of(*pair) for pair in zip(*(batch.column(i).to_pylist() for i in at), strict=True)]
                owner = np.repeat(np.arange(len(keys)), list(map(len, keys)))
                hits = np.bincount(owner[listed.holds([k for own in keys for k in own])], minlength=len(keys)) > 0
                before = np.array(batch.column(batch.num_columns - 1).to_pylist(), bool)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(before | hits)], schema=batch.schema)

        urls = urls.mapInArrow(look_up, urls.schema)
    return urls


def hosts_named_for(pages: DataFrame, words: list[str], url: str = "url") -> DataFrame:
    """The hosts of which a part between dots and hyphens is one of ``words``: a blocklist from the pages themselves."""
    hosts = pages.select(host_of(pages[url]).alias("entry")).distinct()
    return hosts.where(F.arrays_overlap(F.split("entry", "[.-]"), F.array(*map(F.lit, words))))


def judged_urls(pages: DataFrame, rules: dict[str, str], blocklist: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits or null, and the ``verdict``: the rule's, else the blocklist's."""
    urls = blocked(pages.select(pages[page_id].alias("page_id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path")), blocklist)
    judged = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, F.col("rule")), by_list).alias("verdict"))
