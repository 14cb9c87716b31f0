"""Keeping the crawl frontier current while fetched pages stream in.

The state is kept per page, in the checkpointed state store, so the work of a
micro-batch follows its own size:

* an index or schedule page keeps its earliest fetch with content and the links
  that fetch holds.  When a still earlier fetch arrives late, the links that
  differ are added or taken back;
* a wanted page keeps which pages link to it, until it is stored itself.

Only pages that enter, leave or change in the frontier are written.  The state
depends on the set of rows seen, not on their order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from courtline.functions import html as H
from courtline.functions.workers import ship_by_value
from courtline.operators import crawl as C
from courtline.operators.pages import NONEMPTY
from courtline.session import run_folder
from courtline.sources.tables import PAGE_STORE_SCHEMA, stream_path
from courtline.streaming.changes import current_rows, keep_changes

ship_by_value(__name__)

KEYS = ["kind", "page_key"]
#: Names the state store; state of one's own making needs the one that keeps it on disk.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: A page's fetch time as a number; fetches without one come first, as in the page store.
FETCHED = "coalesce(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', fetched_at), -9223372036854775807) AS fetched"
#: A link to a wanted page (no ``url``: taken back), or the news that the page is stored.
EVENT = "kind string, page_key string, stored boolean, found_on string, pos int, url string"


def read_pages_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(PAGE_STORE_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def wanted_links(kind: str, html: str) -> dict[str, list]:
    """Position and URL of a page's first link to every page that the crawl follows it to, by page key."""
    root = H.parse(html)
    scopes = H.link_scopes(root)
    found: dict[str, list] = {}
    for pos, a in enumerate(H.links(root)):
        href = a.attrs["href"]
        if kind == "index":
            host = C.SCHEDULE_HOST if id(a) in scopes.filter else None
        else:
            host = C.SCORE_HOST if id(a) in scopes.schedule and "boxscore" in href and ".html" in href else None
        if host:
            url = host + href
            found.setdefault(url.rsplit("/", 1)[-1], [pos, url])
    return found


def _read_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each page's earliest fetch in a batch of rows, so a page that is polled all the time is read once."""
    for batch in batches:
        first: dict[tuple, tuple] = {}
        for row, (kind, key, *fetch) in enumerate(zip(*[batch.column(c).to_pylist() for c in (*KEYS, "fetched", "fetch_id")], strict=True)):
            first[kind, key] = min((*fetch, row), first.get((kind, key), (*fetch, row)))
        rows = pa.array([row for *_, row in first.values()], pa.int64())
        kept = batch.take(rows)
        links = [json.dumps(wanted_links(k, h)) for k, h in zip(kept.column("kind").to_pylist(), kept.column("html").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*kept.select([*KEYS, "fetched", "fetch_id"]).columns, pa.array(links, pa.string())], names=[*KEYS, "fetched", "fetch_id", "links"])


class LinkChanges(StatefulProcessor):
    """Per index or schedule page: links that it gains or loses because an earlier fetch of it has arrived."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("earliest_fetch", "fetched bigint, fetch_id bigint, links string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        held = self.held.get()
        first = held = tuple(held) if held else None
        for part in rows:
            for fetch in part[["fetched", "fetch_id", "links"]].itertuples(index=False, name=None):
                first = fetch if first is None or fetch[:2] < first[:2] else first
        if first == held:
            return
        self.held.update((int(first[0]), int(first[1]), first[2]))
        old, new = json.loads(held[2]) if held else {}, json.loads(first[2])
        target = "schedule" if key[0] == "index" else "score"
        events = [(target, page, False, key[1], *new.get(page, (0, None))) for page in old | new if old.get(page) != new.get(page)]
        if events:
            yield pd.DataFrame(events, columns=[*KEYS, "stored", "found_on", "pos", "url"])


class FrontierChanges(StatefulProcessor):
    """Per wanted page: its new URL in the frontier, or null if it has left; nothing if neither has changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.page = handle.getValueState("page", "stored boolean, found string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        stored, found = self.page.get() or (False, "{}")
        found = json.loads(found)
        before = first_url(found)
        for part in rows:
            for is_stored, found_on, pos, url in part[["stored", "found_on", "pos", "url"]].itertuples(index=False, name=None):
                if is_stored:
                    stored = True
                elif url is None:
                    found.pop(found_on, None)
                else:
                    found[found_on] = [int(pos), url]
        found = {} if stored else found
        self.page.update((bool(stored), json.dumps(found)))
        if first_url(found) != before:
            yield pd.DataFrame({"kind": [key[0]], "page_key": [key[1]], "url": [first_url(found)]})


def first_url(found: dict[str, list]) -> str | None:
    """The URL met first by linking page, then position."""
    return min((page, *link) for page, link in found.items())[2] if found else None


def _distinct_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(KEYS).aggregate([]).to_batches()


def frontier_changes(pages: DataFrame) -> DataFrame:
    """``kind``, ``page_key`` and ``url`` of pages that enter the frontier or change in it; those that leave it have no URL."""
    full = pages.where(NONEMPTY)
    read = full.where("kind IN ('index', 'schedule')").selectExpr(*KEYS, FETCHED, "fetch_id", "html")
    read = read.mapInArrow(_read_links, "kind string, page_key string, fetched bigint, fetch_id bigint, links string")
    links = read.groupBy(*KEYS).transformWithStateInPandas(LinkChanges(), EVENT, "Append", "None")
    stored = full.select(*KEYS).mapInArrow(_distinct_pages, "kind string, page_key string").dropDuplicates(KEYS)
    stored = stored.selectExpr(*KEYS, "true AS stored", "'' AS found_on", "0 AS pos", "CAST(NULL AS STRING) AS url")
    seeds = C.season_seeds(C.leagues(pages)).selectExpr("'index' AS kind", "page_key", "false AS stored", "'' AS found_on", "0 AS pos", "url")
    events = links.unionByName(stored).unionByName(seeds)
    return events.groupBy(*KEYS).transformWithStateInPandas(FrontierChanges(), "kind string, page_key string, url string", "Append", "None")


def stream_crawl_frontier(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every page-store file now in ``source_dir``; return the frontier.

    ``work_dir`` holds the stream checkpoint and the frontier's changes; running again with the same ``work_dir`` resumes where the last
    run stopped.
    """
    out_root = os.path.join(work_dir, "frontier")
    writer = (
        frontier_changes(read_pages_stream(spark, source_dir, file_glob, files_per_batch))
        .writeStream.foreachBatch(keep_changes(out_root, KEYS))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.start()  # takes the session's settings as they are now
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    depth = "CASE kind WHEN 'index' THEN 0 WHEN 'schedule' THEN 1 ELSE 2 END AS depth"
    return current_rows(spark, out_root, KEYS).where("url IS NOT NULL").selectExpr(*KEYS, "url", depth)


def stream_crawl_frontier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page store of ``data_dir`` read as a stream; the final frontier."""
    return stream_crawl_frontier(spark, stream_path(data_dir, "page_store"), run_folder(spark, "stream_crawl_frontier"))
