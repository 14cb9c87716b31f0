"""Jobs over the page store and the fetch log.  Each takes a session and a data folder.

Jobs whose output another system consumes (the canonical store, the frontier,
the resume queue) write it as a table in a fresh run folder under the shared
checkpoint folder and return the table read back from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import crawl as C
from courtline.operators import fetchlog as FL
from courtline.operators import pages as PG
from courtline.session import run_folder
from courtline.sources.tables import read_fetch_attempts, read_page_store

DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def canonical_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as later jobs see it, written as a table partitioned by kind."""
    canonical = PG.canonical_pages(read_page_store(spark, data_dir))
    path = os.path.join(run_folder(spark, "canonical_page_store"), "pages")
    canonical.write.partitionBy("kind").parquet(path)
    return spark.read.schema(f"{PG.STORE_SCHEMA}, fetches bigint").parquet(path).select(*PG.PAGE_COLUMNS, "fetches")


def empty_fetch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.empty_fetch_keys(read_page_store(spark, data_dir))


def page_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_key_collisions(read_page_store(spark, data_dir))


def store_fetched_pages(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the fetches from ``cutoff`` on into the store built from earlier ones.

    The earlier store is written to a run folder first; the merge appends to
    it and returns the inserted rows.
    """
    store = read_page_store(spark, data_dir)
    before = store.where(f"fetched_at < TIMESTAMP_NTZ '{cutoff}'")
    batch = store.where(f"fetched_at >= TIMESTAMP_NTZ '{cutoff}'")
    path = os.path.join(run_folder(spark, "store_fetched_pages"), "store")
    PG.write_store(PG.canonical_pages(before), path)
    return PG.merge_into_store(spark, path, batch)


def _stored(spark: SparkSession, data_dir: str):
    store = read_page_store(spark, data_dir)
    return store, PG.canonical_pages(store), PG.stored_keys(store)


def season_seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _, stored = _stored(spark, data_dir)
    return C.season_seed_urls(store, stored)


def schedule_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, stored = _stored(spark, data_dir)
    return C.schedule_frontier(pages, stored)


def box_score_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, stored = _stored(spark, data_dir)
    return C.box_score_frontier(pages, stored)


def plan_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    store, pages, stored = _stored(spark, data_dir)
    return C.crawl_frontier(store, pages, stored)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page the next crawl run must fetch, written for the fetcher."""
    path = os.path.join(run_folder(spark, "crawl_frontier"), "frontier")
    plan_frontier(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def page_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, _ = _stored(spark, data_dir)
    return C.page_links(pages).select("kind", "page_key", "pos", "href")


def approx_distinct_links(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Per kind: pages and links exactly, distinct link targets approximately.

    Each page's links become one mergeable HLL sketch; the per-kind step
    counts pages, adds link counts and unions the sketches.  No set of hrefs
    is ever gathered in one place.
    """
    links = page_link_graph(spark, data_dir)
    per_page = links.groupBy("kind", "page_key").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("href", lg_k).alias("sketch")
    )
    return per_page.groupBy("kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").alias("links"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_hrefs"),
    )


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.retry_summary(read_fetch_attempts(spark, data_dir))


def crawl_resume_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs to fetch again after a stopped crawl, written for the fetcher."""
    store = read_page_store(spark, data_dir)
    queue = FL.resume_queue(store, read_fetch_attempts(spark, data_dir), plan_frontier(spark, data_dir))
    path = os.path.join(run_folder(spark, "crawl_resume_queue"), "queue")
    queue.write.parquet(path)
    return spark.read.parquet(path)


def fetch_log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.consistency(read_page_store(spark, data_dir), read_fetch_attempts(spark, data_dir))
