"""The page store: which fetch of each page counts, and merging new fetches.

A page is identified by ``(kind, page_key)``.  The stored page is the earliest
fetch with content (ties to the lowest fetch id); later fetches never replace
it.  All of this is one grouped aggregate per question.  The aggregates are
partial, so a key fetched over and over (a season index polled all summer)
collapses to one row per task before the shuffle instead of skewing one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONEMPTY = "(html IS NOT NULL AND length(html) > 0)"
PAGE_COLUMNS = ["kind", "page_key", "fetch_id", "url", "html", "fetched_at"]
STORE_SCHEMA = "kind string, page_key string, fetch_id bigint, url string, html string, fetched_at timestamp_ntz"


def canonical_pages(store: DataFrame) -> DataFrame:
    """One row per key with content: the first non-empty fetch, plus ``fetches``,
    the number of all fetches of the key."""
    return store.groupBy("kind", "page_key").agg(
        F.expr(f"min(CASE WHEN {NONEMPTY} THEN struct(fetched_at, fetch_id, url, html) END)").alias("w"),
        F.count(F.lit(1)).alias("fetches"),
    ).where("w IS NOT NULL").selectExpr(
        "kind", "page_key", "w.fetch_id AS fetch_id", "w.url AS url", "w.html AS html",
        "w.fetched_at AS fetched_at", "fetches",
    )


def stored_keys(store: DataFrame) -> DataFrame:
    """``(kind, page_key)`` of every key holding content; no page bodies move."""
    return store.where(NONEMPTY).select("kind", "page_key").distinct()


def empty_fetch_keys(store: DataFrame) -> DataFrame:
    """Keys fetched only without content: the next crawl must ask again."""
    return (
        store.groupBy("kind", "page_key")
        .agg(
            F.expr(f"count_if({NONEMPTY})").alias("_full"),
            F.count(F.lit(1)).alias("empty_fetches"),
            F.count_if(F.col("html").isNull()).alias("null_html"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.struct("fetched_at", "fetch_id", "url")).alias("_last"),
        )
        .where("_full = 0")
        .selectExpr("kind", "page_key", "_last.url AS url", "empty_fetches", "null_html", "last_fetched_at")
    )


def page_key_collisions(store: DataFrame) -> DataFrame:
    """Keys under which more than one distinct URL was stored."""
    return (
        store.groupBy("kind", "page_key")
        .agg(F.array_sort(F.collect_set("url")).alias("urls"), F.count(F.lit(1)).alias("fetches"))
        .withColumn("n_urls", F.size("urls").cast("long"))
        .where("n_urls > 1")
        .select("kind", "page_key", "n_urls", "urls", "fetches")
    )


def first_fetches(batch: DataFrame) -> DataFrame:
    """The first non-empty fetch of each key in a batch of fetches."""
    return canonical_pages(batch).select(*PAGE_COLUMNS)


def rows_to_insert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-only merge: first fetches of the batch whose key is not stored yet."""
    return first_fetches(batch).join(existing.select("kind", "page_key"), ["kind", "page_key"], "left_anti").select(
        "fetch_id", "kind", "page_key", "url", "html", "fetched_at"
    )


def write_store(pages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write stored pages as a table partitioned by kind."""
    pages.select(*PAGE_COLUMNS).write.mode(mode).partitionBy("kind").parquet(path)


def read_store(spark, path: str) -> DataFrame:
    """The pages of a store, which may still be empty."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*PAGE_COLUMNS)


def merge_into_store(spark, store_path: str, batch: DataFrame) -> DataFrame:
    """Append the batch's new first fetches to the store at ``store_path``.

    The rows to insert are fixed by a checkpoint before the append, so the
    store is not read while it is being written.  Running the same batch again
    inserts nothing.  Returns the inserted rows.
    """
    inserted = rows_to_insert(read_store(spark, store_path), batch).checkpoint(eager=True)
    write_store(inserted, store_path, mode="append")
    return inserted
