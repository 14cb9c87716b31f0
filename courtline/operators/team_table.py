"""A lasting team-game table that newly stored box-score pages are added to.

The table's folder holds ``games`` (the rows), ``quarantine`` (pages that can't give
valid rows) and ``stats`` (the stat list that every row carries).  A page counts as
done once it is in one of the first two.  What a run that was stopped halfway has
left undone is therefore found by its keys and added by the next run, and
a batch that is given twice adds nothing the second time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import box_scores as B
from courtline.operators import pages as PG
from courtline.session import list_children

ADDED = ["game_id", "team", "home", "total", "team_opp", "total_opp", "season", "date", "won"]
STATS = "pos int, stat string, in_both boolean"
REJECTS = "page_key string, fetch_id bigint, reason string"


def _held(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """These columns of a table that may not have been written yet."""
    return spark.read.schema(schema).parquet(path) if list_children(spark, path) else spark.createDataFrame([], schema)


def frozen_stats(spark: SparkSession, table: str, pages: DataFrame) -> B.StatSchema:
    """The table's stat list; if it has none yet, the one of ``pages`` becomes it."""
    path = os.path.join(table, "stats")
    rows = sorted(_held(spark, path, STATS).collect())
    if rows:
        return B.StatSchema([r.stat for r in rows], {r.stat for r in rows if r.in_both}, None)
    found = B.stat_schema(pages)
    if found.stats:
        listed = [(i, stat, stat in found.in_both) for i, stat in enumerate(found.stats)]
        spark.createDataFrame(listed, STATS).coalesce(1).write.mode("append").parquet(path)
    return found


def done_keys(spark: SparkSession, table: str) -> DataFrame:
    games = _held(spark, os.path.join(table, "games"), "game_id string").selectExpr("concat(game_id, '.html') AS page_key")
    return games.unionAll(_held(spark, os.path.join(table, "quarantine"), REJECTS).select("page_key"))


def add_games(pages: DataFrame, table: str) -> DataFrame:
    """Add the games of stored score pages that the table doesn't hold; returns the rows added, without their stats.

    Both rows of a game are written by one task into one file, so a write that is cut short leaves no half games.
    """
    spark = pages.sparkSession
    new = pages.where("kind = 'score'").join(done_keys(spark, table), "page_key", "left_anti")
    parsed = B.score_pages(B.parse_score_pages(new)).checkpoint(eager=True)
    stats = frozen_stats(spark, table, parsed)
    games = B.pages_to_games(parsed, stats).checkpoint(eager=True)
    rejects = B.with_reject_reason(parsed, stats).where("reason IS NOT NULL").select("page_key", "fetch_id", "reason")
    rejects.write.mode("append").parquet(os.path.join(table, "quarantine"))
    games.write.mode("append").option("maxRecordsPerFile", 0).parquet(os.path.join(table, "games"))
    return games.select(*ADDED)


def refresh(spark: SparkSession, store: str, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of fetches into the page store and add its games to the table; returns the rows added.

    Page bodies are read again from the store only for keys that an earlier run stored and didn't get to.
    """
    inserted = PG.merge_into_store(spark, store, batch)
    keys = PG.read_store(spark, store).where("kind = 'score'").select("page_key")
    left = keys.join(done_keys(spark, table), "page_key", "left_anti").join(inserted.where("kind = 'score'"), "page_key", "left_anti")
    pages = inserted.select(*PG.PAGE_COLUMNS)
    if not left.isEmpty():
        pages = pages.unionAll(PG.read_store(spark, store).where("kind = 'score'").join(left, "page_key", "left_semi").select(*PG.PAGE_COLUMNS))
    return add_games(pages, table)
