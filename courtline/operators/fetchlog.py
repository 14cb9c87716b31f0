"""The fetcher's attempt log: retry summaries, consistency checks and the
queue a stopped crawl resumes from.  All grouped aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.pages import NONEMPTY


def retry_summary(attempts: DataFrame) -> DataFrame:
    """Per URL: attempts, outcomes, attempt numbers and the latest outcome."""
    return attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
        F.count_if(F.col("outcome") == "empty").alias("empties"),
        F.count_if(F.col("outcome") == "ok").alias("oks"),
        F.max("attempt").alias("max_attempt"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.max(F.struct("started_at", "attempt_id", "outcome")).alias("_last"),
    ).selectExpr(
        "url", "attempts", "timeouts", "empties", "oks", "max_attempt", "first_started_at",
        "last_started_at", "_last.outcome AS last_outcome", "oks > 0 AS succeeded",
    )


def resume_queue(store: DataFrame, attempts: DataFrame, frontier: DataFrame) -> DataFrame:
    """URLs to fetch again: tried or planned, but never stored with content."""
    summary = attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "timeout").alias("_timeouts"),
        F.count_if(F.col("outcome") == "empty").alias("_empties"),
        F.count_if(F.col("outcome") == "ok").alias("_oks"),
        F.max("started_at").alias("last_started_at"),
    )
    wanted = attempts.select("url").unionByName(frontier.select("url")).distinct()
    with_content = store.where(NONEMPTY).select("url").distinct()
    open_urls = wanted.join(with_content, "url", "left_anti")
    return open_urls.join(summary, "url", "left").selectExpr(
        "url",
        "CASE WHEN attempts IS NULL THEN 'not_attempted' "
        "WHEN _timeouts = attempts THEN 'timed_out' "
        "WHEN _empties > 0 AND _oks = 0 THEN 'empty' ELSE 'lost' END AS reason",
        "coalesce(attempts, 0) AS attempts",
        "last_started_at",
    )


def consistency(store: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per fetch id and problem between the store and the log."""
    fetches = store.select("fetch_id", "url", F.expr(f"{NONEMPTY}").alias("full"))
    tried = attempts.where("fetch_id IS NOT NULL").select("fetch_id", F.col("url").alias("a_url"), "outcome")
    no_attempt = fetches.join(tried, "fetch_id", "left_anti").selectExpr("fetch_id", "'no_attempt' AS problem")
    orphan = tried.join(fetches, "fetch_id", "left_anti").selectExpr("fetch_id", "'orphan_attempt' AS problem")
    pairs = fetches.join(tried, "fetch_id").selectExpr(
        "fetch_id",
        "explode(array_compact(array("
        "CASE WHEN (outcome = 'ok' AND NOT full) OR (outcome = 'empty' AND full) OR outcome = 'timeout' "
        "THEN 'outcome_mismatch' END, "
        "CASE WHEN NOT (url <=> a_url) THEN 'url_mismatch' END))) AS problem",
    )
    return no_attempt.unionByName(orphan).unionByName(pairs).distinct()
