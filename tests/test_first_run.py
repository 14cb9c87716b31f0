"""Tables that are folders, replayed micro-batches, empty stores and key look-ups."""

import os
import tempfile

import pytest

from courtline.operators import crawl
from courtline.plans import crawl_jobs, games_jobs
from courtline.session import list_children, run_folder, snapshot_path
from courtline.streaming import changes, crawl_stream, fetch_stream, records_stream
from tests.compare import assert_same


@pytest.fixture(scope="module")
def folders(spark, data_root):
    """The smallest tables, each as a folder of part files."""
    out = tempfile.mkdtemp(prefix="courtline-folders-")
    for name in ("page_store", "fetch_attempts", "team_games"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_tables_that_are_folders(spark, folders):
    frontier = crawl_stream.stream_crawl_frontier_job(spark, folders)
    assert_same(frontier.collect(), crawl_jobs.plan_frontier(spark, folders).select(*frontier.columns).collect())
    assert fetch_stream.stream_fetch_counts_job(spark, folders).selectExpr("sum(attempts)").first()[0] == spark.read.parquet(f"{folders}/fetch_attempts.parquet").count()
    standings = records_stream.stream_team_records_job(spark, folders)
    assert_same(standings.collect(), games_jobs.team_season_records(spark, folders).select(*standings.columns).collect())


def test_change_table_survives_repeated_and_torn_batches(spark, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_EVERY", 3)
    out, keys = run_folder(spark, "changes"), ["k"]
    write = changes.keep_changes(out, keys)
    for batch_id, rows in enumerate(["a=1 b=1", "b=2", "c=3", "a=4 c=null"]):
        rows = [tuple(r.split("=")) for r in rows.split()]
        for _ in range(2):  # as after a stop between a batch's end and its commit
            write(spark.createDataFrame([(k, None if v == "null" else int(v)) for k, v in rows], "k string, v int"), batch_id)
    torn = spark.createDataFrame([("a", 9)], "k string, v int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    torn.parquet(snapshot_path(os.path.join(out, "changes"), 4))
    assert list_children(spark, os.path.join(out, "merged"))
    assert sorted(map(tuple, changes.current_rows(spark, out, keys).collect())) == [("a", 4), ("b", 2), ("c", None)]


def test_first_merge_goes_into_an_empty_store(spark, folders):
    inserted = crawl_jobs.store_fetched_pages(spark, folders, cutoff="2000-01-01 00:00:00")
    assert inserted.count() == crawl_jobs.canonical_page_store(spark, folders).count() > 0


def test_key_lookups_move_no_page_bodies(spark, folders):
    plan = crawl_jobs.season_seed_urls(spark, folders)._jdf.queryExecution().executedPlan().toString()
    above_scan = [line for line in plan.split("\n") if "Exchange" in line or "Aggregate" in line]
    assert above_scan and not any("html" in line for line in above_scan)


def test_league_is_read_from_index_pages_only(spark):
    urls = [("https://h.example/leagues/AB_2020_games.html",), ("https://h.example/leagues/CD_2020_gamesXhtml",)]
    assert [r.league for r in crawl.leagues(spark.createDataFrame(urls, "url string")).collect()] == ["AB"]
