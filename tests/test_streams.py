"""Streams end where the batch jobs are, whatever the arrival order and restarts."""

import os
import shutil
import tempfile
from datetime import datetime

import duckdb
import pyarrow.parquet as pq

from courtline.plans import crawl_jobs, games_jobs
from courtline.session import list_children, run_folder
from courtline.sources.tables import FETCH_ATTEMPTS_SCHEMA, PAGE_STORE_SCHEMA
from courtline.streaming import crawl_stream, fetch_stream, records_stream
from tests.compare import assert_same


def split_files(src: str, parts: int, order_sql: str) -> list[str]:
    """Write the table as ``parts`` Parquet files in the given row order; return their paths."""
    folder = tempfile.mkdtemp(prefix="courtline-stream-in-")
    table = duckdb.sql(f"SELECT * FROM '{src}' ORDER BY {order_sql}").to_arrow_table()
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def feed(paths, upto, into):
    os.makedirs(into, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(into, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


def test_frontier_stream_is_order_free_and_restartable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    paths = split_files(f"{data_dir}/page_store.parquet", 4, "hash(fetch_id)")
    source = tempfile.mkdtemp(prefix="courtline-stream-src-")
    work = run_folder(spark, "test_stream_frontier")
    feed(paths, 2, source)
    crawl_stream.stream_crawl_frontier(spark, source, work, files_per_batch=1).collect()
    feed(paths, 4, source)
    final = crawl_stream.stream_crawl_frontier(spark, source, work, files_per_batch=1)
    assert_same(final.collect(), crawl_jobs.plan_frontier(spark, data_dir).collect())


def write_pages(spark, folder, rows):
    """Append made-up fetches: kind, key, minute of the fetch, fetch id, html."""
    rows = [(i, kind, key, f"https://h.example/leagues/{key}", html, datetime(2024, 5, 1, 0, minute), 200) for kind, key, minute, i, html in rows]
    spark.createDataFrame(rows, PAGE_STORE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_frontier_follows_a_late_earlier_fetch_and_writes_only_changes(spark):
    def index(*months):
        return f"<div id=content><div class=filter>{''.join(f'<a href=/leagues/AB_2024_games-{m}.html>m</a>' for m in months)}</div></div>"

    source, work = run_folder(spark, "test_pages"), run_folder(spark, "test_late_fetch")

    def wanted():
        frontier = crawl_stream.stream_crawl_frontier(spark, source, work)
        return sorted(r.page_key[14:-5] for r in frontier.where("kind = 'schedule'").collect())

    def written():
        folder = os.path.join(work, "frontier", "changes")
        return spark.read.parquet(os.path.join(folder, list_children(spark, folder)[-1])).count()

    write_pages(spark, source, [("index", "AB_2024_games.html", 5, 1, index("may", "june"))])
    assert wanted() == ["june", "may"]
    write_pages(spark, source, [("index", "AB_2024_games.html", 6, 2, index("july")), ("schedule", "AB_2024_games-may.html", 6, 3, "<p>none</p>")])
    assert wanted() == ["june"] and written() == 1
    write_pages(spark, source, [("index", "AB_2024_games.html", 4, 4, index("may", "april")), ("index", "AB_2024_games.html", 4, 5, "")])
    assert wanted() == ["april"] and written() == 2


def test_fetch_counts_write_only_touched_hours(spark):
    source, work = run_folder(spark, "test_attempts"), run_folder(spark, "test_touched_hours")

    def add(*rows):
        rows = [(i, url, 1, datetime(2024, 5, 1, hour, 59), "ok", i, None, ms) for i, url, hour, ms in rows]
        spark.createDataFrame(rows, FETCH_ATTEMPTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        counts = fetch_stream.stream_fetch_counts(spark, source, work)
        folder = os.path.join(work, "counts", "changes")
        changed = spark.read.parquet(os.path.join(folder, list_children(spark, folder)[-1])).count()
        return sorted((r.window_start.hour, r.attempts, r.urls, r.elapsed_ms) for r in counts.collect()), changed

    assert add((1, "a", 3, 10), (2, "a", 3, None), (3, "b", 4, None)) == ([(3, 2, 1, 10), (4, 1, 1, None)], 2)
    assert add((4, "b", 3, 5), (5, "a", 3, 5)) == ([(3, 4, 2, 20), (4, 1, 1, None)], 1)


def test_records_stream_counts_repeats_once(spark, data_root):
    for name in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, name)
        paths = split_files(f"{data_dir}/team_games.parquet", 3, "export_row")
        source = tempfile.mkdtemp(prefix="courtline-stream-src-")
        work = run_folder(spark, "test_stream_records")
        schema = spark.read.parquet(f"{data_dir}/team_games.parquet").schema
        feed(paths, 1, source)
        records_stream.stream_team_records(spark, source, work, schema=schema).collect()
        feed(paths, 3, source)
        final = records_stream.stream_team_records(spark, source, work, schema=schema, files_per_batch=1)
        assert_same(final.collect(), games_jobs.team_season_records(spark, data_dir).collect())


def test_fetch_counts_include_late_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    paths = split_files(f"{data_dir}/fetch_attempts.parquet", 3, "started_at DESC")
    source = tempfile.mkdtemp(prefix="courtline-stream-src-")
    feed(paths, 3, source)
    got = fetch_stream.stream_fetch_counts(spark, source, run_folder(spark, "test_stream_counts"), files_per_batch=1)
    expected = duckdb.sql(
        f"SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, outcome, count(*) AS attempts, "
        f"count(DISTINCT url) AS urls, CAST(sum(elapsed_ms) AS BIGINT) AS elapsed_ms "
        f"FROM '{data_dir}/fetch_attempts.parquet' GROUP BY ALL"
    ).fetchall()
    assert_same([tuple(r) for r in got.select("window_start", "outcome", "attempts", "urls", "elapsed_ms").collect()], expected)
