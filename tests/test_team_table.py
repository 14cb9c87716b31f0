"""The lasting team-game table, the schedule check and the shared parse, on pages made up for the tests."""

import datetime
import os

from pyspark.sql import functions as F

from courtline.operators import box_scores as B
from courtline.operators import pages as PG
from courtline.operators import schedule as SC
from courtline.operators import team_table as TT
from courtline.plans import box_score_jobs
from courtline.session import run_folder
from courtline.sources.tables import PAGE_STORE_SCHEMA

HEADS = {"basic": ["Starters", "MP", "PTS"], "advanced": ["Starters", "MP", "TS%"]}


def score_page(away, home, away_points, home_points, season=2020, heads=HEADS):
    """A box-score page with one player a team; made up."""
    line = "".join(f"<tr><td>{t}</td><td>{p}</td></tr>" for t, p in ((away, away_points), (home, home_points)))
    boxes = ""
    for team, points in ((away, away_points), (home, home_points)):
        for kind, names in heads.items():
            cells = "".join(f"<td>{points if n == 'PTS' else 240}</td>" for n in names[1:])
            head = "".join(f"<th>{n}</th>" for n in names)
            boxes += f"<table id=box-{team}-game-{kind}><thead><tr>{head}<tbody><tr><th>P{cells}<tfoot><tr><th>Totals{cells}</table>"
    nav = f"<div id=bottom_nav_container><a>x</a><a href=/l/>l</a><a href=/leagues/L/{season}_games.html>s</a></div>"
    return f"<table id=line_score><tbody>{line}</table>{boxes}{nav}"


def fetches(spark, rows):
    """Rows of (fetch id, kind, key, html), a day apart."""
    start = datetime.datetime(2024, 5, 1)
    return spark.createDataFrame([(i, k, key, f"u/{key}", html, start + datetime.timedelta(days=i), 200) for i, k, key, html in rows], PAGE_STORE_SCHEMA)


def new_store(spark, first):
    folder = run_folder(spark, "test_team_table")
    store, table = f"{folder}/store", f"{folder}/games"
    PG.write_store(PG.canonical_pages(first), store)
    TT.add_games(PG.read_store(spark, store), table)
    return store, table


def rows(df):
    return sorted((r.game_id, r.team, r.home, r.total, r.team_opp, r.total_opp, r.season, r.won) for r in df.collect())


OLD = [(1, "score", "202001010BBB.html", score_page("AAA", "BBB", 90, 100)), (2, "score", "bad.html", "<p>no tables")]
NEW = [
    (3, "score", "202001010BBB.html", score_page("AAA", "BBB", 1, 2)),  # stored already, now with other content
    (4, "score", "202001020AAA.html", score_page("BBB", "AAA", 95, 95)),
    (5, "score", "202001030AAA.html", score_page("BBB", "AAA", 80, 70, heads={"basic": ["S", "MP"], "advanced": ["S", "MP"]})),
    (6, "score", "202001020AAA.html", score_page("BBB", "AAA", 3, 4)),
]
ADDED = [("202001020AAA", "AAA", 1, 95, "BBB", 95, 2020, False), ("202001020AAA", "BBB", 0, 95, "AAA", 95, 2020, False)]


def test_refresh_adds_new_games_once(spark):
    store, table = new_store(spark, fetches(spark, OLD))
    assert rows(TT.refresh(spark, store, table, fetches(spark, NEW))) == ADDED
    assert TT.refresh(spark, store, table, fetches(spark, NEW)).count() == 0
    games = spark.read.parquet(f"{table}/games")
    assert rows(games.where("game_id = '202001010BBB'"))[0][3] == 90 and games.count() == 4
    assert {r.pts for r in games.where("game_id = '202001020AAA'").collect()} == {95.0}
    reasons = {r.page_key: r.reason for r in spark.read.parquet(f"{table}/quarantine").collect()}
    assert reasons == {"bad.html": "no_line_score", "202001030AAA.html": "missing_stat"}


def test_refresh_goes_on_where_a_run_was_stopped(spark):
    store, table = new_store(spark, fetches(spark, OLD))
    PG.merge_into_store(spark, store, fetches(spark, NEW))  # stopped before the games were added
    assert rows(TT.refresh(spark, store, table, fetches(spark, NEW))) == ADDED
    assert TT.refresh(spark, store, table, fetches(spark, NEW)).count() == 0
    assert spark.read.parquet(f"{table}/games").count() == 4


def test_first_batch_gives_an_empty_table_its_stats(spark):
    store, table = new_store(spark, fetches(spark, OLD[1:]))
    assert len(rows(TT.refresh(spark, store, table, fetches(spark, NEW)))) == 4


def test_refreshed_table_equals_games_of_all_pages(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    added = rows(box_score_jobs.refresh_team_games(spark, data_dir))
    before = rows(box_score_jobs.refresh_team_games(spark, data_dir, cutoff="2030-01-01 00:00:00"))
    everything = rows(box_score_jobs.refresh_team_games(spark, data_dir, cutoff="2000-01-01 00:00:00"))
    assert added and set(added) < set(everything) and not before
    assert everything == rows(box_score_jobs.pages_to_games(spark, data_dir))


def schedule_row(key, away, away_points, home, home_points, attrs=""):
    team = lambda code, points: f"<td><a href='/teams/{code}/2020.html'>x</a><td>{points}"
    return f"<tr {attrs}><th><a href='/boxscores/?day=1'>d</a>{team(away, away_points)}{team(home, home_points)}<td><a href='/boxscores/{key}'>Box Score</a>"


def test_schedule_check_gives_all_statuses(spark):
    listed = "".join(
        [
            schedule_row("202001010BBB.html", "AAA", 90, "BBB", 100),
            schedule_row("202001010BBB.html", "AAA", 1, "BBB", 2),  # a repeat
            schedule_row("202001020AAA.html", "BBB", 95, "AAA", "96"),
            schedule_row("202001040CCC.html", "AAA", "", "CCC", "x"),
            schedule_row("bad.html", "AAA", 1, "BBB", 2),
            schedule_row("skipped.html", "AAA", 1, "BBB", 2, "class=thead"),
            "<tr><td>no links</td></tr>",
        ]
    )
    pages = PG.canonical_pages(fetches(spark, [*OLD, *NEW[1:3], (9, "schedule", "s.html", f"<div id=all_schedule><table id=schedule>{listed}</table></div>")]))
    scores = B.score_pages(B.parse_score_pages(pages))
    found = SC.reconcile(SC.scheduled_games(pages), B.with_reject_reason(scores, B.stat_schema(scores)))
    assert {r.page_key: tuple(r)[1:] for r in found.collect()} == {
        "202001010BBB.html": ("AAA", 90, "BBB", 100, "ok"),
        "202001020AAA.html": ("BBB", 95, "AAA", 96, "mismatch"),
        "202001030AAA.html": (None, None, None, None, "unscheduled"),
        "202001040CCC.html": ("AAA", None, "CCC", None, "missing"),
        "bad.html": ("AAA", 1, "BBB", 2, "rejected"),
    }


def test_schedule_pages_that_compress_well_are_read_in_many_tasks(spark):
    html = f"<div id=all_schedule><table id=schedule>{schedule_row('KEY.html', 'AAA', 90, 'BBB', 100)}</table></div>"
    pages = spark.range(400).select(
        F.lit("schedule").alias("kind"), F.concat(F.lit("s"), "id").alias("page_key"), F.replace(F.lit(html), F.lit("KEY"), F.col("id").cast("string")).alias("html")
    ).coalesce(1)
    games = SC.scheduled_games(pages)
    assert games.count() == 400
    exchanges = games._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[1]
    assert "REPARTITION_BY_NUM" in exchanges


def test_export_works_out_the_games_once_and_orders_them(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    export = box_score_jobs.games_csv_export(spark, data_dir)
    folder = export.inputFiles()[0].split("/games_csv/")[0]
    games = spark.read.parquet(f"{folder}/games").orderBy("date", "game_id", "home").collect()
    lines = sorted(export.collect(), key=lambda r: int(r.row))
    assert [(int(r.row), r.date, r.team, int(r.total)) for r in lines] == [(i, str(g.date), g.team, g.total) for i, g in enumerate(games)]
    assert games


def test_pages_are_parsed_once_for_all_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    parsed = box_score_jobs.parsed_score_pages(spark, data_dir)
    assert parsed.columns == ["page_key", "fetch_id", "nav_links", "tables"] and parsed.count() > 0
    for job in (box_score_jobs.line_scores, box_score_jobs.box_score_rows, box_score_jobs.score_page_meta):
        assert job(spark, data_dir).inputFiles() == parsed.inputFiles()
