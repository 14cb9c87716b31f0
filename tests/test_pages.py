"""Page store, merge and crawl-frontier laws, and box scores from a rendered page."""

import datetime
import os

import pyarrow as pa

from courtline.functions.workers import PAGES_AT_ONCE
from courtline.operators import box_scores as B
from courtline.operators import crawl as C
from courtline.operators import pages as PG
from courtline.session import run_folder
from courtline.sources.tables import PAGE_STORE_SCHEMA, read_page_store
from tests.compare import assert_same

T0 = datetime.datetime(2024, 5, 1)


def store(spark, rows):
    """rows: (fetch_id, kind, page_key, html, minutes after T0); URLs are made up from the key."""
    return spark.createDataFrame(
        [(f, k, p, f"https://www.hoopsarchive.example/x/{p}", h, T0 + datetime.timedelta(minutes=m), 200) for f, k, p, h, m in rows],
        PAGE_STORE_SCHEMA,
    )


def test_first_non_empty_fetch_wins(spark):
    df = store(
        spark,
        [
            (1, "score", "a.html", "", 0),
            (2, "score", "a.html", "later", 5),
            (3, "score", "a.html", "first", 3),
            (4, "score", "a.html", "tie", 3),
            (5, "score", "b.html", None, 1),
            (6, "score", "c.html", "  ", 1),
            (7, "index", "a.html", "other kind", 9),
        ],
    )
    got = {(r["kind"], r["page_key"]): (r["fetch_id"], r["fetches"]) for r in PG.canonical_pages(df).collect()}
    assert got == {("score", "a.html"): (3, 4), ("score", "c.html"): (6, 1), ("index", "a.html"): (7, 1)}
    empty = {r["page_key"]: (r["empty_fetches"], r["null_html"]) for r in PG.empty_fetch_keys(df).collect()}
    assert empty == {"b.html": (1, 1)}


def test_merge_is_insert_only_and_repeatable(spark, data_root):
    full = read_page_store(spark, os.path.join(data_root, "sf0.01"))
    cut = "fetched_at < TIMESTAMP_NTZ '2024-07-01 00:00:00'"
    path = os.path.join(run_folder(spark, "test_merge"), "store")
    PG.write_store(PG.canonical_pages(full.where(cut)), path)
    batch = full.where(f"NOT ({cut})")
    first = PG.merge_into_store(spark, path, batch).count()
    assert first > 0
    assert PG.merge_into_store(spark, path, batch).count() == 0
    merged = PG.read_store(spark, path).select(*PG.PAGE_COLUMNS)
    assert_same(merged.collect(), PG.canonical_pages(full).select(*PG.PAGE_COLUMNS).collect())


def test_storing_the_frontier_empties_it(spark, data_root):
    full = read_page_store(spark, os.path.join(data_root, "sf0.01"))
    pages = PG.canonical_pages(full)
    frontier = C.crawl_frontier(full, pages, pages.select("kind", "page_key"))
    wanted = frontier.collect()
    assert wanted
    # Made-up page bodies standing in for what the fetcher would store.
    fetched = spark.createDataFrame(
        [(10**12 + i, r["kind"], r["page_key"], r["url"], "<p>fetched</p>", T0, 200) for i, r in enumerate(wanted)],
        PAGE_STORE_SCHEMA,
    )
    grown = full.unionByName(fetched)
    gpages = PG.canonical_pages(grown)
    after = C.crawl_frontier(grown, gpages, gpages.select("kind", "page_key"))
    left = {(r["kind"], r["page_key"]) for r in after.collect()}
    assert not left & {(r["kind"], r["page_key"]) for r in wanted}


# A made-up box score: two teams, decoration rows, a did-not-play row, an
# unclosed cell, a commented-out stale line score and a totals footer.
PAGE = """
<div id="content"><!-- <table id="line_score"><tbody><tr><th>XXX</th><td>1</td></tr></tbody></table> -->
<table id="line_score"><thead><tr class="over_header"><th colspan=6>Scoring</th></tr>
<tr><th></th><th>1</th><th>T</th></tr></thead>
<tbody><tr><th><a href="/teams/AAA/2016.html">AAA</a></th><td>50</td><td><strong>98</strong></td></tr>
<tr><th><a href="/teams/BBB/2016.html">BBB</a></th><td>51</td><td><strong>101</strong></td></tr></tbody></table>
<table id="box-AAA-game-basic"><thead><tr class="over_header"><th colspan=5>Basic</th></tr>
<tr><th>Starters</th><th>MP</th><th>FG</th><th>PTS</th><th>+/-</th></tr></thead><tbody>
<tr><th>Player 1</th><td>34:12</td><td>22<td>58</td><td>+5</td></tr>
<tr class="thead"><th>Reserves</th><th>MP</th><th>FG</th><th>PTS</th><th>+/-</th></tr>
<tr><th>Player 2</th><td>20:00</td><td>15</td><td>40</td><td>-8</td></tr>
<tr><th>Player 3</th><td colspan=4>Did Not Play</td></tr></tbody>
<tfoot><tr><th>Team Totals</th><td>240</td><td>37</td><td>98</td><td></td></tr></tfoot></table>
<table id="box-AAA-game-advanced"><thead><tr><th>Starters</th><th>MP</th><th>TS%</th><th>BPM</th></tr></thead><tbody>
<tr><th>Player 1</th><td>34:12</td><td>.610</td><td>4.1</td></tr><tr><th>Player 2</th><td>20:00</td><td>.480</td><td>-1.0</td></tr>
<tr><th>Player 3</th><td colspan=3>Did Not Play</td></tr></tbody>
<tfoot><tr><th>Team Totals</th><td>240</td><td>.550</td><td></td></tr></tfoot></table>
<table id="box-BBB-game-basic"><thead><tr><th>Starters</th><th>MP</th><th>FG</th><th>PTS</th><th>+/-</th></tr></thead><tbody>
<tr><th>Player 1</th><td>30:00</td><td>25</td><td>61</td><td>+3</td></tr><tr><th>Player 2</th><td>28:30</td><td>14</td><td>40</td><td>0</td></tr></tbody>
<tfoot><tr><th>Team Totals</th><td>240</td><td>39</td><td>101</td><td></td></tr></tfoot></table>
<table id="box-BBB-game-advanced"><thead><tr><th>Starters</th><th>MP</th><th>TS%</th><th>BPM</th></tr></thead><tbody>
<tr><th>Player 1</th><td>30:00</td><td>.700</td><td>6.0</td></tr><tr><th>Player 2</th><td>28:30</td><td>.450</td><td>0.2</td></tr></tbody>
<tfoot><tr><th>Team Totals</th><td>240</td><td>.580</td><td></td></tr></tfoot></table>
<div id="bottom_nav_container"><p><a href="/leagues/LG/">League</a><a>no link</a><a href="/leagues/LG/2016_games.html">Schedule</a></div></div>
"""


def test_worked_box_score_becomes_two_rows(spark):
    pages = store(
        spark,
        [
            (1, "score", "201601050BBB.html", PAGE, 0),
            (2, "score", "201601050CCC.html?lang=es", PAGE, 0),
            (3, "score", "201613050DDD.html", PAGE, 0),
            (4, "score", "201601060EEE.html", PAGE.replace("box-BBB-game-advanced", "box-BBB-game-other"), 0),
        ],
    )
    parsed = B.score_pages(B.parse_score_pages(PG.canonical_pages(pages)).checkpoint(eager=True))
    schema = B.stat_schema(parsed)
    assert schema.stats == ["mp", "fg", "pts", "+/-", "ts%"]
    rejects = {r["page_key"]: r["reason"] for r in B.with_reject_reason(parsed, schema).where("reason IS NOT NULL").collect()}
    assert rejects == {
        "201601050CCC.html?lang=es": "not_html",
        "201613050DDD.html": "bad_date",
        "201601060EEE.html": "missing_table",
    }
    rows = {r["team"]: r for r in B.pages_to_games(parsed, schema).collect()}
    a, b = rows["AAA"], rows["BBB"]
    assert (a["total"], a["home"], a["team_opp"], a["won"]) == (98, 0, "BBB", False)
    assert (b["total"], b["home"], b["team_opp"], b["won"]) == (101, 1, "AAA", True)
    assert (a["mp"], a["mp_adv"], a["fg"], a["pts"], a["plus_minus"], a["ts_pct"]) == (240, 240, 37, 98, None, 0.55)
    assert (a["mp_max"], a["fg_max"], a["pts_max"], a["plus_minus_max"], a["ts_pct_max"]) == (None, 22, 58, 5, 0.61)
    assert b["ts_pct_max"] == 0.70 and a["pts_opp"] == 101 and a["season"] == 2016
    assert a["date"] == datetime.date(2016, 1, 5)
    assert not any("bpm" in c for c in a.asDict())
    summ = {(r["team"], r["stat"]): (r["source"], r["total"], r["max"]) for r in
            B.team_stat_summaries(B.box_score_rows(parsed)).where("game_id = '201601050BBB'").collect()}
    assert summ[("AAA", "mp")] == ("basic", 240.0, None)
    assert summ[("AAA", "bpm")] == ("advanced", None, 4.1)
    line = B.line_scores(parsed).where("game_id = '201601050BBB'").orderBy("row_idx").collect()
    assert [(r["team"], r["total"], r["home"]) for r in line] == [("AAA", 98, 0), ("BBB", 101, 1)]


def test_plans_have_no_cartesian_product(spark, data_root):
    full = read_page_store(spark, os.path.join(data_root, "sf0.01"))
    pages = PG.canonical_pages(full)
    frontier = C.crawl_frontier(full, pages, pages.select("kind", "page_key"))
    plan = frontier._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_score_pages_are_parsed_a_few_at_a_time():
    page = "<div id=bottom_nav_container><a href='/n'></a></div><table id=t><tr><td>1</td><td>2</td></tr></table>"
    n = 2 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"page_key": [f"{i}.html" for i in range(n)], "fetch_id": list(range(n)), "html": [page] * n})
    parsed = list(B._score_task([batch]))
    assert [b.num_rows for b in parsed] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    rows = [row for b in parsed for row in b.to_pylist()]
    assert [r["fetch_id"] for r in rows] == list(range(n))
    assert all(r["nav_links"] == ["/n"] and r["tables"][0]["body"] == [["1", "2"]] for r in rows)


def test_pages_that_compress_well_are_parsed_in_many_tasks(spark):
    pages = spark.range(400).selectExpr("'score' AS kind", "concat(id, '.html') AS page_key", "id AS fetch_id", "repeat('<p>', 9) AS html").coalesce(1)
    tasks = B.parse_score_pages(pages).selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(t["count"] for t in tasks) < 100


def test_a_page_is_worked_out_once_and_its_cells_are_not_sorted(spark):
    parsed = B.score_pages(spark.createDataFrame([("a.html", 1, [], [])], B.PARSED_DDL))
    schema = B.StatSchema(["fg"], set(), None)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    rejects = plan(B.with_reject_reason(parsed, schema).where("reason IS NOT NULL").select("page_key", "reason"))
    assert "Filter" not in rejects.split("Generate", 1)[1]  # nothing below it works the tables out again
    assert "SortAggregate" not in plan(B.pages_to_games(parsed, schema))
    assert "Exchange" not in plan(B.pages_to_games(parsed, schema))


def test_a_stat_with_two_columns_takes_the_greater_values(spark):
    table = lambda team, kind, header, *rows: (f"box-{team}-game-{kind}", ["Starters", *header], [list(r) for r in rows[:-1]], [list(rows[-1])])
    tables = [("line_score", [], [["A", "9"], ["B", "9"]], [])]
    for team in "AB":
        tables.append(table(team, "basic", ["FG", "fg"], ("p", "1", "4"), ("q", "3"), ("r",), ("Totals", "8", "7")))
        tables.append(table(team, "advanced", ["FG", "TS%"], ("p", "5", "x"), ("Totals", "6", ".5")))
    page = ("201601050B.html", 1, ["/a", "/2016_games.html"], tables)
    parsed = B.score_pages(spark.createDataFrame([page], B.PARSED_DDL))
    games = B.pages_to_games(parsed, B.stat_schema(parsed)).collect()
    assert [(g.team, g.fg, g.fg_max, g.fg_adv, g.fg_max_adv, g.ts_pct, g.ts_pct_max, g.won) for g in games] == [
        (team, 8, 4, 6, 5, 0.5, None, False) for team in "AB"
    ]


def test_numbers_are_plain_decimals(spark):
    texts = ["1,234", "+5", "-5", "+-5", "++5", ".5", "5.", "1e3", "NaN", "", "7:30", "-", "1.2.3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr(f"{B.number_sql('text')} AS n").collect()
    assert [r.n for r in rows] == [1234, 5, -5, -5, None, 0.5, 5, None, None, None, None, None, None, None]


def test_links_in_plain_tables_need_no_tree_and_keep_their_scopes(monkeypatch):
    table = "<table><tbody><tr><th><a href=\"/in\">a</a></th><td>1</td></tr></tbody></table>"
    pages = [f"<a href='/first'>f</a><div id='all_schedule'>{table}</div>", f"<div id='content'>{table.replace('<tr>', '<tr class=\"filter\">')}</div>"]
    sizes, parse = [], C.H.parse

    def measured(*args, **kwargs):
        root = parse(*args, **kwargs)
        sizes.append(len(root.doc))
        return root

    monkeypatch.setattr(C.H, "parse", measured)
    batch = pa.RecordBatch.from_arrays([pa.array(["score", "index"]), pa.array(["a", "b"]), pa.array(pages)], names=["kind", "page_key", "html"])
    rows = [r for found in C._links_task(())([batch]) for r in found.to_pylist()]
    assert [(r["page_key"], r["pos"], r["href"], r["in_filter"], r["in_schedule"]) for r in rows] == [
        ("a", 0, "/first", False, False), ("a", 1, "/in", False, True), ("b", 0, "/in", True, False)
    ]
    assert sizes[0] == 3 and sizes[1] > 3  # a link, a div and a table; the other page is searched for a class
