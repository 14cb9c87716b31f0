"""Results of small hand-made inputs, value by value."""

from courtline.operators import crawl, games

PAGES = "kind string, page_key string, url string, html string"


def test_frontier_urls_come_from_the_first_link_in_the_right_block(spark):
    # made-up pages
    index = """<div id=content><a href=/leagues/AB_2024_games-no.html>x</a><DIV class="filter"><a>no address</a>
      <A HREF='/leagues/AB_2024_games-may.html'>May</A><!-- <a href=/leagues/AB_2024_games-old.html> --><a href=/leagues/AB_2024_games-june.html?a=1&amp;b=2>June</a></div></div>"""
    schedule = """<a href=/boxscores/202405010ZZZ.html>outside</a><div id=all_schedule><a href=/boxscores/202405010ABC.html>Box</a><a href=/boxscores/202405010ABC.html>again</a>
      <a href="/boxscores/index.fcgi?day=1">day</a><a href=/boxscores/202405020ABC.html>stored</a><a href=/teams/ABC.html>team</a></div>"""
    pages = spark.createDataFrame(
        [
            ("index", "AB_2024_games.html", "https://h.example/leagues/AB_2024_games.html", index),
            ("schedule", "AB_2024_games-april.html", "https://h.example/leagues/AB_2024_games-april.html", schedule),
            ("score", "202405020ABC.html", "https://h.example/boxscores/202405020ABC.html", "<p>held</p>"),
        ],
        PAGES,
    )
    found = {(r.kind, r.page_key): (r.url, r.depth) for r in crawl.crawl_frontier(pages, pages, pages.select("kind", "page_key")).collect()}
    seeds = {("index", f"AB_{y}_games.html"): (f"https://www.hoopsarchive.example/leagues/AB_{y}_games.html", 0) for y in range(2016, 2024)}
    assert found == seeds | {
        ("schedule", "AB_2024_games-may.html"): ("https://hoopsarchive.example/leagues/AB_2024_games-may.html", 1),
        ("schedule", "AB_2024_games-june.html?a=1&b=2"): ("https://hoopsarchive.example/leagues/AB_2024_games-june.html?a=1&b=2", 1),
        ("score", "202405010ABC.html"): ("https://www.hoopsarchive.example/boxscores/202405010ABC.html", 2),
    }


def test_null_profile_counts_and_places(spark):
    rows = spark.createDataFrame([(1, None, "x", None), (2, None, None, 0.5), (3, None, "", 1.5)], "a int, b int, c string, d double")
    assert sorted(map(tuple, games.null_profile(rows).collect())) == [("b", 3, 1), ("c", 1, 2), ("d", 1, 3)]
    assert games.null_free_column_names(rows) == ["a"]
    assert games.null_profile(rows.limit(0)).count() == 0
