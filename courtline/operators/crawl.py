"""Crawl planning as table work: from the pages held, the pages still needed.

The crawl walks a fixed two-hop graph: season index pages link to month
schedule pages, which link to box scores.  Given the stored pages, the
frontier is every linked key not stored under its kind, plus season seeds for
every league seen.  Links are read from pages in one ``mapInArrow`` pass; the
choice of URL per key, the anti-joins and the union are Spark operators.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import html as H
from courtline.functions.columns import lit_str
from courtline.functions.workers import dealt_evenly, few_at_once, ship_by_value

ship_by_value(__name__)

# The archive's host as schedule and box-score links are resolved against it:
# schedule URLs omit "www.", index and box-score URLs carry it.
SCHEDULE_HOST = "https://hoopsarchive.example"
SCORE_HOST = "https://www.hoopsarchive.example"
INDEX_HOST = "https://www.hoopsarchive.example"
FIRST_SEASON, LAST_SEASON = 2016, 2024
# A league appears in index and schedule URLs as /leagues/LEAGUE_YYYY_games[-month].html.
LEAGUE_PATH = r"^/leagues/([^/]+)_([0-9]{4})_games(-[^/]+)?[.]html$"

LINK_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("page_key", pa.string()),
        ("pos", pa.int32()),
        ("href", pa.string()),
        ("in_filter", pa.bool_()),
        ("in_schedule", pa.bool_()),
        ("in_nav", pa.bool_()),
    ]
)
LINK_DDL = "kind string, page_key string, pos int, href string, in_filter boolean, in_schedule boolean, in_nav boolean"


def _links_task(carry: tuple[str, ...]):
    schema = pa.schema([*LINK_SCHEMA, *[(c, pa.int64()) for c in carry]])

    def run(batches):
        for batch in few_at_once(batches):
            out = {name: [] for name in schema.names}
            cols = [batch.column(c).to_pylist() for c in ("kind", "page_key", "html", *carry)]
            for kind, key, page, *extra in zip(*cols):
                root = H.parse(page, plain_tables="filter" not in (page or "").lower())  # a scope is found by that class
                scopes = H.link_scopes(root)
                for pos, a in enumerate(H.links(root)):
                    ident = id(a)
                    out["kind"].append(kind)
                    out["page_key"].append(key)
                    out["pos"].append(pos)
                    out["href"].append(a.attrs["href"])
                    out["in_filter"].append(ident in scopes.filter)
                    out["in_schedule"].append(ident in scopes.schedule)
                    out["in_nav"].append(ident in scopes.nav)
                    for c, v in zip(carry, extra):
                        out[c].append(v)
                H.release(root)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def page_links(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every ``a`` with an ``href`` of every page, in document order, repeats
    kept.  ``carry`` names bigint columns of the page copied onto its links."""
    ddl = LINK_DDL + "".join(f", {c} bigint" for c in carry)
    return dealt_evenly(pages.select("kind", "page_key", "html", *carry)).mapInArrow(_links_task(tuple(carry)), ddl)


def _key_of(url_col: str) -> str:
    return f"substring_index({url_col}, '/', -1)"


def first_link_per_key(links: DataFrame, host: str) -> DataFrame:
    """Resolve hrefs against ``host`` and keep, per target key, the URL met
    first in (source page key, link position) order."""
    resolved = links.selectExpr(
        f"concat({lit_str(host)}, href) AS url", "page_key AS found_on", "pos"
    ).selectExpr(f"{_key_of('url')} AS page_key", "found_on", "pos", "url")
    return resolved.groupBy("page_key").agg(F.min(F.struct("found_on", "pos", "url")).alias("m")).selectExpr(
        "page_key", "m.url AS url", "m.found_on AS found_on"
    )


def schedule_targets(links: DataFrame, stored: DataFrame) -> DataFrame:
    """Schedule pages linked from the season filter of stored index pages, not
    stored yet.  ``links`` are links of stored pages, ``stored`` their keys."""
    found = first_link_per_key(links.where("kind = 'index' AND in_filter"), SCHEDULE_HOST)
    held = stored.where("kind = 'schedule'").select("page_key")
    return found.join(held, "page_key", "left_anti")


def box_score_targets(links: DataFrame, stored: DataFrame) -> DataFrame:
    """Box scores linked from the schedule block of stored schedule pages, not
    stored yet."""
    found = first_link_per_key(
        links.where("kind = 'schedule' AND in_schedule AND instr(href, 'boxscore') > 0 AND instr(href, '.html') > 0"),
        SCORE_HOST,
    )
    held = stored.where("kind = 'score'").select("page_key")
    return found.join(held, "page_key", "left_anti")


def schedule_frontier(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """``pages`` are stored pages; only index pages are parsed."""
    return schedule_targets(page_links(pages.where("kind = 'index'")), stored)


def box_score_frontier(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """``pages`` are stored pages; only schedule pages are parsed."""
    return box_score_targets(page_links(pages.where("kind = 'schedule'")), stored)


def leagues(store: DataFrame) -> DataFrame:
    """Distinct league codes named by index or schedule URLs of the store."""
    path = "try_parse_url(url, 'PATH')"
    return (
        store.selectExpr(f"regexp_extract({path}, '{LEAGUE_PATH}', 1) AS league")
        .where("league IS NOT NULL AND league <> ''")
        .distinct()
    )


def season_seeds(league_codes: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """One season-index page per league and season.

    Seasons come from the fixed range; each league row is expanded with
    ``explode(sequence(...))``, so no cross join is needed.
    """
    return league_codes.selectExpr("league", f"explode(sequence({first}, {last})) AS season").selectExpr(
        "league",
        "season",
        "concat(league, '_', CAST(season AS STRING), '_games.html') AS page_key",
    ).selectExpr("league", "season", "page_key", f"concat({lit_str(INDEX_HOST + '/leagues/')}, page_key) AS url")


def seeds_for(league_codes: DataFrame, stored: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """The season seeds, flagged when stored."""
    held = stored.where("kind = 'index'").selectExpr("page_key", "true AS stored")
    return season_seeds(league_codes, first, last).join(held, "page_key", "left").selectExpr(
        "league", "CAST(season AS INT) AS season", "page_key", "url", "coalesce(stored, false) AS stored"
    )


def season_seed_urls(store: DataFrame, stored: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    return seeds_for(leagues(store), stored, first, last)


def frontier(league_codes: DataFrame, stored: DataFrame, links: DataFrame) -> DataFrame:
    """Every page the next crawl must fetch, with its depth in the walk."""
    seeds = seeds_for(league_codes, stored).where("NOT stored").selectExpr(
        "'index' AS kind", "page_key", "url", "0 AS depth"
    )
    schedules = schedule_targets(links, stored).selectExpr("'schedule' AS kind", "page_key", "url", "1 AS depth")
    scores = box_score_targets(links, stored).selectExpr("'score' AS kind", "page_key", "url", "2 AS depth")
    return seeds.unionByName(schedules).unionByName(scores)


def crawl_frontier(store: DataFrame, pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The frontier of a store: ``pages`` are its stored pages, ``stored`` their keys."""
    links = page_links(pages.where("kind IN ('index', 'schedule')"))
    return frontier(leagues(store), stored, links)
