"""Holding the archive's box scores against the games that schedule pages list."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import html as H
from courtline.functions.columns import sql
from courtline.functions.workers import dealt_evenly, few_at_once, ship_by_value

ship_by_value(__name__)

_LINK = pa.struct([("href", pa.string()), ("listed", pa.bool_()), ("after", pa.string())])
ROW_SCHEMA = pa.schema([("found_on", pa.string()), ("pos", pa.int32()), ("links", pa.list_(_LINK))])
ROW_DDL = "found_on string, pos int, links array<struct<href: string, listed: boolean, after: string>>"
TEAM_LINK = "/teams/([^/]+)/"


def _row_links(row: H.Element, listed: set[int]) -> list[dict]:
    """The row's links; ``after`` is the text of the cell after the link's own."""
    cells = H.cells(row)
    texts = [c.text().strip() for c in cells[1:]] + [None]
    return [{"href": a.attrs["href"], "listed": id(a) in listed, "after": text} for c, text in zip(cells, texts) for a in H.links(c)]


def _schedule_task(batches):
    for batch in few_at_once(batches):
        out = []
        for key, page in zip(*(c.to_pylist() for c in batch.columns)):
            root = H.parse(page)
            listed = H.link_scopes(root).schedule
            table = next((t for t in H.tables(root) if t.id == "schedule"), None)
            parts = [] if table is None else [p for p in table.children if isinstance(p, H.Element) and p.tag == "tbody"]
            rows = [r for p in parts for r in p.children if isinstance(r, H.Element) and r.tag == "tr" and "thead" not in r.classes]
            out += [{"found_on": key, "pos": i, "links": _row_links(r, listed)} for i, r in enumerate(rows)]
            H.release(root)
        yield pa.RecordBatch.from_pylist(out, schema=ROW_SCHEMA)


def scheduled_games(pages: DataFrame) -> DataFrame:
    """One row per box score that the schedule lists: its key, and each side's team and points.

    A game listed more than once is taken from the first row, by the schedule page's key, then position.
    """
    rows = dealt_evenly(pages.where("kind = 'schedule'").select("page_key", "html")).mapInArrow(_schedule_task, ROW_DDL)
    games = sql(
        rows,
        "SELECT found_on, pos, "
        "try_element_at(filter(links, l -> l.listed AND contains(l.href, 'boxscore') AND contains(l.href, '.html')), 1).href AS href, "
        f"filter(links, l -> l.href RLIKE '{TEAM_LINK}') AS teams FROM {{df}}",
    ).where("href IS NOT NULL")
    side = lambda i, name: (
        f"regexp_extract(try_element_at(teams, {i}).href, '{TEAM_LINK}', 1) AS {name}_team, "
        f"try_cast(try_element_at(teams, {i}).after AS INT) AS {name}_points"
    )
    first = sql(
        games,
        f"SELECT substring_index(href, '/', -1) AS page_key, struct(found_on, pos, {side(1, 'away')}, {side(2, 'home')}) AS row FROM {{df}}",
    ).groupBy("page_key").agg(F.min("row").alias("row"))
    return first.select("page_key", "row.away_team", "row.away_points", "row.home_team", "row.home_points")


def reconcile(scheduled: DataFrame, scores: DataFrame) -> DataFrame:
    """Every game of the schedule or the archive, and how the two agree.

    ``scores`` are score pages as ``box_scores.with_reject_reason`` returns them.
    """
    points = lambda i: f"try_cast(try_element_at(try_element_at(line.rows, {i}), -1) AS INT)"
    held = scores.selectExpr(
        "page_key AS held_key", "reason",
        f"struct(get(teams, 0) AS away_team, {points(1)} AS away_points, get(teams, 1) AS home_team, {points(2)} AS home_points) AS score",
    )
    return scheduled.join(held, F.col("page_key") == F.col("held_key"), "full").selectExpr(
        "coalesce(page_key, held_key) AS page_key", "away_team", "away_points", "home_team", "home_points",
        "CASE WHEN page_key IS NULL THEN 'unscheduled' WHEN held_key IS NULL THEN 'missing' "
        "WHEN reason IS NOT NULL THEN 'rejected' "
        "WHEN NOT struct(away_team, away_points, home_team, home_points) <=> score THEN 'mismatch' ELSE 'ok' END AS status",
    )
