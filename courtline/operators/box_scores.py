"""Box-score pages to rows: line scores, player rows, team summaries and games.

Each stored score page is parsed once, in a ``mapInArrow`` task, into one row
holding its navigation links and its tables as arrays of cell texts.  From that
row on, everything is Spark SQL: page-level checks use array functions on the
row itself, player rows come from ``posexplode``, and team totals and maxima are
one grouped aggregate.  Both rows of a game are worked out from its page's row,
so they need neither a shuffle nor a self-join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import html as H
from courtline.functions.columns import lit_str, q, sql
from courtline.functions.workers import dealt_evenly, few_at_once, ship_by_value

ship_by_value(__name__)

BOX_ID_SQL = "^box-(.+)-game-(basic|advanced)$"

_ROWS = pa.list_(pa.list_(pa.string()))
_TABLE = pa.struct([("id", pa.string()), ("header", pa.list_(pa.string())), ("body", _ROWS), ("footer", _ROWS)])
PARSED_SCHEMA = pa.schema(
    [("page_key", pa.string()), ("fetch_id", pa.int64()), ("nav_links", pa.list_(pa.string())), ("tables", pa.list_(_TABLE))]
)
PARSED_DDL = (
    "page_key string, fetch_id long, nav_links array<string>, "
    "tables array<struct<id: string, header: array<string>, body: array<array<string>>, footer: array<array<string>>>>"
)


def _texts(values: Iterable[str | None]) -> pa.Array:
    return pa.array(values, pa.string())


def _lists(values: Sequence[Sequence], inner: Callable[[list], pa.Array]) -> pa.Array:
    """An Arrow array of lists; ``inner`` makes the array of all their elements, which is faster than converting list by list."""
    offsets = pa.array(accumulate(map(len, values), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, inner(list(chain.from_iterable(values))))


def _table_structs(tables: list[tuple[str | None, H.Table]]) -> pa.Array:
    rows = lambda part: _lists(part, lambda found: _lists(found, _texts))
    columns = [
        _texts([ident for ident, _ in tables]),
        _lists([t.header for _, t in tables], _texts),
        rows([t.body for _, t in tables]),
        rows([t.footer for _, t in tables]),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_TABLE))


def _score_task(batches):
    for batch in few_at_once(batches):
        links, tables = [], []
        for page in batch.column(2).to_pylist():
            root = H.parse(page, plain_tables=True)
            nav = H.first_by_id(root, "bottom_nav_container")
            tables.append([(el.id, H.read_table(el)) for el in H.tables(root)])
            links.append([a.attrs["href"] for a in H.links(nav)] if nav is not None else [])
            H.release(root)
        columns = [batch.column(0), batch.column(1), _lists(links, _texts), _lists(tables, _table_structs)]
        yield pa.RecordBatch.from_arrays(columns, schema=PARSED_SCHEMA)


def parse_score_pages(pages: DataFrame) -> DataFrame:
    """One row per stored score page: the links of its bottom navigation and all its tables."""
    return dealt_evenly(pages.where("kind = 'score'").select("page_key", "fetch_id", "html")).mapInArrow(_score_task, PARSED_DDL)


def score_pages(parsed: DataFrame) -> DataFrame:
    """Parsed pages as the box-score operators read them.

    ``tables`` holds the first table of each wanted id, with body and footer as one
    list of rows; the line score has body rows only. ``season`` is from the
    navigation, ``date`` and ``game_id`` are from the key.
    """
    wanted = f"t.id IS NOT NULL AND (t.id = 'line_score' OR t.id RLIKE '{BOX_ID_SQL}') AND array_position(tables.id, t.id) = i + 1"
    rows = "IF(t.id = 'line_score', t.body, concat(t.body, t.footer))"
    return sql(
        parsed,
        "SELECT page_key, fetch_id, nav_links, endswith(page_key, 'html') AS is_html, "
        "regexp_replace(page_key, '[.]html$', '') AS game_id, "
        "try_cast(substring_index(substring_index(try_element_at(nav_links, 2), '/', -1), '_', 1) AS INT) AS season, "
        "try_to_date(substring(page_key, 1, 8), 'yyyyMMdd') AS date, "
        f"transform(filter(tables, (t, i) -> {wanted}), "
        f"t -> struct(t.id AS table_id, size({rows}) AS n_rows, t.header AS header, {rows} AS rows)) AS tables "
        "FROM {df}",
    ).selectExpr("*", "try_element_at(filter(tables, t -> t.table_id = 'line_score'), 1) AS line").selectExpr(
        "*", "transform(coalesce(line.rows, array()), r -> trim(try_element_at(r, 1))) AS teams"
    )


def computed_once(parsed: DataFrame) -> DataFrame:
    """The same pages, with their tables worked out before anything filters by them.

    Spark moves a filter below the expressions that it reads, and would work out a page's tables anew
    for each mention of them in the filter. It doesn't do so with what a generator makes.
    """
    made = ["tables", "line", "teams"]
    return parsed.selectExpr(*[q(c) for c in parsed.columns if c not in made], f"inline(array(struct({', '.join(made)})))")


def line_scores(parsed: DataFrame) -> DataFrame:
    """Team and final score of each line-score row; row 0 away, row 1 home."""
    return parsed.where("is_html AND line IS NOT NULL").selectExpr(
        "game_id", "page_key", "line.n_rows AS n_rows", "posexplode(line.rows) AS (row_idx, cells)"
    ).selectExpr(
        "game_id",
        "page_key",
        "CAST(row_idx AS INT) AS row_idx",
        "n_rows",
        "CASE WHEN row_idx = 0 THEN 0 WHEN row_idx = 1 THEN 1 END AS home",
        "trim(try_element_at(cells, 1)) AS team",
        "try_cast(try_element_at(cells, -1) AS INT) AS total",
    )


def number_sql(text: str) -> str:
    """A cell as a number: thousands commas and a leading '+' removed, null
    unless what is left is a plain decimal."""
    t = f"replace({text}, ',', '')"
    return f"CASE WHEN {t} RLIKE '^[+]?-?([0-9]+([.][0-9]*)?|[.][0-9]+)$' THEN CAST(ltrim('+', {t}) AS DOUBLE) END"


def box_tables(parsed: DataFrame) -> DataFrame:
    """The box tables of the line-score teams: one row per page and table."""
    return computed_once(parsed).where("is_html AND line IS NOT NULL").selectExpr(
        "game_id",
        "page_key",
        "season",
        "date",
        "teams",
        "try_cast(try_element_at(try_element_at(line.rows, 1), -1) AS INT) AS total0",
        "try_cast(try_element_at(try_element_at(line.rows, 2), -1) AS INT) AS total1",
        "tables AS page_tables",
        "inline(filter(tables, t -> t.table_id <> 'line_score' AND "
        "(array_contains(transform(teams, tm -> concat('box-', tm, '-game-basic')), t.table_id) OR "
        "array_contains(transform(teams, tm -> concat('box-', tm, '-game-advanced')), t.table_id))))",
    ).selectExpr(
        "game_id",
        "page_key",
        "season",
        "teams",
        f"regexp_extract(table_id, '{BOX_ID_SQL}', 1) AS team",
        f"regexp_extract(table_id, '{BOX_ID_SQL}', 2) AS kind",
        "n_rows",
        "header",
        "rows",
        "page_tables",
        "date",
        "total0",
        "total1",
    ).selectExpr(
        "game_id", "page_key", "season", "date", "total0", "total1", "teams", "team", "kind", "n_rows", "header", "rows",
        "transform(coalesce(try_element_at(filter(page_tables, t -> t.table_id = concat('box-', team, '-game-basic')), 1).header, "
        "array()), h -> lower(h)) AS basic_header",
    )


def box_rows_with_season(parsed: DataFrame) -> DataFrame:
    """Box rows in long form, carrying the page's season."""
    rows = box_tables(parsed).selectExpr(
        "game_id", "season", "team", "kind", "n_rows", "header", "posexplode(rows) AS (row_idx, cells)"
    )
    cells = rows.selectExpr(
        "game_id",
        "season",
        "team",
        "kind",
        "CAST(row_idx AS INT) AS row_idx",
        "n_rows",
        "trim(try_element_at(cells, 1)) AS player",
        "header",
        "posexplode(cells) AS (col_idx, text)",
    ).where("col_idx >= 1")
    return cells.selectExpr(
        "game_id",
        "season",
        "team",
        "kind",
        "row_idx",
        "n_rows",
        "player",
        "lower(try_element_at(header, col_idx + 1)) AS stat",
        f"{number_sql('text')} AS value",
    ).where("stat IS NOT NULL")


def box_score_rows(parsed: DataFrame) -> DataFrame:
    """Every player and totals row of each team's box tables, one row per stat."""
    return box_rows_with_season(parsed).drop("season")


def team_stat_summaries(rows: DataFrame) -> DataFrame:
    """Per team, game and stat: the totals row's value and the highest player
    value.  A stat in both tables takes the basic table's values."""
    agg = rows.groupBy("game_id", "team", "stat").agg(
        *[
            F.expr(e)
            for e in (
                "max(CASE WHEN kind = 'basic' AND row_idx = n_rows - 1 THEN value END) AS tb",
                "max(CASE WHEN kind = 'basic' AND row_idx < n_rows - 1 THEN value END) AS mb",
                "max(kind = 'basic') AS hb",
                "max(CASE WHEN kind = 'advanced' AND row_idx = n_rows - 1 THEN value END) AS ta",
                "max(CASE WHEN kind = 'advanced' AND row_idx < n_rows - 1 THEN value END) AS ma",
            )
        ]
    )
    return agg.selectExpr(
        "game_id",
        "team",
        "stat",
        "IF(hb, 'basic', 'advanced') AS source",
        "IF(hb, tb, ta) AS total",
        "IF(hb, mb, ma) AS max",
    )


@dataclass(frozen=True)
class StatSchema:
    """The frozen stat list, and which stats the advanced table repeats."""

    stats: list[str]
    in_both: set[str]
    page_key: str | None


def _dedupe(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))


def _has_tables_sql(team: str) -> str:
    return " AND ".join(
        f"exists(tables, t -> t.table_id = concat('box-', {team}, '-game-{k}'))" for k in ("basic", "advanced")
    )


def stat_schema(parsed: DataFrame) -> StatSchema:
    """The stat list of the first complete page (lowest key), frozen for all pages.

    One small aggregate picks the page; only its two header lists reach the driver.
    """
    complete = computed_once(parsed).where(
        f"is_html AND line IS NOT NULL AND line.n_rows = 2 AND {_has_tables_sql('try_element_at(teams, 1)')} AND {_has_tables_sql('try_element_at(teams, 2)')}"
    ).selectExpr(
        "page_key",
        "try_element_at(filter(tables, t -> t.table_id = concat('box-', try_element_at(teams, 1), '-game-basic')), 1).header AS basic",
        "try_element_at(filter(tables, t -> t.table_id = concat('box-', try_element_at(teams, 1), '-game-advanced')), 1).header AS advanced",
    )
    row = complete.selectExpr("min(struct(page_key, basic, advanced)) AS m").first()
    if row is None or row["m"] is None:
        return StatSchema([], set(), None)
    m = row["m"]
    basic = [h.lower() for h in (m["basic"] or [])[1:]]
    advanced = [h.lower() for h in (m["advanced"] or [])[1:]]
    stats = [s for s in _dedupe(basic + advanced) if "bpm" not in s]
    return StatSchema(stats, set(basic) & set(advanced), m["page_key"])


def stat_schema_table(spark, schema: StatSchema) -> DataFrame:
    return spark.createDataFrame(list(enumerate(schema.stats)), "pos int, stat string")


def _reject_sql(schema: StatSchema) -> str:
    stats = "array(" + ", ".join(lit_str(s) for s in schema.stats) + ")" if schema.stats else "CAST(array() AS ARRAY<STRING>)"

    def table(team: str, kind: str) -> str:
        return f"try_element_at(filter(tables, t -> t.table_id = concat('box-', {team}, '-game-{kind}')), 1)"

    def headers(team: str) -> str:
        return (
            f"transform(concat(coalesce(filter({table(team, 'basic')}.header, (h, i) -> i > 0), array()), "
            f"coalesce(filter({table(team, 'advanced')}.header, (h, i) -> i > 0), array())), h -> lower(h))"
        )

    four = [table(t, k) for t in ("try_element_at(teams, 1)", "try_element_at(teams, 2)") for k in ("basic", "advanced")]
    missing_table = " OR ".join(f"{t} IS NULL" for t in four)
    no_totals = " OR ".join(f"{t}.n_rows = 0" for t in four)
    missing_stat = " OR ".join(f"size(array_except({stats}, {headers(t)})) > 0" for t in ("try_element_at(teams, 1)", "try_element_at(teams, 2)"))
    return (
        "CASE WHEN NOT is_html THEN 'not_html' "
        "WHEN line IS NULL OR line.n_rows = 0 THEN 'no_line_score' "
        "WHEN line.n_rows <> 2 OR try_element_at(teams, 1) <=> try_element_at(teams, 2) THEN 'not_two_teams' "
        f"WHEN {missing_table} THEN 'missing_table' "
        f"WHEN {missing_stat} THEN 'missing_stat' "
        f"WHEN {no_totals} THEN 'no_totals' "
        "WHEN date IS NULL THEN 'bad_date' "
        "WHEN season IS NULL THEN 'no_season' END"
    )


def with_reject_reason(parsed: DataFrame, schema: StatSchema) -> DataFrame:
    """Adds ``reason``: the first check a page fails, or null when it passes."""
    return computed_once(parsed).selectExpr("*", f"{_reject_sql(schema)} AS reason")


def score_page_meta(parsed: DataFrame) -> DataFrame:
    return parsed.where("is_html").select("game_id", "page_key", "season", "date")


def export_name(stat: str) -> str:
    """A header as the team-game table names it: ``%`` as ``_pct``, a leading
    ``3p`` as ``fg3`` and ``+/-`` as ``plus_minus``."""
    name = stat.replace("+/-", "plus_minus")
    if name.startswith("3p"):
        name = "fg3" + name[2:]
    return name.replace("%", "_pct")


def game_columns(schema: StatSchema) -> list[tuple[str, str, str, str]]:
    """Output columns of a team-game row's stats: ``(name, stat, part, table)``,
    with ``part`` total or max and ``table`` pref (basic, else advanced) or
    advanced for the advanced table's copy of a shared stat."""
    cols = []
    for part, suffix in (("total", ""), ("max", "_max")):
        for s in schema.stats:
            base = export_name(s) + suffix
            cols.append((base, s, part, "pref"))
            if s in schema.in_both:
                cols.append((base + "_adv", s, part, "advanced"))
    return cols


def _column_sums(side: int, kind: str) -> str:
    """SQL for one box table of a page: each column's stat, its value in the totals row and the highest player value."""
    table = f"filter(tables, t -> t.table_id = concat('box-', try_element_at(teams, {side + 1}), '-game-{kind}'))"
    numbers = f"transform(t.rows, cells -> transform(cells, text -> {number_sql('text')}))"
    column = (
        "struct(lower(h) AS stat, get(get(n, size(n) - 1), i) AS total, "
        "array_max(transform(slice(n, 1, size(n) - 1), r -> get(r, i))) AS max)"
    )
    columns = f"filter(transform(t.header, (h, i) -> IF(i > 0, {column}, NULL)), c -> c IS NOT NULL)"
    # The inner array of one element names the numbers, so that they are worked out once a table.
    return f"flatten(flatten(transform({table}, t -> transform(array({numbers}), n -> {columns}))))"


def pages_to_games(parsed: DataFrame, schema: StatSchema) -> DataFrame:
    """Two rows per valid game in the team-game layout, each game worked out from its page's own row."""
    ok = with_reject_reason(parsed, schema).where("reason IS NULL")
    tables = [(side, kind) for side in (0, 1) for kind in ("basic", "advanced")]
    points = lambda side: f"try_cast(try_element_at(try_element_at(line.rows, {side + 1}), -1) AS INT) AS total{side}"
    summed = ok.selectExpr(
        "game_id", "season", "date", "try_element_at(teams, 1) AS team0", "try_element_at(teams, 2) AS team1", points(0), points(1),
        f"inline(array(struct({', '.join(f'{_column_sums(side, kind)} AS {kind}{side}' for side, kind in tables)})))",
    )
    stats = "array(" + ", ".join(lit_str(x) for x in schema.stats) + ")" if schema.stats else "CAST(array() AS ARRAY<STRING>)"

    def per_stat(side: int, kind: str) -> str:
        best = lambda part: f"array_max(transform(c, x -> x.{part}))"
        found = f"filter({kind}{side}, x -> x.stat = s)"
        return (
            f"transform({stats}, s -> element_at(transform(array({found}), "
            f"c -> struct(size(c) > 0 AS held, {best('total')} AS total, {best('max')} AS max)), 1)) AS {kind}{side}"
        )

    per_game = summed.selectExpr(
        "game_id", "season", "date", "team0", "team1", "total0", "total1",
        f"inline(array(struct({', '.join(per_stat(side, kind) for side, kind in tables)})))",
    )
    cols = game_columns(schema)
    position = {stat: i for i, stat in enumerate(schema.stats)}

    def value(side: int, stat: str, part: str, table: str) -> str:
        basic, advanced = (f"{kind}{side}[{position[stat]}]" for kind in ("basic", "advanced"))
        return f"{advanced}.{part}" if table == "advanced" else f"IF({basic}.held, {basic}.{part}, {advanced}.{part})"

    def side_struct(me: int, other: int) -> str:
        fields = ["'game_id', game_id"]
        fields += [f"{lit_str(name)}, {value(me, stat, part, table)}" for name, stat, part, table in cols]
        fields += [f"'team', team{me}", f"'total', total{me}", f"'home', {me}", f"'index_opp', {other}"]
        fields += [f"{lit_str(name + '_opp')}, {value(other, stat, part, table)}" for name, stat, part, table in cols]
        fields += [f"'team_opp', team{other}", f"'total_opp', total{other}", f"'home_opp', {other}"]
        fields += ["'season', season", "'date', date", f"'won', coalesce(total{me} > total{other}, false)"]
        return "named_struct(" + ", ".join(fields) + ")"

    return per_game.selectExpr(f"inline(array({side_struct(0, 1)}, {side_struct(1, 0)}))")


def model_columns(games: DataFrame) -> DataFrame:
    """The games without the copies of advanced tables and the opponent's index, which say nothing new."""
    return games.selectExpr(*[q(c) for c in games.columns if c != "index_opp" and not c.removesuffix("_opp").endswith("_adv")])


def player_rows(parsed: DataFrame) -> DataFrame:
    """Player rows (totals rows left out) of basic tables, wide on a few stats."""
    rows = box_rows_with_season(parsed).where("kind = 'basic' AND row_idx < n_rows - 1")
    return rows.groupBy("game_id", "season", "team", "row_idx", "player").agg(
        *[F.expr(f"max(CASE WHEN stat = '{s}' THEN value END) AS {s}") for s in ("pts", "trb", "ast")]
    )
