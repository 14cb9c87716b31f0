"""The team-game table: loading the export, labels, standings and checks.

A team-game row is one team's side of one game: its own totals and player
maxima, the same columns for the opponent with suffix ``_opp``, the season, the
date and whether it won.  Rows are keyed by ``(game_id, team)``.  The export has
no game id, so one is made from the date and the home team, the same way a box
score page is named (``yyyyMMdd0HHH``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import lit_str, q, sql, unpivot_long

# Columns of the export that are artifacts of how it was written: a row number,
# the opponent's positional index and the advanced tables' copies of minutes.
EXPORT_ARTIFACTS = ("export_row", "index_opp", "mp_adv", "mp_adv_opp")
INTEGER_COLUMNS = ("total", "home", "total_opp", "home_opp", "index_opp", "season")
# Columns that identify or label a row rather than describe the game.
NON_FEATURES = ("game_id", "season", "date", "won", "target", "team", "team_opp")


def by_team() -> Window:
    """A team's rows in time order; the id breaks ties between same-day rows."""
    return Window.partitionBy("team").orderBy("date", "game_id")


def game_id_sql(date: str = "date", home: str = "home", team: str = "team", team_opp: str = "team_opp") -> str:
    """SQL for the game id: ``yyyyMMdd`` + ``0`` + the home team's code."""
    return (
        f"concat(date_format({date}, 'yyyyMMdd'), '0', "
        f"CASE WHEN {home} = 1 THEN {team} ELSE {team_opp} END)"
    )


def typed_export(export: DataFrame) -> DataFrame:
    """The export with typed keys and a ``game_id`` in front; nothing dropped."""
    exprs = []
    for c in export.columns:
        if c in INTEGER_COLUMNS:
            exprs.append(f"CAST({q(c)} AS INT) AS {q(c)}")
        elif c == "date":
            exprs.append("try_to_date(CAST(date AS STRING), 'yyyy-MM-dd') AS date")
        else:
            exprs.append(q(c))
    typed = export.selectExpr(*exprs)
    return typed.selectExpr(f"{game_id_sql()} AS game_id", *[q(c) for c in typed.columns])


def games_from_export(export: DataFrame) -> DataFrame:
    """One row per ``(game_id, team)``, artifacts dropped, in the export's column order.

    A game written twice keeps the copy with the lowest ``export_row``.  Copies
    of one key sit next to each other in a team's time order, so the check runs
    in a per-team window; labelling later reuses its partitioning and sort.
    """
    typed = typed_export(export)
    keep = ", ".join(q(c) for c in typed.columns if c not in EXPORT_ARTIFACTS)
    return sql(
        typed,
        f"SELECT {keep} FROM (SELECT *, lag(game_id) OVER "
        f"(PARTITION BY team ORDER BY date, game_id, export_row) AS _prev FROM {{df}}) "
        f"WHERE _prev IS NULL OR _prev <> game_id",
    )


def next_result_labels(games: DataFrame) -> DataFrame:
    """``target`` = the team's next result: 1 win, 0 loss, 2 when there is no next game.

    The next game may lie in the next season; that is intended.
    """
    nxt = F.lead("won").over(by_team())
    target = F.when(nxt.isNull(), F.lit(2)).when(nxt, F.lit(1)).otherwise(F.lit(0))
    return games.withColumn("target", target.cast("int"))


def home_win_rate(games: DataFrame) -> DataFrame:
    """Share of rows won, by venue: the baseline a model has to beat."""
    return (
        games.groupBy("home")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("won")).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("rows"))
        .select(F.col("home").cast("int"), "rows", "wins", "win_rate")
    )


def next_game_home_win_rate(labelled: DataFrame) -> DataFrame:
    """How often a team wins its next game, by the venue of that next game."""
    nxt_home = F.lead("home").over(by_team())
    rows = labelled.withColumn("home_next", nxt_home.cast("int")).filter(
        F.col("target").isin(0, 1)
    )
    return (
        rows.groupBy("home_next")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("target") == 1).alias("wins"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("rows"))
    )


def team_season_records(games: DataFrame) -> DataFrame:
    """Standings per team and season.  A tie is a loss for both sides."""
    won = F.col("won")
    home = F.col("home") == 1
    return (
        games.groupBy("team", "season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(won).alias("wins"),
            F.count_if(~won).alias("losses"),
            F.count_if(home).alias("home_games"),
            F.count_if(home & won).alias("home_wins"),
            F.count_if(~home & won).alias("away_wins"),
            F.sum(F.col("total").cast("long")).alias("points_for"),
            F.sum(F.col("total_opp").cast("long")).alias("points_against"),
        )
        .withColumn("win_pct", F.col("wins") / F.col("games"))
    )


def distinct_seasons(games: DataFrame) -> DataFrame:
    """Seasons ascending with their 0-based position, as the backtest numbers them.

    The window runs over the per-season counts, one row per season.
    """
    counts = games.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
    pos = F.row_number().over(Window.orderBy("season")) - 1
    return counts.select("season", pos.cast("int").alias("pos"), "rows")


def label_counts(labelled: DataFrame) -> DataFrame:
    """Class balance of ``won`` and ``target``, most frequent value ranked first."""
    won = labelled.groupBy(F.col("won").cast("string").alias("value")).count()
    target = labelled.groupBy(F.col("target").cast("string").alias("value")).count()
    both = won.dropna(subset=["value"]).withColumn("label", F.lit("won")).unionByName(
        target.dropna(subset=["value"]).withColumn("label", F.lit("target"))
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("count"), F.asc("value"))
    )
    return both.select("label", "value", "count", rank.cast("int").alias("rank"))


def team_history(labelled: DataFrame, code: str) -> DataFrame:
    """One team's rows in date order with scores, results and labels."""
    n = F.row_number().over(by_team())
    return labelled.filter(F.col("team") == F.lit(code)).select(
        "game_id",
        "date",
        "season",
        F.col("home").cast("int").alias("home"),
        "team_opp",
        F.col("total").cast("int").alias("total"),
        F.col("total_opp").cast("int").alias("total_opp"),
        "won",
        "target",
        n.cast("int").alias("n"),
    )


def first_team(games: DataFrame) -> str | None:
    """Team of the first row in ``(date, game_id, home)`` order (one small aggregate)."""
    row = games.agg(F.min(F.struct("date", "game_id", "home", "team")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]["team"]


def season_stat_drift(games: DataFrame) -> DataFrame:
    """Share of nulls per season and column: stats a season never reports."""
    skip = {"game_id", "team", "team_opp", "season", "date", "won"}
    cols = [c for c in games.columns if c not in skip]
    counts = ", ".join(f"count_if({q(c)} IS NULL) AS n{i}" for i, c in enumerate(cols))
    pairs = ", ".join(f"named_struct('column', {lit_str(c)}, 'nulls', n{i})" for i, c in enumerate(cols))
    wide = sql(games, f"SELECT season, count(1) AS rows, {counts} FROM {{df}} GROUP BY season")
    return sql(
        wide,
        f"SELECT season, t.column AS column, rows, t.nulls AS nulls, t.nulls / rows AS null_share "
        f"FROM {{df}} LATERAL VIEW inline(array({pairs})) t",
    )


def _mirror_pairs(columns: list[str]) -> list[tuple[str, str]]:
    names = set(columns)
    return [(c, f"{c}_opp") for c in columns if f"{c}_opp" in names]


def games_validation(export: DataFrame) -> DataFrame:
    """One row per game and failed check of the export.

    Checks: ``repeated_row`` (two rows equal but for ``export_row``),
    ``not_two_teams``, ``mirror_mismatch`` (an ``x_opp`` value differs from ``x``
    of the other row), ``won_mismatch``, ``index_opp_mismatch`` and
    ``copy_mismatch`` (``mp_adv`` differs from ``mp``).

    Rows are hash-partitioned on ``game_id`` once.  Counting identical rows
    and the per-game aggregate both group by keys that include ``game_id``, so
    they reuse that partitioning: one shuffle for every check.
    """
    typed = typed_export(export).repartition("game_id")
    content = [c for c in typed.columns if c != "export_row"]
    content_sql = ", ".join(q(c) for c in content)
    rows = sql(typed, f"SELECT {content_sql}, count(1) AS _copies FROM {{df}} GROUP BY {content_sql}")

    pairs = _mirror_pairs([c for c in content if c != "game_id"])
    aggs = [
        "max(_copies) AS _copies",
        "count_if(home = 0) AS _n0",
        "count_if(home = 1) AS _n1",
        "count(1) AS _n",
        "max(NOT (won <=> coalesce(total > total_opp, false))) AS _won_bad",
    ]
    if "index_opp" in content:
        aggs.append("max(NOT (index_opp <=> home_opp)) AS _index_bad")
    if "mp_adv" in content and "mp" in content:
        aggs.append("max(NOT (mp_adv <=> mp)) AS _copy_bad")
    terms = []
    for i, (x, x_opp) in enumerate(pairs):
        aggs += [
            f"max(CASE WHEN home = 1 THEN {q(x)} END) AS h{i}",
            f"max(CASE WHEN home = 0 THEN {q(x)} END) AS a{i}",
            f"max(CASE WHEN home = 1 THEN {q(x_opp)} END) AS ho{i}",
            f"max(CASE WHEN home = 0 THEN {q(x_opp)} END) AS ao{i}",
        ]
        terms.append(f"NOT (ho{i} <=> a{i}) OR NOT (ao{i} <=> h{i})")
    mismatch = " OR ".join(terms) if terms else "false"
    per_game = sql(rows, f"SELECT game_id, {', '.join(aggs)} FROM {{df}} GROUP BY game_id")
    two = "(_n0 = 1 AND _n1 = 1 AND _n = 2)"
    checks = [
        "CASE WHEN _copies > 1 THEN 'repeated_row' END",
        f"CASE WHEN NOT {two} THEN 'not_two_teams' END",
        f"CASE WHEN {two} AND ({mismatch}) THEN 'mirror_mismatch' END",
        "CASE WHEN _won_bad THEN 'won_mismatch' END",
    ]
    if "index_opp" in content:
        checks.append("CASE WHEN _index_bad THEN 'index_opp_mismatch' END")
    if "mp_adv" in content and "mp" in content:
        checks.append("CASE WHEN _copy_bad THEN 'copy_mismatch' END")
    return per_game.selectExpr("game_id", f"explode(array_compact(array({', '.join(checks)}))) AS check")


def _null_count_sql(cols: list[str]) -> str:
    return ", ".join(f"count_if({q(c)} IS NULL) AS n{i}" for i, c in enumerate(cols))


def null_counts_long(labelled: DataFrame) -> DataFrame:
    """Null count and position of every column, in table order (one aggregate)."""
    cols = labelled.columns
    pairs = ", ".join(
        f"named_struct('column', {lit_str(c)}, 'nulls', n{i}, 'pos', {i})" for i, c in enumerate(cols)
    )
    counts = labelled.selectExpr(*_null_count_sql(cols).split(", "))
    return counts.selectExpr(f"inline(array({pairs}))")


def null_profile(labelled: DataFrame) -> DataFrame:
    """Columns with at least one null, their null counts and positions."""
    return null_counts_long(labelled).where("nulls > 0").select("column", "nulls", "pos")


def null_free_column_names(labelled: DataFrame) -> list[str]:
    """Columns that are null in no row, in table order.

    The model's column set depends on the data, so this is an action: one
    aggregate whose result has one value per column.
    """
    cols = labelled.columns
    row = labelled.selectExpr(*_null_count_sql(cols).split(", ")).first()
    return [c for i, c in enumerate(cols) if row[f"n{i}"] == 0]


def candidate_features(columns: list[str]) -> list[str]:
    return [c for c in columns if c not in NON_FEATURES]


def team_total_stats(games: DataFrame) -> list[str]:
    """The team-total stat columns: numeric box-score columns that are neither
    player maxima nor the opponent's."""
    from pyspark.sql import types as T

    return [
        f.name
        for f in games.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        and "_max" not in f.name
        and not f.name.endswith("_opp")
    ]


def approx_stat_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 90th percentile of every team-total stat per season.

    The table is unpivoted to (season, stat, value) and each group keeps a
    mergeable quantile sketch, so the aggregate is partial before the shuffle
    and no group's values are gathered in one place.  Returned values are
    values of the column, within 1/accuracy in rank.
    """
    stats = team_total_stats(games)
    long = unpivot_long(games, ["season"], stats, "stat", "value")
    return sql(
        long,
        "SELECT CAST(season AS INT) AS season, stat, n, "
        "try_element_at(q, 1) AS q25, try_element_at(q, 2) AS q50, try_element_at(q, 3) AS q75, try_element_at(q, 4) AS q90 "
        "FROM (SELECT season, stat, count(value) AS n, "
        f"percentile_approx(value, array(0.25, 0.5, 0.75, 0.9), {int(accuracy)}) AS q "
        "FROM {df} GROUP BY season, stat)",
    )
