"""Ten-game form, next-game context and the matchup join.

All windows partition by team (the rolling window by team and season), so
after the first exchange on ``team`` the later windows only re-sort.  The
matchup join pairs a row with the row of its next opponent that points at the
same next game; it is a plain equi-join on ``(team, date_next)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtline.functions.columns import q, sql

FORM_GAMES = 10


def form_name(c: str) -> str:
    return f"{c}_10"


def add_rolling_form(table: DataFrame, columns: Sequence[str], games: int = FORM_GAMES) -> DataFrame:
    """Add ``{c}_10``: the mean of ``c`` over this and the previous ``games - 1``
    rows of the same team-season, null unless all ``games`` rows exist; and
    ``n_in_season``, the row's 1-based position in its team-season."""
    frame = f"PARTITION BY team, season ORDER BY date, game_id"
    win = f"({frame} ROWS BETWEEN {games - 1} PRECEDING AND CURRENT ROW)"
    cnt = f"count(1) OVER {win}"
    means = ", ".join(
        f"CASE WHEN {cnt} = {games} AND count({q(c)}) OVER {win} = {games} "
        f"THEN avg(CAST({q(c)} AS DOUBLE)) OVER {win} END AS {q(form_name(c))}"
        for c in columns
    )
    pos = f"CAST(row_number() OVER ({frame}) AS INT) AS n_in_season"
    return sql(table, f"SELECT *, {means}, {pos} FROM {{df}}")


def complete_form(form: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose every form value exists: each team-season without its warm-up."""
    cond = " AND ".join(f"{q(form_name(c))} IS NOT NULL" for c in columns) or "true"
    return form.where(cond)


def add_next_game(complete: DataFrame) -> DataFrame:
    """Venue, opponent and date of the team's next complete row, across seasons."""
    w = "(PARTITION BY team ORDER BY date, game_id)"
    return sql(
        complete,
        f"SELECT *, CAST(lead(home) OVER {w} AS DOUBLE) AS home_next, "
        f"lead(team_opp) OVER {w} AS team_opp_next, lead(date) OVER {w} AS date_next FROM {{df}}",
    )


@dataclass(frozen=True)
class Matchup:
    """Matchup rows and the names of their candidate features, in order."""

    table: DataFrame
    candidates: list[str]


def matchup_join(context: DataFrame, scaled: Sequence[str], form_cols: Sequence[str]) -> Matchup:
    """Pair each row with its next opponent's row for the same next game.

    Features: the left row's scaled candidates, its form values (suffix ``_x``),
    ``home_next`` and the right row's form values (suffix ``_y``).
    """
    forms = [form_name(c) for c in form_cols]
    left_cols = [f"l.{q(c)} AS {q(c)}" for c in scaled]
    left_form = [f"l.{q(c)} AS {q(c + '_x')}" for c in forms]
    right_form = [f"r.{q(c)} AS {q(c + '_y')}" for c in forms]
    right = context.selectExpr("game_id", "team", "team_opp_next", "date_next", *[q(c) for c in forms])
    out = context.sparkSession.sql(
        "SELECT l.game_id, l.team, r.game_id AS opp_game_id, r.team AS opp_team, l.date_next, "
        "l.target, l.season, l.date, l.team_opp_next, r.team_opp_next AS opp_team_opp_next, "
        + ", ".join(left_cols + left_form + ["l.home_next"] + right_form)
        + " FROM {l} l JOIN {r} r ON r.team_opp_next = l.team AND r.date_next = l.date_next",
        l=context,
        r=right,
    )
    candidates = list(scaled) + [c + "_x" for c in forms] + ["home_next"] + [c + "_y" for c in forms]
    return Matchup(out, candidates)
