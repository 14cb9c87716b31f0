"""Labels, form, scaling, de-duplication and the matchup join on small hand-made tables."""

import datetime

import pytest

from courtline.operators import features as FT
from courtline.operators import games as G
from courtline.operators import prepare as P


def game_rows(spark, rows):
    """rows: (team, date, won, x) with made-up values; one team per row, no opponent detail."""
    out = [
        (f"{d:%Y%m%d}0{t}", t, 2016, d, 1, "OPP", 100, 90, w, float(x))
        for t, d, w, x in rows
    ]
    return spark.createDataFrame(
        out, "game_id string, team string, season int, date date, home int, team_opp string, total int, total_opp int, won boolean, x double"
    )


def day(i):
    return datetime.date(2016, 1, 1) + datetime.timedelta(days=i)


def test_next_result_labels_cross_and_end(spark):
    df = game_rows(spark, [("AAA", day(0), True, 0), ("AAA", day(1), False, 0), ("AAA", day(2), True, 0)])
    got = [r["target"] for r in G.next_result_labels(df).orderBy("date").collect()]
    assert got == [0, 1, 2]


def test_rolling_form_needs_ten_rows(spark):
    df = game_rows(spark, [("AAA", day(i), True, i + 1) for i in range(11)])
    form = FT.add_rolling_form(df, ["x"]).orderBy("date").collect()
    assert [r["x_10"] for r in form] == [None] * 9 + [pytest.approx(5.5), pytest.approx(6.5)]
    assert [r["n_in_season"] for r in form] == list(range(1, 12))


def test_min_max_scale_and_constant_column(spark):
    df = spark.createDataFrame([(2.0, 240.0), (4.0, 240.0), (6.0, 240.0)], "a double, b double")
    ranges = P.scale_ranges(df, ["a", "b"])
    got = P.min_max_scale(df, ranges).orderBy("a").collect()
    assert [r["a"] for r in got] == [0.0, 0.5, 1.0]
    assert [r["b"] for r in got] == [0.0, 0.0, 0.0]


def export_rows(spark, rows):
    """Made-up export rows: (export_row, team, team_opp, home, total, total_opp, date, won, mp, mp_adv)."""
    return spark.createDataFrame(
        [
            (e, mp, mp_adv, t, tot, h, 1 - h, mp, mp_adv, o, tot_o, 1 - h, 2016, d, w)
            for e, t, o, h, tot, tot_o, d, w, mp, mp_adv in rows
        ],
        "export_row long, mp double, mp_adv double, team string, total long, home long, index_opp long, "
        "mp_opp double, mp_adv_opp double, team_opp string, total_opp long, home_opp long, season long, date string, won boolean",
    )


def test_repeated_game_keeps_lowest_export_row(spark):
    ex = export_rows(
        spark,
        [
            (5, "AAA", "BBB", 1, 100, 90, "2016-01-05", True, 240.0, 240.0),
            (2, "AAA", "BBB", 1, 100, 90, "2016-01-05", True, 241.0, 241.0),
            (3, "BBB", "AAA", 0, 90, 100, "2016-01-05", False, 240.0, 240.0),
        ],
    )
    games = G.games_from_export(ex).collect()
    assert len(games) == 2
    aaa = [r for r in games if r["team"] == "AAA"][0]
    assert aaa["mp"] == 241.0 and aaa["game_id"] == "201601050AAA"
    assert "export_row" not in games[0].asDict() and "mp_adv" not in games[0].asDict()


def test_validation_flags_each_check(spark):
    ex = export_rows(
        spark,
        [
            (1, "AAA", "BBB", 1, 100, 90, "2016-01-05", True, 240.0, 240.0),
            (2, "AAA", "BBB", 1, 100, 90, "2016-01-05", True, 240.0, 240.0),
            (3, "BBB", "AAA", 0, 91, 100, "2016-01-05", True, 240.0, 239.0),
            (4, "CCC", "DDD", 1, 80, 70, "2016-01-06", True, 240.0, 240.0),
        ],
    )
    got = {(r["game_id"], r["check"]) for r in G.games_validation(ex).collect()}
    assert ("201601050AAA", "repeated_row") in got
    assert ("201601050AAA", "mirror_mismatch") in got
    assert ("201601050AAA", "won_mismatch") in got
    assert ("201601050AAA", "copy_mismatch") in got
    assert ("201601060CCC", "not_two_teams") in got
    assert not any(c == "index_opp_mismatch" for _, c in got)


def test_matchup_pairs_point_at_each_other(spark):
    rows = []
    for i in range(3):
        d = day(i)
        rows.append((f"{d:%Y%m%d}0AAA", "AAA", 2016, d, 1, "BBB", 0, 0.1 * i, 0.2, "BBB", d + datetime.timedelta(days=1), 1.0))
        rows.append((f"{d:%Y%m%d}0AAA", "BBB", 2016, d, 0, "AAA", 1, 0.3, 0.4 * i, "AAA", d + datetime.timedelta(days=1), 0.0))
    ctx = spark.createDataFrame(
        rows,
        "game_id string, team string, season int, date date, home int, team_opp string, target int, x double, "
        "x_10 double, team_opp_next string, date_next date, home_next double",
    )
    m = FT.matchup_join(ctx, ["x"], ["x"])
    got = m.table.collect()
    assert len(got) == 6
    assert all(r["opp_team_opp_next"] == r["team"] and r["team_opp_next"] == r["opp_team"] for r in got)
    assert m.candidates == ["x", "x_10_x", "home_next", "x_10_y"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_meet_the_rank_rule(spark, data_root, dataset):
    import os

    from courtline.plans import games_jobs as GJ

    data_dir = os.path.join(data_root, dataset)
    games = GJ.load_games_export(spark, data_dir)
    values = {}
    for r in G.unpivot_long(games, ["season"], G.team_total_stats(games), "stat", "value").collect():
        if r["value"] is not None:
            values.setdefault((r["season"], r["stat"]), []).append(r["value"])
    got = GJ.approx_stat_quantiles(spark, data_dir).collect()
    assert len(got) == len({(r["season"], r["stat"]) for r in got})
    for r in got:
        vals = values.get((r["season"], r["stat"]), [])
        assert r["n"] == len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = r[name]
            if not vals:
                assert v is None
                continue
            assert v in vals
            below = sum(x < v for x in vals) / len(vals)
            at_most = sum(x <= v for x in vals) / len(vals)
            assert below <= p + 0.01 and at_most >= p - 0.01, (r["season"], r["stat"], p)


def test_game_windows_share_one_team_shuffle(spark, data_root):
    import os
    import re

    from courtline.plans import games_jobs as GJ

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        prepared = GJ.prepared_games(spark, os.path.join(data_root, "sf0.01"))
        cols = prepared.candidates + ["season"]
        ctx = FT.add_next_game(FT.complete_form(FT.add_rolling_form(prepared.table, cols), cols))
        plan = ctx._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert exchanges == ["hashpartitioning"], exchanges
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan
