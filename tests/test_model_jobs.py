"""Models on games from any source, the forecast, and the report of all runs."""

import csv
import os
import tempfile

import numpy as np
import pytest

from courtline.operators import games as G
from courtline.operators import prepare as P
from courtline.plans import games_jobs, model_jobs
from courtline.session import run_folder
from courtline.sources.games_csv import export_names, read_games_csv
from tests.test_models import naive_fit


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def games(spark, data_dir):
    return games_jobs.load_games_export(spark, data_dir).checkpoint()


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def test_csv_texts_come_back_as_they_were(spark):
    texts = ["plain", ' outer "quoted", space ', "two\nlines, and\r\nmore", '"', "", "\\n\\", "é\ttab", "a''b", ",", "null"]
    folder = tempfile.mkdtemp(prefix="courtline-csv-")
    header = ["", "mp", "mp", "+/-", "3p%", "Team", "Total", "mp_opp", "mp_opp", "won", "date"]
    for part in (0, 1):  # two files, each with the header
        rows = [[i, "240.0", "", ".5", "1e-3", text, "101.0", 1, 2, i % 3 == 0, "2020-01-02"] for i, text in enumerate(texts) if i % 2 == part]
        write_csv(f"{folder}/part-{part}.csv", header, rows)
    found = read_games_csv(spark, folder)
    assert found.columns == ["export_row", "mp", "mp_adv", "plus_minus", "fg3_pct", "team", "total", "mp_opp", "mp_adv_opp", "won", "date"]
    rows = sorted(found.collect())
    assert [r.team for r in rows] == [t or None for t in texts]  # the csv module writes an empty text like a missing one
    assert tuple(rows[3])[1:5] == (240.0, None, 0.5, 0.001) and (rows[3].total, rows[3].mp_adv_opp, rows[3].won) == (101, 2.0, True)


def test_header_with_a_name_three_times_is_refused():
    assert export_names(["", "mp_max_opp", "mp_max_opp", None]) == ["export_row", "mp_max_opp", "mp_max_adv_opp", "column3"]
    with pytest.raises(ValueError):
        export_names(["", "mp", "mp", "mp"])


def test_games_from_csv_equal_those_of_the_export(spark, data_dir, games):
    export = spark.read.parquet(f"{data_dir}/team_games.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="courtline-csv-"), "games.csv")
    write_csv(path, ["", *export.columns[1:]], [["" if v is None else repr(v) if isinstance(v, float) else v for v in r] for r in export.collect()])
    found = G.games_from_export(read_games_csv(spark, path))
    assert found.schema.simpleString() == games.schema.simpleString()
    assert sorted(map(repr, found.collect())) == sorted(map(repr, games.collect()))


def test_forecast_scores_each_teams_latest_row_by_a_fit_on_all_others(games, monkeypatch):
    features = P.prepare(games).candidates[3:40:4]
    monkeypatch.setattr(model_jobs, "_last_game_selection", lambda prepared: model_jobs.Selection(None, features))
    table = P.prepare(games).table.orderBy("date", "game_id").collect()
    known = [r for r in table if r.target < 2]
    _, w, b = naive_fit(np.array([[r[f] for f in features] for r in known]), np.array([r.target for r in known]))
    latest = {r.team: r for r in table}
    found = model_jobs.forecast_next_games(games).collect()
    assert sorted(r.team for r in found) == sorted(latest)
    for r in found:
        score = np.array([latest[r.team][f] for f in features]) @ w[:, 0] + b[0]
        assert r.game_id == latest[r.team].game_id and r.score == pytest.approx(score) and r.prediction == (score > 0)


def test_report_keeps_earlier_runs_and_failed_models(spark, games, monkeypatch):
    report = run_folder(spark, "test_report")
    few = games.select("game_id", "team", "season", "date", "home", "won", "team_opp", "pts")
    first = model_jobs.add_to_report(few, report).collect()
    assert {r.model for r in first} == {"last_game", "matchup"}
    assert all(r.accuracy is None and r.features is None and "candidates" in r.error for r in first)
    run = model_jobs.ModelRun(few, ["pts"], 7, 0.5, ["somewhere"])
    monkeypatch.setattr(model_jobs, "next_game_run", lambda games: run)
    second = model_jobs.add_to_report(few, report).collect()
    done = next(r for r in second if r.model == "last_game")
    assert (done.features, done.rows, done.accuracy, done.folders, done.error) == (["pts"], 7, 0.5, ["somewhere"], None)
    home = [r.won for r in few.collect() if r.home == 1]
    assert done.home_baseline == pytest.approx(sum(home) / len(home))
    table = spark.read.parquet(report).collect()
    assert len(table) == 4 and len({r.run_id for r in table}) == 2 and {r.run_id for r in first} < {r.run_id for r in table}


def test_next_game_model_covers_the_third_and_later_seasons(spark, data_dir, games):
    found = model_jobs.last_game_model(spark, data_dir).collect()
    labels = {(r.game_id, r.team): (r.season, r.target) for r in G.next_result_labels(games).collect()}
    tested = sorted({season for season, _ in labels.values()})[2:]
    assert {(r.game_id, r.team): (r.season, r.actual) for r in found} == {k: v for k, v in labels.items() if v[0] in tested}
    assert {r.predictions for r in found} <= {0, 1, 2}
