"""The two forecasting models and their building blocks, as jobs.

The next-game model labels each team-game row with the team's next result,
prunes columns holding nulls, scales, selects 30 features by time-ordered
cross-validation and backtests season by season.  The matchup model adds each
team's ten-game form and its next opponent's form before doing the same.

Pruning, scaling and selection see every season, so the backtest scores are
optimistic; the models are scored that way on purpose, and the API keeps
fitting and scoring as separate calls so a stricter split stays possible.
"""

from __future__ import annotations

import datetime
import json
import os
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import q, unpivot_long
from courtline.operators import features as FT
from courtline.operators import games as G
from courtline.operators import prepare as P
from courtline.operators import selection as S
from courtline.plans import box_score_jobs as BJ
from courtline.plans import games_jobs as GJ
from courtline.session import lasting_folder, run_folder
from courtline.sources.games_csv import read_games_csv

N_FEATURES = 30
ALPHA = 1.0
START, STEP = 2, 1


@dataclass(frozen=True)
class FormContext:
    prepared: P.Prepared
    form_cols: list[str]
    context: DataFrame


def form_context(prepared: P.Prepared) -> FormContext:
    """Scaled rows with ten-game form, warm-up rows dropped, next game attached.

    The result is checkpointed: both sides of the matchup join read it.
    """
    form_cols = prepared.candidates + ["season"]
    form = FT.add_rolling_form(prepared.table, form_cols)
    ctx = FT.add_next_game(FT.complete_form(form, form_cols)).checkpoint(eager=True)
    return FormContext(prepared, form_cols, ctx)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = GJ.prepared_games(spark, data_dir)
    form_cols = prepared.candidates + ["season"]
    form = FT.add_rolling_form(prepared.table, form_cols)
    return unpivot_long(form, ["game_id", "team"], [FT.form_name(c) for c in form_cols], "feature", "value")


def complete_form_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = GJ.prepared_games(spark, data_dir)
    form_cols = prepared.candidates + ["season"]
    form = FT.complete_form(FT.add_rolling_form(prepared.table, form_cols), form_cols)
    return form.select("game_id", "team", "season", "date", "n_in_season")


def next_game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_context(GJ.prepared_games(spark, data_dir)).context.select("game_id", "team", "home_next", "team_opp_next", "date_next")


def matchup(prepared: P.Prepared) -> FT.Matchup:
    fc = form_context(prepared)
    return FT.matchup_join(fc.context, fc.prepared.candidates, fc.form_cols)


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchup(GJ.prepared_games(spark, data_dir)).table.select("game_id", "team", "opp_game_id", "opp_team", "date_next", "target")


def matchup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchup(GJ.prepared_games(spark, data_dir)).table.selectExpr(
        "team AS team_x",
        "team_opp_next AS team_opp_next_x",
        "opp_team AS team_y",
        "opp_team_opp_next AS team_opp_next_y",
        "date_next",
    )


def matchup_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchup rows whose label belongs to another game than the one paired."""
    games = GJ.load_games_export(spark, data_dir)
    label_dates = games.select("game_id", "team", F.lead("date").over(G.by_team()).alias("label_date"))
    pairs = matchup_table(spark, data_dir)
    return (
        pairs.join(label_dates, ["game_id", "team"])
        .where(~F.col("label_date").eqNullSafe(F.col("date_next")))
        .select("game_id", "team", "date_next", "label_date", "target")
    )


def ridge_fit_weights(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    prepared = GJ.prepared_games(spark, data_dir)
    feats = features or prepared.candidates
    return S.fit_weights(prepared.table, feats, ALPHA, shift=_shift(prepared, feats))


def cross_val_accuracy(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    prepared = GJ.prepared_games(spark, data_dir)
    feats = features or prepared.candidates[:5]
    return S.cross_val_accuracy(S.fold_frame(prepared.table, feats, shift=_shift(prepared, feats)), ALPHA)


def _shift(prepared: P.Prepared, features: list[str]) -> list[float] | None:
    """Scaled means from the profiling pass, when every feature has one."""
    if all(f in prepared.means for f in features):
        return [prepared.means[f] for f in features]
    return None


@dataclass(frozen=True)
class Selection:
    table: DataFrame
    predictors: list[str]


def _last_game_selection(prepared: P.Prepared) -> Selection:
    ff = S.fold_frame(prepared.table, prepared.candidates, shift=_shift(prepared, prepared.candidates))
    rounds = S.forward_select(ff, N_FEATURES, ALPHA)
    table_pos = {c: i for i, c in enumerate(prepared.columns)}
    positions = [table_pos[c] for c in prepared.candidates]
    spark = prepared.table.sparkSession
    return Selection(
        S.selection_table(spark, rounds, prepared.candidates, positions),
        S.predictors_in_order(rounds, prepared.candidates),
    )


def _matchup_selection(m: FT.Matchup) -> Selection:
    ff = S.fold_frame(m.table, m.candidates)
    rounds = S.forward_select(ff, N_FEATURES, ALPHA)
    spark = m.table.sparkSession
    return Selection(
        S.selection_table(spark, rounds, m.candidates, list(range(len(m.candidates)))),
        S.predictors_in_order(rounds, m.candidates),
    )


def last_game_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _last_game_selection(GJ.prepared_games(spark, data_dir)).table


def matchup_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matchup_selection(matchup(GJ.prepared_games(spark, data_dir))).table


def season_backtest(spark: SparkSession, data_dir: str, predictors: list[str] | None = None) -> DataFrame:
    prepared = GJ.prepared_games(spark, data_dir)
    preds = predictors or _last_game_selection(prepared).predictors
    return S.season_backtest(prepared.table, preds, START, STEP, ALPHA, shift=_shift(prepared, preds))


def score(predictions: DataFrame) -> tuple[int, float | None]:
    """Rows with a next game and the share of them predicted right."""
    row = predictions.where("actual <> 2").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("actual") == F.col("predictions")).cast("double")).alias("acc")
    ).first()
    return int(row["rows"]), row["acc"]


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, acc = score(season_backtest(spark, data_dir))
    base = GJ.home_win_rate(spark, data_dir).where("home = 1").first()
    return spark.createDataFrame(
        [(rows, acc, None if base is None else base["win_rate"])],
        "rows bigint, accuracy double, home_baseline double",
    )


@dataclass(frozen=True)
class ModelRun:
    """A model's written predictions, how good they are, and the folders it wrote."""

    predictions: DataFrame
    predictors: list[str]
    rows: int
    accuracy: float | None
    folders: list[str]


def _write_model(spark: SparkSession, name: str, selection: Selection, predictions: DataFrame, extra: dict) -> ModelRun:
    folder = run_folder(spark, name)
    selection.table.write.parquet(os.path.join(folder, "selected_features"))
    predictions.write.parquet(os.path.join(folder, "predictions"))
    stored = spark.read.parquet(os.path.join(folder, "predictions"))
    rows, acc = score(stored)
    report = {"rows": rows, "accuracy": acc, "predictors": selection.predictors, **extra}
    spark.createDataFrame([(json.dumps(report),)], "report string").write.text(os.path.join(folder, "report"))
    return ModelRun(stored, selection.predictors, rows, acc, [folder])


def next_game_run(games: DataFrame, name: str = "last_game_model") -> ModelRun:
    """The whole next-game model on any team-game table; writes selection, predictions and a report."""
    prepared = P.prepare(games)
    sel = _last_game_selection(prepared)
    preds = S.season_backtest(
        prepared.table, sel.predictors, START, STEP, ALPHA, shift=_shift(prepared, sel.predictors)
    )
    base = G.home_win_rate(games).where("home = 1").first()
    return _write_model(games.sparkSession, name, sel, preds, {"home_baseline": base and base["win_rate"]})


def last_game_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-game model on the export."""
    return next_game_run(GJ.load_games_export(spark, data_dir)).predictions


def page_games_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-game model on the games that the stored box-score pages hold; also writes that team-game table."""
    return next_game_run(BJ.page_games(spark, data_dir), "page_games_model").predictions


def csv_games_model(spark: SparkSession, path: str) -> DataFrame:
    """The next-game model on a team-game CSV file, or a folder of such files."""
    return next_game_run(G.games_from_export(read_games_csv(spark, path)), "csv_games_model").predictions


def matchup_run(games: DataFrame) -> ModelRun:
    """The whole matchup model on any team-game table; writes the matchup table, selection, predictions and a report.

    Its predictions keep each row's opponent and next date.
    """
    spark = games.sparkSession
    m = matchup(P.prepare(games))
    folder = run_folder(spark, "matchup_features")
    m.table.write.parquet(folder)
    table = spark.read.parquet(folder)
    sel = _matchup_selection(FT.Matchup(table, m.candidates))
    preds = S.season_backtest(
        table, sel.predictors, START, STEP, ALPHA, keys=("game_id", "team", "opp_team", "date_next")
    )
    run = _write_model(spark, "matchup_model", sel, preds, {"matchup_table": folder})
    return replace(run, folders=[folder, *run.folders])


def matchup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matchup model on the export."""
    run = matchup_run(GJ.load_games_export(spark, data_dir))
    return run.predictions.select("game_id", "team", "season", "actual", "predictions")


REPORT_SCHEMA = (
    "run_id string, run_at timestamp, model string, features array<string>, rows bigint, accuracy double, "
    "home_baseline double, folders array<string>, error string"
)


def add_to_report(games: DataFrame, report: str) -> DataFrame:
    """Run both models on ``games`` and append a row for each to the table at ``report``; returns these rows.

    A model that the games can't support keeps its row, with the reason as ``error``.
    The rows of earlier runs stay as they are.
    """
    spark = games.sparkSession
    run_id, run_at = uuid.uuid4().hex, datetime.datetime.now(datetime.timezone.utc)
    base = G.home_win_rate(games).where("home = 1").first()
    baseline = None if base is None else base["win_rate"]
    rows = []
    for model, run_model in (("last_game", next_game_run), ("matchup", matchup_run)):
        try:
            run = run_model(games)
            rows.append((run_id, run_at, model, run.predictors, run.rows, run.accuracy, baseline, run.folders, None))
        except ValueError as reason:
            rows.append((run_id, run_at, model, None, None, None, baseline, [], str(reason)))
    spark.createDataFrame(rows, REPORT_SCHEMA).write.mode("append").parquet(report)
    return spark.read.schema(REPORT_SCHEMA).parquet(report).where(F.col("run_id") == run_id)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on the export, added to the lasting report of all runs."""
    return add_to_report(GJ.load_games_export(spark, data_dir), lasting_folder(spark, "model_report"))


def forecast_next_games(games: DataFrame) -> DataFrame:
    """For every team, whether it will win the game after its latest one.

    The fit has the rows whose next result is known. The others are each team's
    latest row; these alone are scored.
    """
    prepared = P.prepare(games)
    features = _last_game_selection(prepared).predictors
    weights = S.fit_weights(prepared.table.where("target < 2"), features, ALPHA, shift=_shift(prepared, features)).collect()
    terms = " + ".join(f"{q(r['feature'])} * CAST({r['weight']!r} AS DOUBLE)" for r in weights)
    scored = prepared.table.where("target = 2").selectExpr(
        "team", "game_id", "season", "date", f"{terms} + CAST({weights[0]['intercept']!r} AS DOUBLE) AS score"
    )
    return scored.selectExpr("*", "IF(score > 0D, 1, 0) AS prediction")


def next_game_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every team's next game, written as a table."""
    path = os.path.join(run_folder(spark, "next_game_forecast"), "forecast")
    forecast_next_games(GJ.load_games_export(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tested season: both models' accuracy beside that season's home-win rate."""
    games = GJ.load_games_export(spark, data_dir)
    baseline = games.groupBy("season").agg(
        (F.count_if((F.col("home") == 1) & F.col("won")) / F.count_if(F.col("home") == 1)).alias("baseline")
    )
    parts = []
    for label, job in (("last_game", last_game_model), ("matchup", matchup_model)):
        preds = job(spark, data_dir)
        parts.append(
            preds.where("actual <> 2")
            .groupBy("season")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg((F.col("actual") == F.col("predictions")).cast("double")).alias("accuracy"),
            )
            .withColumn("model", F.lit(label))
        )
    both = parts[0].unionByName(parts[1])
    return both.join(baseline, "season", "left").select(
        "model", F.col("season").cast("int").alias("season"), "rows", "accuracy", "baseline"
    )


def conflicting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next games whose two matchup predictions agree, i.e. contradict each other.

    A next game is keyed by its date and its two teams in code order; one
    grouped aggregate on that key pairs the two rows, without a self-join.
    """
    rows = matchup_run(GJ.load_games_export(spark, data_dir)).predictions.selectExpr(
        "date_next", "team", "predictions", "least(team, opp_team) AS team_a", "greatest(team, opp_team) AS team_b"
    )
    pairs = rows.groupBy("date_next", "team_a", "team_b").agg(
        F.expr("max(CASE WHEN team = team_a THEN predictions END)").alias("pred_a"),
        F.expr("max(CASE WHEN team = team_b THEN predictions END)").alias("pred_b"),
    )
    return pairs.where("pred_a IS NOT NULL AND pred_b IS NOT NULL AND team_a < team_b").select(
        "date_next", "team_a", "team_b", "pred_a", "pred_b", (F.col("pred_a") == F.col("pred_b")).alias("conflict")
    )
