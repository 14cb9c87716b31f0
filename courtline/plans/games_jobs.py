"""Jobs over the team-game export.  Each takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import games as G
from courtline.operators import prepare as P
from courtline.sources.tables import read_team_games


def load_games_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as the models read it: typed, keyed, one row per game and team."""
    return G.games_from_export(read_team_games(spark, data_dir))


def labelled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.next_result_labels(load_games_export(spark, data_dir))


def next_result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_games(spark, data_dir).select("game_id", "team", "season", "date", "won", "target")


def home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.home_win_rate(load_games_export(spark, data_dir))


def next_game_home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.next_game_home_win_rate(labelled_games(spark, data_dir))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.team_season_records(load_games_export(spark, data_dir))


def distinct_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.distinct_seasons(load_games_export(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.label_counts(labelled_games(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.null_profile(labelled_games(spark, data_dir))


def season_stat_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.season_stat_drift(load_games_export(spark, data_dir))


def games_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.games_validation(read_team_games(spark, data_dir))


def team_history(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """One team's rows; by default the team of the earliest row."""
    games = load_games_export(spark, data_dir)
    if code is None:
        code = G.first_team(games)
    return G.team_history(G.next_result_labels(games), code or "")


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.chronological_index(load_games_export(spark, data_dir))


def prepared_games(spark: SparkSession, data_dir: str) -> P.Prepared:
    return P.prepare(load_games_export(spark, data_dir))


def null_free_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_free_columns(prepared_games(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.scaled_features_long(prepared_games(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    indexed = chronological_index(spark, data_dir)
    return P.time_series_folds(indexed, indexed.count())


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.approx_stat_quantiles(load_games_export(spark, data_dir))
