"""Jobs over stored box-score pages.  Each takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators import box_scores as B
from courtline.operators import pages as PG
from courtline.operators import schedule as SC
from courtline.operators import team_table as TT
from courtline.plans.crawl_jobs import DEFAULT_CUTOFF
from courtline.session import run_folder, shared_table
from courtline.sources.tables import read_page_store, table_path


def stored_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score page's navigation links and tables, parsed once and written for all box-score jobs."""
    pages = read_page_store(spark, data_dir).where("kind = 'score'")
    return shared_table(
        spark, "parsed_score_pages", table_path(data_dir, "page_store"), lambda: B.parse_score_pages(PG.canonical_pages(pages))
    )


def parsed_score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written parse of the pages whose key ends with ``html``."""
    return stored_parse(spark, data_dir).where("endswith(page_key, 'html')")


def score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.score_pages(stored_parse(spark, data_dir))


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.line_scores(score_pages(spark, data_dir))


def box_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.box_score_rows(score_pages(spark, data_dir))


def team_stat_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.team_stat_summaries(box_score_rows(spark, data_dir))


def stat_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stat_schema_table(spark, B.stat_schema(score_pages(spark, data_dir)))


def score_page_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.score_page_meta(score_pages(spark, data_dir))


def score_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that cannot give two valid team-game rows, written to a quarantine table."""
    parsed = score_pages(spark, data_dir)
    rejects = (
        B.with_reject_reason(parsed, B.stat_schema(parsed))
        .where("reason IS NOT NULL")
        .select("page_key", "fetch_id", "reason")
    )
    path = os.path.join(run_folder(spark, "score_page_rejects"), "quarantine")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def pages_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-game table built from the stored box scores."""
    parsed = score_pages(spark, data_dir)
    return B.pages_to_games(parsed, B.stat_schema(parsed))


def page_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games of the stored box scores as the models read them, written as a table."""
    path = os.path.join(run_folder(spark, "page_games"), "games")
    B.model_columns(pages_to_games(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def schedule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose box score is missing, rejected or different, and box scores that no schedule lists."""
    scores = score_pages(spark, data_dir)
    schedule = PG.canonical_pages(read_page_store(spark, data_dir).where("kind = 'schedule'"))
    return SC.reconcile(SC.scheduled_games(schedule), B.with_reject_reason(scores, B.stat_schema(scores)))


def refresh_team_games(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Bring the team-game table of all pages fetched before ``cutoff`` up to date with the later fetches.

    Page store and table are written to a run folder first. Returns the rows that the later fetches add.
    """
    fetches = read_page_store(spark, data_dir)
    folder = run_folder(spark, "refresh_team_games")
    store, table = os.path.join(folder, "store"), os.path.join(folder, "team_games")
    PG.write_store(PG.canonical_pages(fetches.where(f"fetched_at < TIMESTAMP_NTZ '{cutoff}'")), store)
    TT.add_games(PG.read_store(spark, store), table)
    return TT.refresh(spark, store, table, fetches.where(f"fetched_at >= TIMESTAMP_NTZ '{cutoff}'"))


def games_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team-game table as CSV, in date order with a leading row number.

    The rows are numbered in (date, game id, home) order and written by many
    tasks as ordered part files of one folder; the returned frame is the CSV
    read back.
    """
    from courtline.operators.prepare import global_index

    folder = run_folder(spark, "games_csv_export")
    # Ordering reads its input twice: once to find the ranges, once to move the rows.
    pages_to_games(spark, data_dir).write.parquet(os.path.join(folder, "games"))
    games = spark.read.parquet(os.path.join(folder, "games"))
    numbered, _ = global_index(games, ("date", "game_id", "home"), "row")
    cols = ["row"] + [c for c in games.columns if c != "game_id"]
    path = os.path.join(folder, "games_csv")
    numbered.orderBy("row").selectExpr(*[f"`{c}`" for c in cols]).write.option("header", True).csv(path)
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counters per page kind."""
    store = read_page_store(spark, data_dir)
    per_kind = store.groupBy("kind").agg(
        F.count(F.lit(1)).alias("fetches"),
    )
    stored = PG.stored_keys(store).groupBy("kind").agg(F.count(F.lit(1)).alias("stored"))
    empty = PG.empty_fetch_keys(store).groupBy("kind").agg(F.count(F.lit(1)).alias("empty_keys"))
    parsed = score_pages(spark, data_dir)
    schema = B.stat_schema(parsed)
    games = B.pages_to_games(parsed, schema).agg(F.count_distinct("game_id").alias("parsed"))
    rejected = B.with_reject_reason(parsed, schema).where("reason IS NOT NULL").agg(F.count(F.lit(1)).alias("rejected"))
    p = games.first()["parsed"]
    r = rejected.first()["rejected"]
    return (
        per_kind.join(stored, "kind", "left")
        .join(empty, "kind", "left")
        .selectExpr(
            "kind",
            "fetches",
            "coalesce(stored, 0) AS stored",
            "coalesce(empty_keys, 0) AS empty_keys",
            f"CASE WHEN kind = 'score' THEN CAST({int(p)} AS BIGINT) END AS parsed",
            f"CASE WHEN kind = 'score' THEN CAST({int(r)} AS BIGINT) END AS rejected",
        )
    )


def _player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.player_rows(score_pages(spark, data_dir))


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games played and mean points, rebounds and assists per player, team and season."""
    played = _player_rows(spark, data_dir).where("pts IS NOT NULL")
    return played.groupBy("player", "team", "season").agg(
        F.count(F.lit(1)).alias("games"), F.avg("pts").alias("pts"), F.avg("trb").alias("trb"), F.avg("ast").alias("ast")
    )


def top_player_games(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-scoring player games; the limit is the report itself."""
    rows = box_score_rows(spark, data_dir).where(
        "kind = 'basic' AND stat = 'pts' AND row_idx < n_rows - 1 AND value IS NOT NULL"
    )
    top = rows.orderBy(F.desc("value"), "game_id", "team", "row_idx").limit(n)
    w = Window.orderBy(F.desc("value"), "game_id", "team", "row_idx")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "game_id", "team", "player", F.col("value").alias("pts")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Games exactly and distinct player names approximately, per team and season.

    Each game's names become one mergeable HLL sketch; the per-team-season
    step counts games and unions the sketches.
    """
    rows = B.box_rows_with_season(score_pages(spark, data_dir)).where(
        "kind = 'basic' AND row_idx < n_rows - 1"
    )
    per_game = rows.groupBy("team", "season", "game_id").agg(
        F.hll_sketch_agg("player", lg_k).alias("sketch")
    )
    return per_game.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )
