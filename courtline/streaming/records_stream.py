"""Standings kept current while team-game rows stream in.

Rows are keyed by game and team (the game id is made from the date and the
home team, as in the batch loader).  A streaming de-duplication on that key
keeps the seen games in the checkpointed state store, so a repeated game
counts once whenever it arrives; a streaming aggregation per team and season
then keeps the standings, of which each micro-batch writes those that it changed.  Rows arrive in file order, which is the export's
row order, so the copy kept is the one with the lowest ``export_row``, as in
the batch loader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import games as G
from courtline.session import run_folder
from courtline.sources.tables import stream_path
from courtline.streaming.changes import current_rows, keep_changes

KEYS = ["team", "season"]


def stream_team_records(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    file_glob: str = "*.parquet",
    schema=None,
    files_per_batch: int | None = None,
) -> DataFrame:
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_dir).selectExpr(
        f"{G.game_id_sql()} AS game_id",
        "team",
        "CAST(season AS INT) AS season",
        "CAST(home AS INT) AS home",
        "won",
        "CAST(total AS INT) AS total",
        "CAST(total_opp AS INT) AS total_opp",
    )
    standings = G.team_season_records(rows.dropDuplicates(["game_id", "team"]))
    out_root = os.path.join(work_dir, "standings")
    query = (
        standings.writeStream.outputMode("update")
        .foreachBatch(keep_changes(out_root, KEYS))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_rows(spark, out_root, KEYS)


def stream_team_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-game export of ``data_dir`` read as a stream; the final standings."""
    return stream_team_records(spark, stream_path(data_dir, "team_games"), run_folder(spark, "stream_team_records"))
