"""A whole run: plan the crawl, take in fetched pages, parse box scores, and model the games they hold.

Each step is one of the jobs of this package; the result is one row per step
with the number of rows it produced and where its table was written.  A model
that the data cannot support (too few seasons, classes or candidate columns)
is reported as that step's error; the crawl and ingest steps still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import box_score_jobs as BJ
from courtline.plans import crawl_jobs as CJ
from courtline.plans import model_jobs as MJ


def _folder(df: DataFrame) -> str:
    """The folder of the table that ``df`` reads, from the file of one row; empty for an empty table."""
    row = df.select(F.input_file_name().alias("file")).first()
    parts = row.file.split("/")[:-1] if row else []
    while parts and "=" in parts[-1]:  # folders of partition values
        parts.pop()
    return "/".join(parts)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = []

    def record(step: str, df: DataFrame) -> None:
        steps.append((step, df.count(), _folder(df), None))

    record("crawl_frontier", CJ.crawl_frontier(spark, data_dir))
    record("crawl_resume_queue", CJ.crawl_resume_queue(spark, data_dir))
    record("store_fetched_pages", CJ.store_fetched_pages(spark, data_dir))
    record("canonical_page_store", CJ.canonical_page_store(spark, data_dir))
    record("score_page_rejects", BJ.score_page_rejects(spark, data_dir))
    games = BJ.page_games(spark, data_dir)
    record("page_games", games)
    for name, model in (("last_game_model", MJ.next_game_run), ("matchup_model", MJ.matchup_run)):
        try:
            record(name, model(games).predictions)
        except ValueError as err:
            steps.append((name, None, "", str(err)))
    return spark.createDataFrame(steps, "step string, rows bigint, table string, error string")
