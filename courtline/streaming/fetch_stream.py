"""Hourly fetch telemetry from the attempt log read as a stream.

Attempts and elapsed time are summed per one-hour window of ``started_at`` and
outcome.  Distinct URLs come from a streaming de-duplication on (hour, outcome,
URL), whose first row of each URL adds one, so no set of URLs is ever held in
one state row.  There is no watermark, so rows arriving late, behind later ones,
still update their window.  Each micro-batch hands on and writes only the hours
that it touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import run_folder
from courtline.sources.tables import FETCH_ATTEMPTS_SCHEMA, stream_path
from courtline.streaming.changes import current_rows, keep_changes

KEYS = ["window_start", "outcome"]


def read_attempts_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_ATTEMPTS_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def hourly_counts(attempts: DataFrame) -> DataFrame:
    """Per hour and outcome: attempts, distinct URLs and elapsed time."""
    hours = attempts.select(F.window("started_at", "1 hour").start.alias("window_start"), "outcome", "url", "elapsed_ms")
    urls = hours.select(*KEYS, "url").where("url IS NOT NULL").dropDuplicates([*KEYS, "url"])
    counted = hours.selectExpr(*KEYS, "1 AS attempts", "0 AS urls", "elapsed_ms").unionByName(
        urls.selectExpr(*KEYS, "0 AS attempts", "1 AS urls", "CAST(NULL AS INT) AS elapsed_ms")
    )
    return counted.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("attempts", "urls", "elapsed_ms")])


def stream_fetch_counts(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Process every file now in ``source_dir``; return the counts of all rows seen so far under ``work_dir``."""
    out_root = os.path.join(work_dir, "counts")
    query = (
        hourly_counts(read_attempts_stream(spark, source_dir, file_glob, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(keep_changes(out_root, KEYS))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_rows(spark, out_root, KEYS)


def stream_fetch_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log of ``data_dir`` read as a stream; the final hourly counts."""
    return stream_fetch_counts(spark, stream_path(data_dir, "fetch_attempts"), run_folder(spark, "stream_fetch_counts"))
