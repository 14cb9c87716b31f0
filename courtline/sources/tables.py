"""Readers for the archive's three tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.
Schemas are given explicitly so a read never has to infer them and a stream can
use the same definitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("page_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)

FETCH_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a stream to read, be it one file or a folder of part files.

    A plain path would have to be a folder, so this is a pattern that only the table fits.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_STORE_SCHEMA).parquet(table_path(data_dir, "page_store"))


def read_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FETCH_ATTEMPTS_SCHEMA).parquet(table_path(data_dir, "fetch_attempts"))


def read_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-game export as written: its schema depends on the stat list."""
    return read_table(spark, data_dir, "team_games")
