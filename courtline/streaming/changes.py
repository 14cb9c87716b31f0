"""A table kept current by the changed rows of micro-batches.

A stream in update mode hands on only the keys that a batch touched.  Each batch
is written as it is, so what is written follows the size of the batch, not of
the table; readers take the newest row per key.  Every ``MERGE_EVERY`` batches
the rows are also written merged, so readers open a bounded number of folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import list_children, snapshot_path

MERGE_EVERY = 50


def _complete(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch numbers and folders of what was written to its end under ``root``.

    A batch that ran twice has two folders with the same rows; one of them counts.
    """
    names = [name for name in list_children(spark, root) if name.startswith("batch=")]
    names = [name for name in names if "_SUCCESS" in list_children(spark, os.path.join(root, name))]
    return {int(name.removeprefix("batch=").split("-")[0]): os.path.join(root, name) for name in names}


def current_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    merged, changed = _complete(spark, os.path.join(root, "merged")), _complete(spark, os.path.join(root, "changes"))
    last = max(merged, default=-1)
    parts = [(merged[last], last)] if merged else []
    parts += [(path, batch) for batch, path in changed.items() if batch > last]
    if not parts:
        raise FileNotFoundError(f"no batch under {root}")
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(path).withColumn("_batch", F.lit(batch)) for path, batch in parts])
    columns = [c for c in rows.columns if c != "_batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "_batch").alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def keep_changes(root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the changed rows of each batch; a batch has one row per key at most."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(snapshot_path(os.path.join(root, "changes"), batch_id))
        if (batch_id + 1) % MERGE_EVERY == 0:
            current_rows(batch.sparkSession, root, keys).write.parquet(snapshot_path(os.path.join(root, "merged"), batch_id))

    return write
