"""Making the package's task functions runnable on Python workers.

Functions handed to ``mapInArrow`` are pickled.  Registering the whole
package for pickling by value means workers need not have it installed or on
their path: each task function travels with the helpers and modules it uses.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Pages that a task holds as trees and cell texts at once.
PAGES_AT_ONCE = 128


def ship_by_value(module_name: str) -> None:
    package = sys.modules[module_name.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass


def dealt_evenly(pages: DataFrame) -> DataFrame:
    """Pages in as many tasks as the session's shuffles have, each with about the same number.

    Parsing takes time by the page, but adaptive execution sizes tasks by their compressed
    bytes. Pages are alike and compress well, so it would leave a few long tasks.
    """
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_key")


def few_at_once(batches: Iterable[pa.RecordBatch], rows: int = PAGES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, so that a task's memory doesn't grow with its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
