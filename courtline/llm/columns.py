"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: space and the controls U+0009 to U+000D.
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def packed(docs: DataFrame, **own: Column) -> DataFrame:
    """Every input column inside one struct ``row``, beside the given working columns.

    Working columns then can't clash with whatever other columns the input has;
    ``unpacked`` restores them.
    """
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[c.alias(k) for k, c in own.items()])


def unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of ``packed`` input in their old order, some with new values."""
    # named at the end, so that no new name hides a working column
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(f"_{i}") for i, c in enumerate(columns)]).toDF(*columns)
