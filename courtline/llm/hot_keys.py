"""A join on a key of which a few values may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of the key that are broadcast, with what belongs to them.
HOT = 1000
#: Places that the rows of those values are spread over.
SPREAD = 1 << 20


def join_spread(rows: DataFrame, key: Column, totals: DataFrame, size: str = "size") -> DataFrame:
    """``rows`` with a struct ``found``: the row of ``totals`` with the same ``key``, or null.

    ``totals`` has one row for each ``key`` and says by ``size`` how many rows it
    has. The HOT largest are broadcast, so their rows needn't meet in one task;
    in the shuffled join for the others they are dealt out at random. A null key
    matches a null one.
    """
    exact = F.struct(key.alias("key"))  # structs are equal if both hold null
    entry = F.struct(*totals.columns)
    largest = totals.orderBy(F.desc(size)).limit(HOT).select(F.struct("key").alias("_hot_key"), entry.alias("_hot"))
    others = totals.select(F.struct("key").alias("_key"), F.lit(0).alias("_place"), entry.alias("_other"))
    near = rows.withColumn("_wanted", exact).join(F.broadcast(largest), F.col("_wanted").eqNullSafe(F.col("_hot_key")), "left")
    place = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*[rows[c] for c in rows.columns]), F.lit(SPREAD))).cast("int")
    near = near.withColumn("_dealt", place)
    far = near.join(others, (F.col("_wanted") == F.col("_key")) & (F.col("_dealt") == F.col("_place")), "left")
    return far.select(*[F.col(c) for c in rows.columns], F.coalesce("_hot", "_other").alias("found"))
