"""Preparing the team-game table for the models: order, prune, scale, fold.

One order of all rows (date, then game id, then venue) decides every
fold and split.  Numbering rows in that order is done without moving all rows
to one task: rows are range-partitioned on the order, each partition numbers
its own rows, and a table with one count per partition gives the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import col, numeric_columns, q, unpivot_long
from courtline.operators import games as G

CHRONOLOGICAL_ORDER = ("date", "game_id", "home")
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def global_index(df: DataFrame, order: Sequence[str], index_col: str = "row_idx") -> tuple[DataFrame, int]:
    """Add a dense 0-based position in ``order``, which must be a total order.

    Returns the numbered frame and its row count.  The numbered rows are
    checkpointed, so the numbering is fixed once and later passes read the
    checkpoint instead of recomputing the input.
    """
    spark = df.sparkSession
    # No fixed count: adaptive execution sizes the ranges by data volume, so a
    # small frame becomes few tasks and a large one many.
    ranged = df.repartitionByRange(*[col(c) for c in order]).sortWithinPartitions(*[col(c) for c in order])
    tagged = ranged.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, count in counts:
        offsets.append((pid, acc))
        acc += count
    offset_df = spark.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    numbered = (
        tagged.join(F.broadcast(offset_df), "_pid")
        .withColumn(index_col, F.col("_off") + local)
        .drop("_pid", "_mid", "_off")
    )
    return numbered, acc


def chronological_index(games: DataFrame) -> DataFrame:
    keys = games.select("game_id", "team", "season", "date", "home")
    return global_index(keys, CHRONOLOGICAL_ORDER)[0].select(
        "game_id", "team", "season", "date", "row_idx"
    )


@dataclass(frozen=True)
class Profile:
    """Null count of every column; minimum, maximum and mean of numeric ones."""

    nulls: dict[str, int]
    lo: dict[str, float]
    hi: dict[str, float]
    mean: dict[str, float]


def profile(df: DataFrame) -> Profile:
    """One pass over the rows; the result has four values per column."""
    numeric = set(numeric_columns(df))
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(f"count_if({q(c)} IS NULL) AS n{i}")
        if c in numeric:
            aggs += [f"min({q(c)}) AS lo{i}", f"max({q(c)}) AS hi{i}", f"avg(CAST({q(c)} AS DOUBLE)) AS m{i}"]
    row = df.selectExpr(*aggs).first()
    nulls, lo, hi, mean = {}, {}, {}, {}
    for i, c in enumerate(df.columns):
        nulls[c] = row[f"n{i}"]
        if c in numeric:
            lo[c], hi[c], mean[c] = row[f"lo{i}"], row[f"hi{i}"], row[f"m{i}"]
    return Profile(nulls, lo, hi, mean)


def scale_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each feature over all rows (one aggregate)."""
    if not features:
        return {}
    aggs = []
    for i, c in enumerate(features):
        aggs += [f"min({q(c)}) AS lo{i}", f"max({q(c)}) AS hi{i}"]
    row = df.selectExpr(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(features)}


def scaled_sql(name: str, lo: float | None, hi: float | None) -> str:
    """SQL for ``(x - min) / (max - min)``; 0 for a constant column."""
    x = f"CAST({q(name)} AS DOUBLE)"
    if lo is None or hi is None or hi == lo:
        return f"CASE WHEN {x} IS NULL THEN NULL ELSE 0D END"
    return f"({x} - CAST({float(lo)!r} AS DOUBLE)) / CAST({float(hi) - float(lo)!r} AS DOUBLE)"


def min_max_scale(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale the ranged columns in place, keeping column order."""
    exprs = [
        f"{scaled_sql(c, *ranges[c])} AS {q(c)}" if c in ranges else q(c) for c in df.columns
    ]
    return df.selectExpr(*exprs)


@dataclass(frozen=True)
class Prepared:
    """The labelled, null-free, scaled table and its candidate features in table order.

    ``means`` holds each candidate's mean after scaling, for centring the sums
    of the ridge fits without another pass.
    """

    table: DataFrame
    columns: list[str]
    candidates: list[str]
    ranges: dict[str, tuple[float, float]]
    means: dict[str, float]


def _scaled_mean(mean: float | None, lo: float | None, hi: float | None) -> float:
    if mean is None or lo is None or hi is None or hi == lo:
        return 0.0
    return (float(mean) - float(lo)) / (float(hi) - float(lo))


def prepare(games: DataFrame) -> Prepared:
    """Label, drop every column holding a null, and scale the candidates.

    One profiling pass decides the surviving columns and the scaling ranges.
    Pruning and scaling look at every season, the later test seasons too, so a
    backtest on the result is optimistic; that is intended.
    """
    labelled = G.next_result_labels(games)
    prof = profile(labelled)
    survivors = [c for c in labelled.columns if prof.nulls[c] == 0]
    candidates = [c for c in G.candidate_features(survivors) if c in prof.lo]
    pruned = labelled.selectExpr(*[q(c) for c in survivors])
    ranges = {c: (prof.lo[c], prof.hi[c]) for c in candidates}
    means = {c: _scaled_mean(prof.mean[c], *ranges[c]) for c in candidates}
    return Prepared(min_max_scale(pruned, ranges), survivors, candidates, ranges, means)


def null_free_columns(prepared: Prepared) -> DataFrame:
    spark = prepared.table.sparkSession
    rows = [(i, c, c in set(prepared.candidates)) for i, c in enumerate(prepared.columns)]
    return spark.createDataFrame(rows, "pos int, column string, candidate boolean")


def scaled_features_long(prepared: Prepared) -> DataFrame:
    return unpivot_long(prepared.table, ["game_id", "team"], prepared.candidates, "feature", "value")


def fold_bounds(n: int, n_splits: int = 3) -> list[tuple[int, int]]:
    """Test ranges ``[lo, hi)`` of expanding time folds; fold k trains on ``[0, lo)``."""
    t = n // (n_splits + 1)
    return [(n - (n_splits - k) * t, n - (n_splits - 1 - k) * t) for k in range(n_splits)]


def fold_block(row_idx, n: int, n_splits: int = 3):
    """Block 0 is never tested; block k + 1 is fold k's test block."""
    expr = F.lit(0)
    for k, (lo, hi) in enumerate(fold_bounds(n, n_splits)):
        expr = F.when((row_idx >= lo) & (row_idx < hi), F.lit(k + 1)).otherwise(expr)
    return expr


def time_series_folds(indexed: DataFrame, n: int, n_splits: int = 3) -> DataFrame:
    """One row per fold and indexed row with its role, ``train`` or ``test``."""
    roles = []
    for k, (lo, hi) in enumerate(fold_bounds(n, n_splits)):
        idx = F.col("row_idx")
        role = F.when(idx < lo, F.lit("train")).when(idx < hi, F.lit("test"))
        roles.append(F.struct(F.lit(k).alias("fold"), role.alias("role")))
    return (
        indexed.select("game_id", "team", "row_idx", F.inline(F.array(*roles)))
        .filter(F.col("role").isNotNull())
        .select("fold", "game_id", "team", "row_idx", "role")
    )
