"""Time-ordered cross-validation, greedy forward selection and season backtests.

Rows are packed once into a frame of ``(keys, block, target, x)`` and
checkpointed.  Selection then costs one pass for the block sums and one pass
per round that scores every remaining candidate on every fold at once; a
backtest costs one pass for per-season sums and one prediction job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import q
from courtline.operators import prepare as P
from courtline.operators import ridge as R

N_SPLITS = 3


@dataclass(frozen=True)
class FoldFrame:
    """Rows in time order with their fold block, and the packed features."""

    frame: DataFrame
    features: list[str]
    shift: list[float]
    n: int

    @property
    def d(self) -> int:
        return len(self.features)


def fold_frame(
    table: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("game_id", "team", "season"),
    order: Sequence[str] = P.CHRONOLOGICAL_ORDER,
    n_splits: int = N_SPLITS,
    shift: Sequence[float] | None = None,
) -> FoldFrame:
    """Pack, number in ``order`` and assign each row its fold block.

    ``shift`` (by default the column means, one extra pass) is subtracted from
    the features before the sums are taken.
    """
    features = list(features)
    shift = list(shift) if shift is not None else R.column_means(table, features)
    keep = list(dict.fromkeys([*keys, *order, "target"]))
    packed = R.pack(table, keep, features, shift)
    indexed, n = P.global_index(packed, order)
    framed = indexed.withColumn("block", P.fold_block(F.col("row_idx"), n, n_splits))
    return FoldFrame(framed, features, shift, n)


def _fold_training(stats, d: int, n_splits: int) -> list[R.BlockStats]:
    return [R.total(stats, range(0, k + 1), d) for k in range(n_splits)]


def cross_val_accuracy(ff: FoldFrame, alpha: float = 1.0, n_splits: int = N_SPLITS) -> DataFrame:
    """Per fold: training rows, test rows, accuracy; fold -1 holds the plain mean."""
    spark = ff.frame.sparkSession
    d = ff.d
    if d == 0:
        raise ValueError("cross-validation needs at least one feature")
    stats = R.block_stats(ff.frame, "block", d)
    train = _fold_training(stats, d, n_splits)
    bounds = P.fold_bounds(ff.n, n_splits)
    base, last = list(range(d - 1)), [d - 1]
    folds = []
    for k in range(n_splits):
        classes, wb, wj, b = R.fit_candidates(train[k], base, last, alpha)
        folds.append(dict(fold=k, block=k + 1, base=base, cands=last, wb=wb, wj=wj, b=b, classes=classes))
    hits = R.candidate_hits(ff.frame, "block", d, folds)
    rows, accs = [], []
    for k, (lo, hi) in enumerate(bounds):
        acc = float(hits[k][0]) / (hi - lo)
        accs.append(acc)
        rows.append((k, lo, hi - lo, acc))
    rows.append((-1, None, None, float(np.mean(np.array(accs)))))
    return spark.createDataFrame(rows, "fold int, rows_train bigint, rows_test bigint, accuracy double")


def _round_folds(train, chosen, remaining, alpha, n_splits):
    folds = []
    for k in range(n_splits):
        classes, wb, wj, b = R.fit_candidates(train[k], chosen, remaining, alpha)
        folds.append(
            dict(fold=k, block=k + 1, base=list(chosen), cands=list(remaining), wb=wb, wj=wj, b=b, classes=classes)
        )
    return folds


def _best(hits, sizes, n_candidates, n_splits):
    """Mean fold accuracy per candidate and the first best candidate."""
    scores = [
        float(np.mean(np.array([hits[k][j] / sizes[k] for k in range(n_splits)]))) for j in range(n_candidates)
    ]
    best = int(np.argmax(np.array(scores)))
    return best, scores[best]


def forward_select(
    ff: FoldFrame,
    n_features: int = 30,
    alpha: float = 1.0,
    n_splits: int = N_SPLITS,
) -> list[tuple[int, int, float]]:
    """Greedy forward selection scored by mean fold accuracy.

    Starts empty and adds, ``n_features`` times, the candidate whose addition
    gives the best mean accuracy over the folds; ties go to the earliest
    candidate.  Returns ``(round, candidate position, cv accuracy)`` per round.
    Each round is one job over the checkpointed rows.
    """
    d = ff.d
    if d <= n_features:
        raise ValueError(f"forward selection of {n_features} features needs more candidates, got {d}")
    stats = R.block_stats(ff.frame, "block", d)
    train = _fold_training(stats, d, n_splits)
    sizes = [hi - lo for lo, hi in P.fold_bounds(ff.n, n_splits)]
    chosen: list[int] = []
    remaining = list(range(d))
    out = []
    for rnd in range(1, n_features + 1):
        folds = _round_folds(train, chosen, remaining, alpha, n_splits)
        hits = R.candidate_hits(ff.frame, "block", d, folds)
        best, score = _best(hits, sizes, len(remaining), n_splits)
        pick = remaining.pop(best)
        chosen.append(pick)
        out.append((rnd, pick, score))
    return out


def selection_table(spark: SparkSession, rounds, features: Sequence[str], positions: Sequence[int]) -> DataFrame:
    rows = [(r, features[i], int(positions[i]), acc) for r, i, acc in rounds]
    return spark.createDataFrame(rows, "round int, feature string, pos int, cv_accuracy double")


def predictors_in_order(rounds, features: Sequence[str]) -> list[str]:
    """The selected features in candidate order, as the models use them."""
    return [features[i] for i in sorted(i for _, i, _ in rounds)]


def _predict_sql() -> str:
    score = "transform(w, (wm, i) -> aggregate(zip_with(x, wm, (a, c) -> a * c), 0D, (s, v) -> s + v) + b[i])"
    return (
        f"CASE WHEN size(classes) = 2 THEN IF(scores[0] > 0D, classes[1], classes[0]) "
        f"ELSE classes[array_position(scores, array_max(scores)) - 1] END"
    ), score


def season_backtest(
    table: DataFrame,
    predictors: Sequence[str],
    start: int = 2,
    step: int = 1,
    alpha: float = 1.0,
    keys: Sequence[str] = ("game_id", "team"),
    shift: Sequence[float] | None = None,
) -> DataFrame:
    """For each season from position ``start`` on, in steps of ``step``: refit on
    all earlier seasons and predict that season.

    Seasons skipped by ``step`` still train later models.  The weights table
    has one row per tested season and is broadcast to the prediction join.
    """
    spark = table.sparkSession
    predictors = list(predictors)
    if step < 1:
        raise ValueError("step must be at least 1")
    d = len(predictors)
    shift = list(shift) if shift is not None else R.column_means(table, predictors)
    frame = R.pack(table, [*keys, "season", "target"], predictors, shift).checkpoint(eager=True)
    stats = R.block_stats(frame, "season", d)
    seasons = sorted(stats)
    if len(seasons) <= start:
        raise ValueError(f"a backtest from season position {start} needs more than {start} seasons, got {len(seasons)}")
    weights = []
    for i in range(start, len(seasons), step):
        model = R.fit(R.total(stats, seasons[:i], d), range(d))
        weights.append(
            (int(seasons[i]), list(model.classes), [model.w[:, m].tolist() for m in range(model.w.shape[1])], model.b.tolist())
        )
    wdf = spark.createDataFrame(weights, "season int, classes array<int>, w array<array<double>>, b array<double>")
    decide, score = _predict_sql()
    scored = frame.join(F.broadcast(wdf), "season").selectExpr(
        *[q(k) for k in keys], "season", "target", "classes", f"{score} AS scores"
    )
    return scored.selectExpr(
        *[q(k) for k in keys],
        "CAST(season AS INT) AS season",
        "CAST(target AS INT) AS actual",
        f"CAST({decide} AS INT) AS predictions",
    )


def fit_weights(
    table: DataFrame, features: Sequence[str], alpha: float = 1.0, shift: Sequence[float] | None = None
) -> DataFrame:
    """Weights and intercept of each class model fitted on all rows, in the
    features' own units."""
    spark = table.sparkSession
    features = list(features)
    d = len(features)
    shift = np.array(list(shift) if shift is not None else R.column_means(table, features))
    frame = R.pack(table, ["target"], features, shift.tolist()).withColumn("block", F.lit(0))
    stats = R.block_stats(frame, "block", d)
    model = R.fit(R.total(stats, [0], d), range(d))
    model_classes = [model.classes[-1]] if model.binary else list(model.classes)
    rows = []
    for m, cls in enumerate(model_classes):
        b = float(model.b[m] - shift @ model.w[:, m])
        rows += [(int(cls), f, float(model.w[i, m]), b) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "class int, feature string, weight double, intercept double")


def season_backtest_with(
    table: DataFrame,
    predictors: Sequence[str],
    estimator,
    start: int = 2,
    step: int = 1,
    keys: Sequence[str] = ("game_id", "team"),
) -> DataFrame:
    """The season backtest with any MLlib estimator in place of the ridge fit.

    ``estimator`` reads a ``features`` vector and ``label`` column and its
    model writes ``prediction``; one model is fitted per tested season on all
    earlier seasons, as in :func:`season_backtest`.
    """
    from pyspark.ml.feature import VectorAssembler

    seasons = [r["season"] for r in table.select("season").distinct().orderBy("season").collect()]
    if len(seasons) <= start:
        raise ValueError(f"a backtest from season position {start} needs more than {start} seasons, got {len(seasons)}")
    assembled = VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        table.selectExpr(*[q(k) for k in keys], "season", "CAST(target AS DOUBLE) AS label", *[q(p) for p in predictors])
    )
    parts = []
    for i in range(start, len(seasons), step):
        model = estimator.fit(assembled.where(F.col("season") < seasons[i]))
        parts.append(model.transform(assembled.where(F.col("season") == seasons[i])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.selectExpr(
        *[q(k) for k in keys],
        "CAST(season AS INT) AS season",
        "CAST(label AS INT) AS actual",
        "CAST(prediction AS INT) AS predictions",
    )
