"""Ridge fits, time folds, forward selection and backtests against direct NumPy refits."""

import datetime

import numpy as np
import pyarrow as pa
import pytest

from courtline.operators import prepare as P
from courtline.operators import ridge as R
from courtline.operators import selection as S


def naive_fit(x, y, alpha=1.0):
    classes = sorted(set(int(v) for v in y))
    models = [classes[-1]] if len(classes) == 2 else classes
    xm = x.mean(axis=0)
    xc = x - xm
    ws, bs = [], []
    for c in models:
        yy = np.where(y == c, 1.0, -1.0)
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ (yy - yy.mean()))
        ws.append(w)
        bs.append(yy.mean() - xm @ w)
    return classes, np.array(ws).T, np.array(bs)


def naive_predict(model, x):
    classes, w, b = model
    s = x @ w + b
    if len(classes) == 2:
        return np.where(s[:, 0] > 0, classes[1], classes[0])
    return np.array(classes)[np.argmax(s, axis=1)]


def table(spark, x, y, seasons=None):
    n = len(y)
    start = datetime.date(2016, 1, 1)
    rows = []
    for i in range(n):
        season = int(seasons[i]) if seasons is not None else 2016
        rows.append(
            (f"g{i:05d}", f"T{i % 7}", season, start + datetime.timedelta(days=i // 2), i % 2, int(y[i]), *map(float, x[i]))
        )
    cols = ["game_id", "team", "season", "date", "home", "target"] + [f"f{j}" for j in range(x.shape[1])]
    return spark.createDataFrame(rows, cols), cols[6:]


def test_worked_example_weight_and_intercept(spark):
    x = np.array([[0.0], [1.0], [2.0], [3.0]])
    y = np.array([0, 0, 1, 1])
    df, feats = table(spark, x, y)
    w = {r["feature"]: (r["weight"], r["intercept"]) for r in S.fit_weights(df, feats).collect()}
    assert w["f0"][0] == pytest.approx(2 / 3) and w["f0"][1] == pytest.approx(-1.0)


def test_gram_fit_matches_direct_fit_three_classes(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(120, 5)) * [1, 10, 0.1, 1, 2000] + [0, 0, 0, 5, 2020]
    y = rng.integers(0, 3, size=120)
    df, feats = table(spark, x, y)
    got = {(r["class"], r["feature"]): (r["weight"], r["intercept"]) for r in S.fit_weights(df, feats).collect()}
    classes, w, b = naive_fit(x, y)
    for m, c in enumerate(classes):
        for j, f in enumerate(feats):
            assert got[(c, f)][0] == pytest.approx(w[j, m], rel=1e-7, abs=1e-9)
            assert got[(c, f)][1] == pytest.approx(b[m], rel=1e-7, abs=1e-7)


def test_fold_bounds_ten_rows():
    assert P.fold_bounds(10) == [(4, 6), (6, 8), (8, 10)]


def naive_cv(x, y, n):
    accs = []
    for lo, hi in P.fold_bounds(n):
        model = naive_fit(x[:lo], y[:lo])
        accs.append(float(np.mean(naive_predict(model, x[lo:hi]) == y[lo:hi])))
    return accs


def test_cross_val_matches_naive(spark):
    rng = np.random.default_rng(3)
    x = rng.random((101, 4))
    y = (x[:, 0] + 0.3 * rng.random(101) > 0.6).astype(int)
    y[-1] = 2  # a team's last row carries label 2
    df, feats = table(spark, x, y)
    got = {r["fold"]: r["accuracy"] for r in S.cross_val_accuracy(S.fold_frame(df, feats)).collect()}
    accs = naive_cv(x, y, 101)
    for k in range(3):
        assert got[k] == pytest.approx(accs[k])
    assert got[-1] == pytest.approx(np.mean(accs))


def test_forward_selection_matches_naive_refits(spark):
    rng = np.random.default_rng(11)
    n, d = 160, 33
    x = rng.random((n, d))
    x[:, 5] = 0.0  # a constant column
    x[:, 9] = x[:, 8]  # a copy of another column
    y = (x[:, 1] + x[:, 2] - x[:, 3] + 0.5 * rng.random(n) > 0.9).astype(int)
    df, feats = table(spark, x, y)
    rounds = S.forward_select(S.fold_frame(df, feats), n_features=30)
    chosen, remaining = [], list(range(d))
    for r, pick, acc in rounds:
        scores = [float(np.mean(naive_cv(x[:, chosen + [j]], y, n))) for j in remaining]
        best = int(np.argmax(scores))
        assert remaining[best] == pick, f"round {r}"
        assert acc == pytest.approx(scores[best])
        chosen.append(remaining.pop(best))


def test_backtest_trains_on_all_earlier_seasons(spark):
    rng = np.random.default_rng(5)
    seasons = np.repeat([2016, 2017, 2018, 2019, 2020], 30)
    x = rng.random((150, 3))
    y = (x[:, 0] > 0.5).astype(int)
    df, feats = table(spark, x, y, seasons)
    got = {r["game_id"]: (r["season"], r["predictions"]) for r in S.season_backtest(df, feats, start=2, step=2).collect()}
    assert {s for s, _ in got.values()} == {2018, 2020}
    for test_season in (2018, 2020):
        train = seasons < test_season
        model = naive_fit(x[train], y[train])
        idx = np.where(seasons == test_season)[0]
        pred = naive_predict(model, x[idx])
        for i, p in zip(idx, pred):
            assert got[f"g{i:05d}"] == (test_season, int(p))


def test_backtest_needs_enough_seasons(spark):
    x = np.random.default_rng(1).random((20, 2))
    df, feats = table(spark, x, np.arange(20) % 2, np.repeat([2016, 2017], 10))
    with pytest.raises(ValueError):
        S.season_backtest(df, feats, start=2)


def test_global_index_is_dense_and_ordered(spark):
    rows = [(f"g{i % 13}", i % 3, datetime.date(2020, 1, 1 + (i * 7) % 28)) for i in range(200)]
    df = spark.createDataFrame(rows, "game_id string, home int, date date").dropDuplicates()
    got, n = P.global_index(df, ("date", "game_id", "home"))
    ordered = sorted((r["date"], r["game_id"], r["home"]) for r in df.collect())
    assert n == len(ordered)
    by_idx = {r["row_idx"]: (r["date"], r["game_id"], r["home"]) for r in got.collect()}
    assert [by_idx[i] for i in range(n)] == ordered


def test_ridge_block_sums_add_up(spark):
    rng = np.random.default_rng(2)
    x = rng.random((50, 3))
    y = rng.integers(0, 2, 50)
    df, feats = table(spark, x, y, np.repeat([2016, 2017], 25))
    frame = R.pack(df, ["season", "target"], feats, [0.0, 0.0, 0.0])
    stats = R.block_stats(frame, "season", 3)
    both = R.total(stats, [2016, 2017], 3)
    assert both.n == 50
    assert np.allclose(both.g, x.T @ x)
    assert np.allclose(both.cs[1], x[y == 1].sum(axis=0))


def test_backtest_accepts_an_mllib_estimator(spark):
    from pyspark.ml.classification import LogisticRegression

    rng = np.random.default_rng(9)
    seasons = np.repeat([2016, 2017, 2018, 2019], 25)
    x = rng.random((100, 2))
    y = (x[:, 0] > 0.5).astype(int)
    df, feats = table(spark, x, y, seasons)
    got = S.season_backtest_with(df, feats, LogisticRegression(maxIter=50)).collect()
    assert {r["season"] for r in got} == {2018, 2019} and len(got) == 50
    assert np.mean([r["actual"] == r["predictions"] for r in got]) > 0.8


def test_model_tasks_hold_a_few_rows_at_once(monkeypatch):
    n, d, seen = 5000, 2, []
    x = np.arange(n * d, dtype=float) / n
    columns = [pa.array([1] * n), pa.array([0, 1] * (n // 2)), pa.ListArray.from_arrays(pa.array(range(0, n * d + 1, d), pa.int32()), pa.array(x))]
    batch = pa.RecordBatch.from_arrays(columns, names=["block", "target", R.FEATURES])
    matrix = R._matrix
    monkeypatch.setattr(R, "_matrix", lambda part, d: seen.append(part.num_rows) or matrix(part, d))
    (sums,) = R._gram_task(d, "block")([batch])
    fold = dict(fold=0, block=1, base=[0], cands=[1], wb=np.ones((1, 1, 1)), wj=np.ones((1, 1)), b=np.zeros((1, 1)), classes=(0, 1))
    (hits,) = R._hits_task(d, "block", [fold])([batch])
    assert sum(seen) == 2 * n and max(seen) <= 2048
    assert np.allclose(sums["v"][0].as_py()[:3], [n, x[0::2].sum(), x[1::2].sum()]) and hits["hits"].to_pylist() == [[n // 2]]
