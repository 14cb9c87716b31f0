"""Ridge classification as Spark jobs.

A ridge fit needs only sums: the row count, the feature sums, the Gram matrix
``XᵀX`` and, per class, the row count and feature sums of that class.  One
``mapInArrow`` pass accumulates those sums per block of rows with NumPy, Spark
adds the partial sums of all tasks, and the driver receives one set of sums per
block, whose size depends on the number of features only.  Any union of blocks
(the training rows of a fold or of a backtest season) is then a sum of blocks,
and a fit is a small linear solve.

Semantics follow the usual ridge classifier: labels are coded +1 for the class
and -1 otherwise; the weights minimise ``|y - Xw - b|² + alpha |w|²`` with an
unpenalised intercept.  With two classes there is one model, for the higher
class, and a row is predicted as the higher class when its score is above 0.
With more, there is one model per class and the highest score wins, the lowest
class on ties.  The classes of a fit are the labels present in its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import q
from courtline.functions.workers import few_at_once, ship_by_value

ship_by_value(__name__)

CLASSES = (0, 1, 2)
FEATURES = "x"
_CHUNK = 2048
_SUM_CHUNK = 4096


@dataclass
class BlockStats:
    """Sums over one block of rows: count, feature sums, Gram matrix, per-class sums."""

    n: float
    s: np.ndarray
    g: np.ndarray
    cn: np.ndarray
    cs: np.ndarray

    @staticmethod
    def zeros(d: int) -> BlockStats:
        k = len(CLASSES)
        return BlockStats(0.0, np.zeros(d), np.zeros((d, d)), np.zeros(k), np.zeros((k, d)))

    def __add__(self, other: BlockStats) -> BlockStats:
        return BlockStats(
            self.n + other.n, self.s + other.s, self.g + other.g, self.cn + other.cn, self.cs + other.cs
        )


def stats_length(d: int) -> int:
    return 1 + d + d * (d + 1) // 2 + len(CLASSES) * (1 + d)


def _encode(st: BlockStats, iu) -> np.ndarray:
    return np.concatenate([[st.n], st.s, st.g[iu], st.cn, st.cs.ravel()])


def _decode(v: np.ndarray, d: int) -> BlockStats:
    iu = np.triu_indices(d)
    k = len(CLASSES)
    n = float(v[0])
    s = v[1 : 1 + d]
    off = 1 + d
    tri = v[off : off + len(iu[0])]
    off += len(iu[0])
    g = np.zeros((d, d))
    g[iu] = tri
    g = g + np.triu(g, 1).T
    cn = v[off : off + k]
    cs = v[off + k : off + k + k * d].reshape(k, d)
    return BlockStats(n, s.copy(), g, cn.copy(), cs.copy())


def _matrix(batch: pa.RecordBatch, d: int) -> np.ndarray:
    arr = batch.column(FEATURES)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, d) if d else np.zeros((len(arr), 0))


def _gram_task(d: int, block_col: str):
    iu = np.triu_indices(d)

    def run(batches):
        acc: dict[int, BlockStats] = {}
        for batch in few_at_once(batches, _CHUNK):
            blocks = batch.column(block_col).to_numpy(zero_copy_only=False)
            y = batch.column("target").to_numpy(zero_copy_only=False)
            x = _matrix(batch, d)
            for b in np.unique(blocks):
                m = blocks == b
                xb, yb = x[m], y[m]
                if not np.isin(yb, CLASSES).all():
                    raise ValueError(f"labels must be among {CLASSES}")
                st = acc.setdefault(int(b), BlockStats.zeros(d))
                st.n += len(xb)
                st.s += xb.sum(axis=0)
                st.g += xb.T @ xb
                for k, c in enumerate(CLASSES):
                    mc = yb == c
                    st.cn[k] += mc.sum()
                    st.cs[k] += xb[mc].sum(axis=0)
        blocks_out, chunks_out, values_out = [], [], []
        for b in sorted(acc):
            vec = _encode(acc[b], iu)
            for c, lo in enumerate(range(0, len(vec), _SUM_CHUNK)):
                blocks_out.append(b)
                chunks_out.append(c)
                values_out.append(vec[lo : lo + _SUM_CHUNK])
        if blocks_out:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(blocks_out, pa.int32()),
                    pa.array(chunks_out, pa.int32()),
                    pa.array(values_out, pa.list_(pa.float64())),
                ],
                names=["block", "chunk", "v"],
            )

    return run


def _sum_chunk(pdf):
    import pandas as pd

    total = np.sum(np.stack(pdf["v"].to_numpy()), axis=0)
    return pd.DataFrame({"block": [pdf["block"].iloc[0]], "chunk": [pdf["chunk"].iloc[0]], "v": [total]})


def block_stats(frame: DataFrame, block_col: str, d: int) -> dict[int, BlockStats]:
    """Sums per block over a frame with columns ``block_col``, ``target`` and ``x``.

    Each task emits its partial sums per block, cut into fixed-size chunks;
    grouped steps add the chunks of neighbouring tasks and then of all, and the
    driver receives one vector per block.
    """
    partial = frame.select(F.col(block_col).cast("int").alias(block_col), "target", FEATURES).mapInArrow(
        _gram_task(d, block_col), "block int, chunk int, v array<double>"
    )
    # first the chunks of up to 64 tasks, then these sums, so that no group holds a chunk of every task
    near = partial.withColumn("tasks", (F.spark_partition_id() / 64).cast("int"))
    summed = near.groupBy("block", "chunk", "tasks").applyInPandas(_sum_chunk, "block int, chunk int, v array<double>")
    summed = summed.groupBy("block", "chunk").applyInPandas(_sum_chunk, "block int, chunk int, v array<double>").collect()
    pieces: dict[int, dict[int, list]] = {}
    for r in summed:
        pieces.setdefault(r["block"], {})[r["chunk"]] = r["v"]
    size = stats_length(d)
    out = {}
    for b, chunks in pieces.items():
        vec = np.concatenate([np.asarray(chunks[c], dtype=np.float64) for c in sorted(chunks)])
        assert len(vec) == size
        out[b] = _decode(vec, d)
    return out


def total(stats: dict[int, BlockStats], blocks: Sequence[int], d: int) -> BlockStats:
    out = BlockStats.zeros(d)
    for b in blocks:
        if b in stats:
            out = out + stats[b]
    return out


@dataclass(frozen=True)
class RidgeModel:
    """A fitted classifier over features ``idx`` of the packed vector.

    ``w`` has one column per model and ``b`` one intercept per model; with two
    classes there is one model, for ``classes[1]``.  Values are in the frame's
    shifted coordinates.
    """

    classes: tuple[int, ...]
    idx: tuple[int, ...]
    w: np.ndarray
    b: np.ndarray

    @property
    def binary(self) -> bool:
        return len(self.classes) == 2

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _decide(x[:, list(self.idx)] @ self.w + self.b, self.classes)


def _decide(scores: np.ndarray, classes: Sequence[int]) -> np.ndarray:
    cls = np.asarray(classes)
    if len(classes) == 2:
        return np.where(scores[..., 0] > 0, cls[1], cls[0])
    return cls[np.argmax(scores, axis=-1)]


def _present(st: BlockStats) -> tuple[list[int], list[int]]:
    ks = [k for k in range(len(CLASSES)) if st.cn[k] > 0]
    if len(ks) < 2:
        raise ValueError("ridge classification needs at least two classes in the training rows")
    models = [ks[-1]] if len(ks) == 2 else ks
    return ks, models


def fit(st: BlockStats, idx: Sequence[int], alpha: float = 1.0) -> RidgeModel:
    """Solve ``(C + alpha I) w = c`` on centred sums; ``b = mean(y) - mean(x)·w``."""
    ks, models = _present(st)
    idx = list(idx)
    n = st.n
    mu = st.s[idx] / n
    c = st.g[np.ix_(idx, idx)] - n * np.outer(mu, mu)
    ybar = np.array([(2 * st.cn[k] - n) / n for k in models])
    cxy = np.stack([(2 * st.cs[k][idx] - st.s[idx]) - n * mu * yb for k, yb in zip(models, ybar)], axis=1)
    w = np.linalg.solve(c + alpha * np.eye(len(idx)), cxy) if idx else np.zeros((0, len(models)))
    b = ybar - mu @ w
    return RidgeModel(tuple(CLASSES[k] for k in ks), tuple(idx), w, b)


def fit_candidates(st: BlockStats, base: Sequence[int], cands: Sequence[int], alpha: float = 1.0):
    """Fits of ``base + [j]`` for every candidate ``j`` in one batched solve.

    Returns classes, weights of the base features ``(m, f, k)``, the candidate's
    own weight ``(m, k)`` and intercepts ``(m, k)``.
    """
    ks, models = _present(st)
    n = st.n
    base, cands = list(base), list(cands)
    idx = np.array([base + [j] for j in cands], dtype=np.int64)
    mu = st.s[idx] / n
    a = st.g[idx[:, :, None], idx[:, None, :]] - n * mu[:, :, None] * mu[:, None, :]
    a = a + alpha * np.eye(idx.shape[1])[None]
    ybar = np.array([(2 * st.cn[k] - n) / n for k in models])
    rhs = np.stack(
        [(2 * st.cs[k][idx] - st.s[idx]) - n * mu * yb for k, yb in zip(models, ybar)], axis=2
    )
    w = np.linalg.solve(a, rhs)
    b = ybar[None, :] - np.einsum("mf,mfk->mk", mu, w)
    return tuple(CLASSES[k] for k in ks), w[:, :-1, :], w[:, -1, :], b


def local_hits(blocks: np.ndarray, y: np.ndarray, x: np.ndarray, folds: list[dict]) -> dict[int, np.ndarray]:
    """Correct test predictions per fold and candidate over rows held in memory."""
    hits = {f["fold"]: np.zeros(len(f["cands"]), dtype=np.int64) for f in folds}
    for f in folds:
        m = blocks == f["block"]
        if not m.any():
            continue
        xb, yb = x[m], y[m]
        for lo in range(0, len(xb), _CHUNK):
            xc, yc = xb[lo : lo + _CHUNK], yb[lo : lo + _CHUNK]
            scores = np.einsum("rf,mfk->rmk", xc[:, f["base"]], f["wb"])
            scores += xc[:, f["cands"]][:, :, None] * f["wj"][None]
            scores += f["b"][None]
            pred = _decide(scores, f["classes"])
            hits[f["fold"]] += (pred == yc[:, None]).sum(axis=0)
    return hits


def batch_arrays(batch: pa.RecordBatch, block_col: str, d: int):
    return (
        batch.column(block_col).to_numpy(zero_copy_only=False),
        batch.column("target").to_numpy(zero_copy_only=False),
        _matrix(batch, d),
    )


def _hits_task(d: int, block_col: str, folds: list[dict]):
    def run(batches):
        hits = {f["fold"]: np.zeros(len(f["cands"]), dtype=np.int64) for f in folds}
        for batch in few_at_once(batches, _CHUNK):
            part = local_hits(*batch_arrays(batch, block_col, d), folds)
            for k in hits:
                hits[k] += part[k]
        flat = np.concatenate([hits[f["fold"]] for f in folds]) if folds else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([flat.tolist()], pa.list_(pa.int64()))], names=["hits"])

    return run


def candidate_hits(frame: DataFrame, block_col: str, d: int, folds: list[dict]) -> dict[int, np.ndarray]:
    """Correct test predictions per fold and candidate, in one pass over the rows.

    ``folds`` holds, per fold, its test block, the base feature positions, the
    candidate positions and the batched weights from :func:`fit_candidates`.
    Each task returns one vector of counts, folds times candidates long. Spark
    adds the tasks' vectors, so the driver gets one count for each place.
    """
    out = frame.select(F.col(block_col).cast("int").alias(block_col), "target", FEATURES).mapInArrow(
        _hits_task(d, block_col, folds), "hits array<long>"
    )
    sizes = [len(f["cands"]) for f in folds]
    acc = np.zeros(sum(sizes), dtype=np.int64)
    for r in out.select(F.posexplode("hits").alias("at", "hits")).groupBy("at").agg(F.sum("hits").alias("hits")).collect():
        acc[r["at"]] = r["hits"]
    res, off = {}, 0
    for f, m in zip(folds, sizes):
        res[f["fold"]] = acc[off : off + m]
        off += m
    return res


def pack(df: DataFrame, keep: Sequence[str], features: Sequence[str], shift: Sequence[float]) -> DataFrame:
    """Keep ``keep`` and pack the features, minus ``shift``, into one array column.

    Shifting by the column means keeps large-valued features (a season number
    near 2000 beside values in [0, 1]) from losing precision in the sums.
    """
    terms = ", ".join(f"CAST({q(c)} AS DOUBLE) - {float(s)!r}D" for c, s in zip(features, shift))
    return df.selectExpr(*[q(c) for c in keep], f"array({terms}) AS {FEATURES}" if terms else f"CAST(array() AS ARRAY<DOUBLE>) AS {FEATURES}")


def column_means(df: DataFrame, features: Sequence[str]) -> list[float]:
    if not features:
        return []
    row = df.selectExpr(*[f"avg(CAST({q(c)} AS DOUBLE)) AS m{i}" for i, c in enumerate(features)]).first()
    return [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
