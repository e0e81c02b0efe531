"""Grouped least squares: one ridge/OLS fit per key (usually per symbol).

The general fit never moves a key's rows into one place. Each input task reduces its
rows to per-key sufficient statistics (row count, feature sums, the Gram matrix
X'X, X'y, y'y) with NumPy, so a key that holds a large share of the rows is
combined inside every task first. Only those small partial matrices are
shuffled by key, and a pandas function sums them and solves the p-by-p system.
Nothing is collected to the Spark driver.

Keys that are known to have few rows, such as one symbol's days, are reduced and
solved in one task instead (:func:`fit_ridge_rows`).

Fits center the data (an unpenalised intercept) and solve in coordinates
standardised by each feature's population deviation, so the minimum-norm
solution of a rank-deficient design is the one on standardised features.
Given statistics of a validation part, the same pass scores every candidate
penalty exactly (the mean squared error is a quadratic form of the statistics)
and keeps the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.session import ship_package

RCOND = 1e-12

def _stack(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in values])


def statistics(x: np.ndarray, y: np.ndarray) -> tuple:
    """Row count, feature sums, target sum, X'X, X'y and y'y: all that a fit of ``y ~ x`` needs."""
    return len(y), x.sum(axis=0), float(y.sum()), x.T @ x, x.T @ y, float(y @ y)


def _reduced(rows: pd.DataFrame, group: list[str], x: str, y: str, inputs=None) -> pd.DataFrame:
    """The :func:`statistics` of every ``group`` among ``rows``; ``inputs`` may turn its ``x`` into the features."""
    out = []
    for gkey, idx in rows.groupby(group, sort=False, dropna=False).indices.items():
        sub = rows.iloc[idx]
        features = _stack(sub[x].values)
        n, sx, sy, xtx, xty, yty = statistics(inputs(features) if inputs else features, sub[y].to_numpy(dtype=float))
        gkey = gkey if isinstance(gkey, tuple) else (gkey,)
        out.append(list(gkey) + [n, sx.tolist(), sy, xtx.ravel().tolist(), xty.tolist(), yty])
    return pd.DataFrame(out, columns=[*group, "n", "sx", "sy", "xtx", "xty", "yty"])


def gram_partials(df: DataFrame, keys: list[str], x: str, y: str, part: str | None = None) -> DataFrame:
    """Per-task sufficient statistics of ``y ~ x`` for every key (and part); ``x`` is an array<double> column."""
    ship_package(df.sparkSession)
    group = keys + ([part] if part else [])
    cols = group + [x, y]
    key_fields = [df.schema[k] for k in group]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("sx", T.ArrayType(T.DoubleType())),
        T.StructField("sy", T.DoubleType()),
        T.StructField("xtx", T.ArrayType(T.DoubleType())),
        T.StructField("xty", T.ArrayType(T.DoubleType())),
        T.StructField("yty", T.DoubleType()),
    ])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not pdf.empty:
                yield _reduced(pdf, group, x, y)

    return df.select(*cols).mapInPandas(partials, schema)


COEF_SCHEMA_FIELDS = [
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("penalty", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("train_mse", T.DoubleType()),
    T.StructField("n_val", T.LongType()),
    T.StructField("val_mse", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def sparse_minimum(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The x that minimises x'ax/2 - b'x + sum(weight * abs(x)), for positive definite ``a``.

    Feature-sign search (Lee et al., "Efficient sparse coding algorithms", 2007): guess
    which x are non-zero and their signs, solve for them, and stop at the first sign
    change on the way that lowers the cost most. Most x end up exactly zero.
    """
    x, tolerance = np.zeros(len(b)), 1e-9 * max(float(np.abs(b).max(initial=0.0)), 1e-300)

    def cost(point):
        return point @ a @ point / 2 - b @ point + weight @ np.abs(point)

    for _ in range(50 * len(b)):
        slope, sign = a @ x - b, np.sign(x)
        if np.all(np.abs(slope + weight * sign)[x != 0] <= tolerance):
            excess = np.where(x == 0, np.abs(slope) - weight, 0.0)
            worst = int(np.argmax(excess))
            if excess[worst] <= tolerance:
                break
            sign[worst] = -np.sign(slope[worst])
        active = np.flatnonzero(sign)
        goal = np.zeros(len(b))
        goal[active] = np.linalg.solve(a[np.ix_(active, active)], (b - weight * sign)[active])
        stops = [goal]
        for k in np.flatnonzero(x * goal < 0):
            stop = x + (goal - x) * (x[k] / (x[k] - goal[k]))
            stop[k] = 0.0
            stops.append(stop)
        best = min(stops, key=cost)
        if cost(best) >= cost(x):  # only rounding is left to gain
            break
        x = best
    return x


def _solve_sparse(m: np.ndarray, v: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Minimise b'mb/2 - v'b + sum(weight * abs(b)); features without a weight are solved for and eliminated."""
    sparse, free = np.flatnonzero(weight), np.flatnonzero(weight == 0)
    inverse = _pseudo_inverse(m[np.ix_(free, free)])
    across = m[np.ix_(sparse, free)]
    rest = m[np.ix_(sparse, sparse)] - across @ inverse @ across.T
    rest = (rest + rest.T) / 2.0 + 1e-10 * np.eye(len(sparse))
    out = np.zeros(len(v))
    out[sparse] = sparse_minimum(rest, v[sparse] - across @ inverse @ v[free], weight[sparse])
    out[free] = inverse @ (v[free] - across.T @ out[sparse])
    return out


def _pseudo_inverse(m: np.ndarray) -> np.ndarray:
    w, vecs = np.linalg.eigh((m + m.T) / 2.0)
    keep = w > RCOND * max(float(w.max(initial=0.0)), 0.0)
    return (vecs[:, keep] / w[keep]) @ vecs[:, keep].T


def solve_centered(n, sx, sy, xtx, xty, yty, penalty: np.ndarray, sparse: np.ndarray | None = None):
    """Ridge with an unpenalised intercept from sufficient statistics.

    Returns (intercept, coef, training mse). ``penalty`` holds one value per
    feature; zeros give the minimum-norm least-squares solution on features
    standardised by their population deviation, infinity leaves a feature out. ``sparse`` adds a weight per
    feature on its coefficient's absolute value, against half the squared error,
    which sets coefficients that explain little to exactly zero.
    """
    p = len(sx)
    mu = sx / n
    ybar = sy / n
    sxx = xtx - n * np.outer(mu, mu)
    sxy = xty - n * mu * ybar
    syy = yty - n * ybar * ybar
    d = np.sqrt(np.clip(np.diag(sxx) / n, 0.0, None))
    live = (d > 1e-12 * max(1.0, float(np.max(np.abs(mu))) if p else 1.0)) & np.isfinite(penalty)
    coef = np.zeros(p)
    if live.any():
        dl = d[live]
        m = sxx[np.ix_(live, live)] / np.outer(dl, dl) / n + np.diag(penalty[live] / dl ** 2 / n)
        v = sxy[live] / dl / n
        scaled = _pseudo_inverse(m) @ v if sparse is None else _solve_sparse(m, v, sparse[live] / dl / n)
        coef[live] = scaled / dl
    intercept = ybar - mu @ coef
    rss = syy - 2.0 * coef @ sxy + coef @ sxx @ coef
    return float(intercept), coef, float(max(rss, 0.0) / n)


def _mse_from_stats(intercept, coef, n, sx, sy, xtx, xty, yty):
    pred_sq = intercept * intercept * n + 2.0 * intercept * (coef @ sx) + coef @ xtx @ coef
    cross = intercept * sy + coef @ xty
    return float(max(yty - 2.0 * cross + pred_sq, 0.0) / n)


def fit_ridge(partials: DataFrame, keys: list[str], penalties=(0.0,), penalty_scale=None,
              part: str | None = None, train_part: str = "train", min_rows: int = 1,
              sparse=None) -> DataFrame:
    """Solve one fit per key from ``gram_partials`` output.

    Each candidate penalty, one number or one per feature, is fitted on the
    ``train_part`` statistics; the first feature's is reported. With a
    ``part`` column, the candidate with the lowest validation error (the other
    part) wins; otherwise the first candidate is used. ``penalty_scale``
    multiplies the penalty per feature (0 leaves a feature unpenalised), and
    ``sparse`` is handed to :func:`solve_centered`.
    """
    ship_package(partials.sparkSession)
    schema = T.StructType([partials.schema[k] for k in keys] + COEF_SCHEMA_FIELDS)
    solve = _solver(keys, penalties, penalty_scale, part, train_part, min_rows, sparse)
    return partials.groupBy(*keys).applyInPandas(solve, schema)


def fit_ridge_rows(rows: DataFrame, keys: list[str], x: str, y: str, inputs=None, penalties=(0.0,),
                   part: str | None = None, train_part: str = "train") -> DataFrame:
    """:func:`fit_ridge` for keys of few rows each, such as one symbol's days: a key is reduced and solved in one task.

    Rows that already lie by key are not shuffled, and neither are their statistics, which for wide
    features outweigh the rows. ``inputs`` turns a key's ``x``, one row each, into its features.
    """
    ship_package(rows.sparkSession)
    group = keys + ([part] if part else [])
    schema = T.StructType([rows.schema[k] for k in keys] + COEF_SCHEMA_FIELDS)
    solve = _solver(keys, penalties, part=part, train_part=train_part)
    return rows.select(*group, x, y).groupBy(*keys).applyInPandas(
        lambda pdf: solve(_reduced(pdf, group, x, y, inputs)), schema)


def _solver(keys: list[str], penalties, penalty_scale=None, part: str | None = None, train_part: str = "train",
            min_rows: int = 1, sparse=None):
    """The function that solves one key's fit from its statistics; see :func:`fit_ridge`."""
    names = keys + [f.name for f in COEF_SCHEMA_FIELDS]
    scale_vec = None if penalty_scale is None else np.asarray(penalty_scale, dtype=float)
    sparse_vec = None if sparse is None else np.asarray(sparse, dtype=float)
    grid = [np.asarray(p, dtype=float) for p in penalties]

    def summed(rows: pd.DataFrame):
        n = int(rows["n"].sum())
        sx = np.sum(np.stack(rows["sx"].values), axis=0)
        p = len(sx)
        return (n, sx, float(rows["sy"].sum()),
                np.sum(np.stack(rows["xtx"].values), axis=0).reshape(p, p),
                np.sum(np.stack(rows["xty"].values), axis=0), float(rows["yty"].sum()))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = [pdf[k].iloc[0] for k in keys]
        train = pdf if part is None else pdf[pdf[part] == train_part]
        val = None if part is None else pdf[pdf[part] != train_part]
        if train.empty or int(train["n"].sum()) < min_rows:
            n_tr = int(train["n"].sum()) if not train.empty else 0
            return pd.DataFrame([key_vals + [None, None, None, n_tr, None, None, None, "too_short"]],
                                columns=names)
        stats = summed(train)
        vstats = summed(val) if val is not None and not val.empty else None
        best = None
        try:
            for lam in grid:
                pen = lam * (np.ones(len(stats[1])) if scale_vec is None else scale_vec)
                a, c, mse = solve_centered(*stats, pen, sparse_vec)
                vmse = _mse_from_stats(a, c, *vstats) if vstats else None
                score = vmse if vmse is not None else 0.0
                if best is None or score < best[0]:
                    best = (score, lam, a, c, mse, vmse)
        except np.linalg.LinAlgError:
            return pd.DataFrame([key_vals + [None, None, None, stats[0], None, None, None, "failed"]],
                                columns=names)
        _, lam, a, c, mse, vmse = best
        n_val = vstats[0] if vstats else 0
        return pd.DataFrame([key_vals + [a, c.tolist(), float(lam.flat[0]), stats[0], mse, n_val, vmse, "ok"]],
                            columns=names)

    return solve


def linear_predict(rows: DataFrame, coefs: DataFrame, keys: list[str], x: str) -> DataFrame:
    """Attach ``prediction`` = intercept + x . coef, computed JVM-side."""
    joined = rows.join(coefs.where(F.col("status") == "ok").select(*keys, "intercept", "coef"), keys)
    dot = F.aggregate(F.zip_with(F.col(x), F.col("coef"), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    return joined.withColumn("prediction", F.col("intercept") + dot).drop("intercept", "coef")
