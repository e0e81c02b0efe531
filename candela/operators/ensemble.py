"""The weighted ensemble: linear, forest and kernel members, fitted per symbol.

Inputs are ``select_features`` rows split in time (the latest fifth of each
symbol held out); symbols with fewer than 50 rows are skipped. Features (and,
for the forest and kernel members, the target) are standardised per symbol from
training rows by window aggregates, so no shuffle beyond the symbol
partitioning is needed to prepare them.

* linear - ordinary least squares with an intercept, per symbol (grouped least squares).
* kernel - RBF-kernel ridge regression approximated by seeded random Fourier
  features (Rahimi and Recht, 2007), per symbol, gamma = 1 / features, penalty 1.
* forest - one MLlib random forest of 100 trees pooled over symbols, trained
  only on rows dated before the earliest held-out date of any symbol.

Users add their own members through ``custom_members``: any object with
``fit(X, y)`` and ``predict(X)`` is fitted per symbol inside
``applyInPandas``, and any MLlib ``Estimator`` is fitted pooled.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import blend, lstsq
from candela.session import ship_package
from candela.operators.features import ENSEMBLE_FEATURES, ensemble_features, with_split

KERNEL_FEATURES = 8192
KERNEL_PENALTY = 1.0
KERNEL_SEED = 7
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_DEPTH = 10
MEMBERS = ("linear", "forest", "kernel")


def prepare(selected: DataFrame, features: list[str] = ENSEMBLE_FEATURES) -> DataFrame:
    """Split rows in time and standardise features and target per symbol.

    Adds ``is_test``, ``enough``, ``x`` (standardised features), ``y_z``
    (standardised target) and the per-symbol scaler ``x_mean``, ``x_sd``,
    ``y_mean``, ``y_sd`` (population deviation; zero replaced by one).
    """
    df = with_split(selected)
    sym = Window.partitionBy("symbol")
    cols = {}
    for c in features + ["target"]:
        train = F.when(~F.col("is_test"), F.col(c).cast("double"))
        cols[f"_m_{c}"] = F.avg(train).over(sym)
        sd = F.stddev_pop(train).over(sym)
        cols[f"_s_{c}"] = F.when(sd > 0, sd).otherwise(F.lit(1.0))
    df = df.withColumns(cols)
    z = [(F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}") for c in features]
    return df.select(
        "symbol", "date", "target", "is_test", "enough",
        F.array(*z).alias("x"),
        ((F.col("target") - F.col("_m_target")) / F.col("_s_target")).alias("y_z"),
        F.array(*[F.col(f"_m_{c}") for c in features]).alias("x_mean"),
        F.array(*[F.col(f"_s_{c}") for c in features]).alias("x_sd"),
        F.col("_m_target").alias("y_mean"), F.col("_s_target").alias("y_sd"),
    )


def fit_linear(prepared: DataFrame) -> DataFrame:
    """Per-symbol OLS coefficients on the standardised features (training rows)."""
    rows = prepared.where(F.col("enough") & ~F.col("is_test"))
    parts = lstsq.gram_partials(rows, ["symbol"], "x", "target")
    return lstsq.fit_ridge(parts, ["symbol"], penalties=(0.0,))


def predict_linear(prepared: DataFrame, coefs: DataFrame) -> DataFrame:
    out = lstsq.linear_predict(prepared.where(F.col("enough")), coefs, ["symbol"], "x")
    return out.select("symbol", "date", "prediction", "target", "is_test")


class RandomFourierFeatures:
    """A seeded random feature map whose inner products approximate the RBF kernel.

    phi(z) = sqrt(2 / D) (cos(z W), sin(z W)) with W ~ N(0, 2 gamma), so that
    E[phi(a) . phi(b)] = exp(-gamma |a - b|^2). Directions are drawn in orthogonal
    groups, which brings the inner products closer to the kernel.
    """

    def __init__(self, n_inputs: int, n_features: int = KERNEL_FEATURES, gamma: float | None = None,
                 seed: int = KERNEL_SEED):
        self.gamma = 1.0 / n_inputs if gamma is None else gamma
        rng, half = np.random.default_rng(seed), n_features // 2
        groups = [np.linalg.qr(rng.normal(size=(n_inputs, n_inputs)))[0] for _ in range(-(-half // n_inputs))]
        lengths = np.linalg.norm(rng.normal(size=(n_inputs, half)), axis=0)
        self.w = np.sqrt(2.0 * self.gamma) * np.concatenate(groups, axis=1)[:, :half] * lengths
        self.scale = np.sqrt(1.0 / half)

    def __call__(self, xs: np.ndarray) -> np.ndarray:
        return np.concatenate([block for _, block in self.blocks(xs)], axis=1)

    def blocks(self, xs: np.ndarray, directions: int = 256):
        """The features of ``xs`` a few at a time, in its precision, each part with the slice of coefficients it belongs to."""
        w, scale = self.w.astype(xs.dtype, copy=False), xs.dtype.type(self.scale)
        for begin in range(0, w.shape[1], directions):
            angles = xs @ w[:, begin:begin + directions]
            at = slice(2 * begin, 2 * begin + 2 * angles.shape[1])
            yield at, scale * np.concatenate([np.cos(angles), np.sin(angles)], axis=1)

    def combine(self, xs: np.ndarray, coef: np.ndarray) -> np.ndarray:
        """The features of ``xs`` weighted by ``coef``."""
        return sum(block @ coef[at] for at, block in self.blocks(xs))


def fit_kernel(prepared: DataFrame, n_features: int = KERNEL_FEATURES, penalty: float = KERNEL_PENALTY,
               seed: int = KERNEL_SEED) -> DataFrame:
    """Per-symbol ridge on random Fourier features of the standardised inputs.

    Solved in the space of a symbol's daily training rows, which are fewer than the
    features: more features make the kernel more exact without enlarging a shuffle. The
    rows' kernel matrix is added up over blocks of features, which are never held all at once.
    Features are computed in single precision, whose rounding is far below the error of the
    random features themselves; the system is solved in double precision.
    """
    ship_package(prepared.sparkSession)
    rff = RandomFourierFeatures(len(ENSEMBLE_FEATURES), n_features, seed=seed)
    rows = prepared.where(F.col("enough") & ~F.col("is_test")).select("symbol", "x", "y_z")
    schema = T.StructType([rows.schema["symbol"]] + lstsq.COEF_SCHEMA_FIELDS)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        xs, y = np.stack(pdf["x"].to_numpy()).astype(np.float32), pdf["y_z"].to_numpy(dtype=float)
        kernel = sum(block @ block.T for _, block in rff.blocks(xs)).astype(float)
        dual = np.linalg.solve(kernel + penalty * np.eye(len(y)), y)
        coef = np.concatenate([block.T @ dual.astype(np.float32) for _, block in rff.blocks(xs)])
        mse = float(np.mean((kernel @ dual - y) ** 2))
        return pd.DataFrame([[pdf["symbol"].iloc[0], 0.0, coef.tolist(), penalty, len(y), mse, 0, None, "ok"]],
                            columns=schema.fieldNames())

    return rows.groupBy("symbol").applyInPandas(solve, schema)


def score_kernel(rows: DataFrame, coefs: DataFrame, n_features: int = KERNEL_FEATURES,
                 seed: int = KERNEL_SEED) -> DataFrame:
    """``rows`` (symbol, x, y_mean, y_sd and others) with the kernel member's ``prediction``, without ``x``.

    Rows meet their symbol's coefficients as groups, so the coefficients travel once per symbol.
    """
    ship_package(rows.sparkSession)
    rff = RandomFourierFeatures(len(ENSEMBLE_FEATURES), n_features, seed=seed)
    schema = T.StructType([f for f in rows.schema if f.name != "x"] + [T.StructField("prediction", T.DoubleType())])

    def score(part: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if part.empty or fitted.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        scaled = rff.combine(np.stack(part["x"].to_numpy()), np.asarray(fitted["coef"].iloc[0]))
        return part.assign(prediction=scaled * part["y_sd"] + part["y_mean"])[schema.fieldNames()]

    return rows.groupBy("symbol").cogroup(coefs.select("symbol", "coef").groupBy("symbol")).applyInPandas(score, schema)


def predict_kernel(prepared: DataFrame, coefs: DataFrame) -> DataFrame:
    rows = prepared.where(F.col("enough")).select("symbol", "date", "x", "target", "is_test", "y_mean", "y_sd")
    return score_kernel(rows, coefs.where(F.col("status") == "ok")).select(
        "symbol", "date", "prediction", "target", "is_test")


def forest_training_rows(prepared: DataFrame) -> DataFrame:
    """Training rows of all symbols dated before the earliest held-out date."""
    eligible = prepared.where(F.col("enough"))
    cut = eligible.where(F.col("is_test")).agg(F.min("date").alias("_cut")).first()["_cut"]
    train = eligible.where(~F.col("is_test"))
    return train if cut is None else train.where(F.col("date") < F.lit(cut))


def forest_tasks(rows: int) -> int:
    """Tasks that train a forest on so many rows: 10,000 rows each, beyond 32 tasks up to 500,000 rows each."""
    return max(min(-(-rows // 10_000), 32), rows // 500_000)


def fit_forest(prepared: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED,
               depth: int = FOREST_DEPTH):
    """One MLlib random forest pooled over symbols on standardised features and target.

    ``None`` when no symbol has enough rows to train on. Every task sums up statistics of
    all open tree nodes, so tasks are few and large. Their number follows the rows, and each
    draws its samples from sorted rows, so the forest does not depend on the cluster.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import RandomForestRegressor

    rows = forest_training_rows(prepared)
    tasks = forest_tasks(rows.count())
    if not tasks:
        return None
    train = rows.repartition(tasks, "symbol").sortWithinPartitions("symbol", "date").select(
        array_to_vector("x").alias("features"), F.col("y_z").alias("label"))
    rf = RandomForestRegressor(numTrees=trees, seed=seed, maxDepth=depth, featureSubsetStrategy="onethird",
                               subsamplingRate=1.0, bootstrap=True)
    return rf.fit(train)


def predict_forest(prepared: DataFrame, model) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    if model is None:
        return prepared.select("symbol", "date", F.lit(None).cast("double").alias("prediction"), "target", "is_test").limit(0)
    rows = prepared.where(F.col("enough")).withColumn("features", array_to_vector("x"))
    scored = model.transform(rows)
    return scored.select("symbol", "date",
                         (F.col("prediction") * F.col("y_sd") + F.col("y_mean")).alias("prediction"),
                         "target", "is_test")


def feature_importance(model, features: list[str] = ENSEMBLE_FEATURES) -> list[tuple[str, float]]:
    """The forest's impurity importances as (feature, importance) pairs."""
    if model is None:
        return []
    imp = model.featureImportances.toArray()
    return [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(features)]


def fit_members(prepared: DataFrame, members=MEMBERS, folder: str | None = None) -> dict:
    """Fit the built-in members; with ``folder``, store them there and keep what was stored.

    Returns ``{"linear": coefficients, "kernel": coefficients, "forest": model}``
    for the members asked for. Stored coefficient tables are read back, so
    scoring them does not repeat the fit, and ``folder/params`` plus
    ``folder/forest`` form a model table that ``predict_from_store`` reloads.
    """
    from candela.sources.store import save_table

    fitted = {}
    if "linear" in members:
        fitted["linear"] = fit_linear(prepared)
    if "kernel" in members:
        fitted["kernel"] = fit_kernel(prepared)
    if folder is not None:
        fitted = {name: save_table(coefs, f"{folder}/fits/{name}") for name, coefs in fitted.items()}
    if "forest" in members:
        try:
            fitted["forest"] = fit_forest(prepared)
        except PySparkException as error:  # reported per symbol as failed; the other members stand
            warnings.warn(f"the pooled forest could not be fitted: {error}")
            fitted["forest"] = None
    if folder is not None and set(MEMBERS) <= set(fitted):
        store_members(prepared, fitted["linear"], fitted["kernel"], fitted["forest"], folder)
    return fitted


def member_predictions(prepared: DataFrame, members=MEMBERS, custom: dict | None = None,
                       fitted: dict | None = None) -> DataFrame:
    """Long table ``symbol, date, model, prediction, actual, is_test`` of every member.

    Members already in ``fitted`` (see ``fit_members``) are scored as they are;
    the others are fitted here.
    """
    fitted = dict(fitted or {})
    for name in members:
        if name not in fitted:
            fitted.update(fit_members(prepared, (name,)))
    parts = []
    if "linear" in members:
        lin = predict_linear(prepared, fitted["linear"])
        parts.append(lin.withColumn("model", F.lit("linear")))
    if "kernel" in members:
        ker = predict_kernel(prepared, fitted["kernel"])
        parts.append(ker.withColumn("model", F.lit("kernel")))
    if "forest" in members:
        fo = predict_forest(prepared, fitted["forest"])
        parts.append(fo.withColumn("model", F.lit("forest")))
    for name, est in (custom or {}).items():
        parts.append(custom_member_predictions(prepared, name, est))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("symbol", "date", "model", "prediction", F.col("target").alias("actual"), "is_test")


def train_report(prepared: DataFrame, predictions: DataFrame, members) -> DataFrame:
    """Status and held-out metrics per (symbol, model).

    'too_short' for symbols below the training minimum, 'failed' when a member
    produced no held-out prediction for an eligible symbol, else 'ok'.
    """
    symbols = prepared.groupBy("symbol").agg(F.max(F.col("enough").cast("int")).alias("_ok"))
    grid = symbols.withColumn("model", F.explode(F.array(*[F.lit(m) for m in members])))
    metrics = blend.regression_metrics(predictions.where(F.col("is_test")))
    out = grid.join(metrics, ["symbol", "model"], "left")
    status = (F.when(F.col("_ok") == 0, F.lit("too_short"))
              .when(F.col("rows").isNull(), F.lit("failed")).otherwise(F.lit("ok")))
    return out.select("symbol", "model", status.alias("status"), "mse", "mae", "rmse", "r2", "accuracy")


def last_bar_inputs(bars: DataFrame, prepared: DataFrame, features: list[str] = ENSEMBLE_FEATURES) -> DataFrame:
    """Each eligible symbol's last bar as member input, like a row of ``prepared`` without a target.

    The bar is standardised with the symbol's training scaler. Symbols whose last bar
    lacks a feature are left out.
    """
    last = ensemble_features(bars, features).withColumn("_end", F.max("date").over(Window.partitionBy("symbol")))
    last = last.where(F.col("date") == F.col("_end")).withColumn("target", F.lit(None).cast("double"))
    return member_inputs(last, prepared, features)


def member_inputs(rows: DataFrame, prepared: DataFrame, features: list[str] = ENSEMBLE_FEATURES) -> DataFrame:
    """Rows of symbol, date, features and target as input for members fitted on ``prepared``.

    Standardised with each symbol's training scaler. Rows that lack a feature, and those
    of symbols too short to train on, are left out.
    """
    scaler = prepared.where(F.col("enough")).groupBy("symbol").agg(
        *[F.first(c).alias(c) for c in ("x_mean", "x_sd", "y_mean", "y_sd")])
    raw = F.array(*[F.col(c).cast("double") for c in features])
    scaled = F.zip_with(F.zip_with(raw, "x_mean", lambda a, m: a - m), "x_sd", lambda d, s: d / s)
    return rows.dropna(subset=features).join(scaler, "symbol").select(
        "symbol", "date", "target", F.lit(True).alias("is_test"),
        F.lit(True).alias("enough"), scaled.alias("x"), "y_mean", "y_sd")


def fitted_next_price(bars: DataFrame, prepared: DataFrame, fitted: dict,
                      keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table) -> DataFrame:
    """The next close of every symbol, blended from the fitted members by their held-out R2.

    Members predict from the symbol's last bar. One row per symbol with at least one
    working member: each member's prediction, the weights, and the blend reported as
    :func:`blend.next_price_report` does. ``keep`` may store the weights and the members'
    predictions, each of which is read several times.
    """
    held_out = member_predictions(prepared.where("is_test"), fitted=fitted)
    weights = keep(blend.ensemble_weights(blend.regression_metrics(held_out)), "weights")
    ahead = keep(member_predictions(last_bar_inputs(bars, prepared), fitted=fitted), "ahead")
    by_member = ahead.groupBy("symbol").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in ("linear", "forest", "kernel")])
    by_symbol = weights.groupBy("symbol").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("model", "weight")))).alias("weights"))
    current = bars.groupBy("symbol").agg(F.max_by("close", "date").alias("current_price"))
    report = blend.next_price_report(blend.blend(ahead, weights), current, blend.ensemble_confidence(weights))
    return report.join(by_member, "symbol").join(by_symbol, "symbol").select(
        "symbol", "date", "current_price", "linear", "forest", "kernel", "weights", "predicted_price", "change",
        "change_pct", "direction", "confidence")


def custom_member_predictions(prepared: DataFrame, name: str, estimator) -> DataFrame:
    """Predictions of a user-supplied member on every eligible row.

    An MLlib ``Estimator`` is fitted once on the pooled training rows (features
    in ``features``, label in ``label``). Any other object is cloned per symbol
    and must offer ``fit(X, y)`` and ``predict(X)`` on NumPy arrays; it is run
    with ``applyInPandas`` on the symbol's prepared rows.
    """
    try:
        from pyspark.ml import Estimator
    except ImportError:
        Estimator = ()
    rows = prepared.where(F.col("enough"))
    if isinstance(estimator, Estimator):
        from pyspark.ml.functions import array_to_vector

        train = forest_training_rows(prepared).select(array_to_vector("x").alias("features"),
                                                      F.col("y_z").alias("label"))
        model = estimator.fit(train)
        scored = model.transform(rows.withColumn("features", array_to_vector("x")))
        out = scored.select("symbol", "date", (F.col("prediction") * F.col("y_sd") + F.col("y_mean"))
                            .alias("prediction"), "target", "is_test")
        return out.withColumn("model", F.lit(name))

    import copy

    ship_package(prepared.sparkSession)
    schema = T.StructType([rows.schema["symbol"], rows.schema["date"],
                           T.StructField("prediction", T.DoubleType()), rows.schema["target"],
                           rows.schema["is_test"]])

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = np.stack([np.asarray(v, dtype=float) for v in pdf["x"].values])
        train = ~pdf["is_test"].to_numpy()
        est = copy.deepcopy(estimator)
        try:
            est.fit(xs[train], pdf["target"].to_numpy(dtype=float)[train])
            pred = np.asarray(est.predict(xs), dtype=float)
        except Exception:
            pred = np.full(len(pdf), np.nan)
        return pd.DataFrame({"symbol": pdf["symbol"], "date": pdf["date"], "prediction": pred,
                             "target": pdf["target"], "is_test": pdf["is_test"]})

    out = rows.select("symbol", "date", "x", "target", "is_test").groupBy("symbol").applyInPandas(per_symbol, schema)
    out = out.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
    return out.withColumn("model", F.lit(name))


class LeastSquaresMember:
    """A minimal per-symbol member: NumPy least squares with an intercept."""

    def fit(self, xs: np.ndarray, ys: np.ndarray):
        design = np.column_stack([np.ones(len(xs)), xs])
        self.beta, *_ = np.linalg.lstsq(design, ys, rcond=None)
        return self

    def predict(self, xs: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(xs)), xs]) @ self.beta


def store_members(prepared: DataFrame, linear_coefs: DataFrame, kernel_coefs: DataFrame, forest,
                  path: str, n_features: int = KERNEL_FEATURES, seed: int = KERNEL_SEED) -> None:
    """Write fitted members with their per-symbol scalers under ``path``.

    ``path/params`` holds one row per (symbol, model) with intercept,
    coefficients, feature and target scalers (and the random-feature seed and
    size for the kernel member); ``path/forest`` holds the MLlib forest.
    """
    scalers = prepared.groupBy("symbol").agg(
        F.first("x_mean").alias("x_mean"), F.first("x_sd").alias("x_sd"),
        F.first("y_mean").alias("y_mean"), F.first("y_sd").alias("y_sd"))
    lin = linear_coefs.where(F.col("status") == "ok").select(
        "symbol", F.lit("linear").alias("model"), "intercept", "coef")
    ker = kernel_coefs.where(F.col("status") == "ok").select(
        "symbol", F.lit("kernel").alias("model"), "intercept", "coef")
    params = lin.unionByName(ker).join(scalers, "symbol").withColumns({
        "rff_seed": F.lit(seed), "rff_features": F.lit(n_features)})
    params.write.mode("overwrite").parquet(f"{path}/params")
    if forest is not None:
        forest.write().overwrite().save(f"{path}/forest")


def predict_from_store(spark, selected: DataFrame, path: str, features: list[str] = ENSEMBLE_FEATURES) -> DataFrame:
    """Held-out predictions of stored members, using only what was stored.

    Raw feature rows are split in time again and standardised with the stored
    scalers before the stored coefficients (or forest) are applied.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import RandomForestRegressionModel

    params = spark.read.parquet(f"{path}/params")
    rows = with_split(selected).where(F.col("is_test") & F.col("enough"))
    raw = F.array(*[F.col(c).cast("double") for c in features])
    rows = rows.select("symbol", "date", raw.alias("_raw"))
    scaler = params.groupBy("symbol").agg(F.first("x_mean").alias("x_mean"), F.first("x_sd").alias("x_sd"),
                                          F.first("y_mean").alias("y_mean"), F.first("y_sd").alias("y_sd"))
    scaled = rows.join(scaler, "symbol").withColumn(
        "x", F.zip_with(F.zip_with("_raw", "x_mean", lambda a, m: a - m), "x_sd", lambda d, s: d / s))
    lin = lstsq.linear_predict(scaled, params.where(F.col("model") == "linear").withColumn("status", F.lit("ok")),
                               ["symbol"], "x").select("symbol", "date", F.lit("linear").alias("model"),
                                                       "prediction")
    kpar = params.where(F.col("model") == "kernel")
    first = kpar.select("rff_seed", "rff_features").first()
    parts = [lin]
    if first is not None:
        ker = score_kernel(scaled.select("symbol", "date", "x", "y_mean", "y_sd"), kpar,
                           int(first["rff_features"]), int(first["rff_seed"]))
        parts.append(ker.select("symbol", "date", F.lit("kernel").alias("model"), "prediction"))
    if params.isEmpty():  # no symbol had enough rows, so no forest was stored either
        return lin
    forest = RandomForestRegressionModel.load(f"{path}/forest")
    fo = forest.transform(scaled.withColumn("features", array_to_vector("x")))
    parts.append(fo.select("symbol", "date", F.lit("forest").alias("model"),
                           (F.col("prediction") * F.col("y_sd") + F.col("y_mean")).alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
