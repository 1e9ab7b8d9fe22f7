"""Price forecasting: lagged features, a temporal split, standardisation,
MLlib regressions and tree ensembles, and error metrics.

Feature engineering runs as per-symbol windows (series are bounded by the
calendar); model fitting uses MLlib's distributed estimators. Only fitted
parameters and one-row metric summaries are small enough to meet on the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finspark.operators.market import close_series, series_window

LAG_SOURCES = ("open", "high", "low", "close", "volume")
N_LAGS = 5


def lag_feature_names(n_lags: int = N_LAGS) -> list[str]:
    return [f"{c}_lag_{k}" for c in LAG_SOURCES for k in range(1, n_lags + 1)]


def lag_features(bars: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Target close plus ``f_lag_k`` for each price and volume column, computed in
    one ``select`` over the symbol series; rows with any NULL lag drop."""
    s = close_series(bars, extra=("open", "high", "low", "volume"))
    lags = [F.lag(c, k).over(series_window()).alias(f"{c}_lag_{k}") for c in LAG_SOURCES for k in range(1, n_lags + 1)]
    out = s.select("symbol", "bar_date", "close", *lags)
    return out.na.drop(subset=["close", *lag_feature_names(n_lags)])


def temporal_split(features: DataFrame, test_size: float = 0.2) -> DataFrame:
    """``train`` for each symbol's first floor(n * (1 - test_size)) rows, else ``test``."""
    w = Window.partitionBy("symbol").orderBy("bar_date")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    cut = F.floor(n * F.lit(1.0 - test_size))
    return features.withColumn(
        "split", F.when(F.row_number().over(w) <= cut, F.lit("train")).otherwise(F.lit("test")))


def train_statistics(split: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population sd of each feature over train rows, one row per feature,
    from one aggregation over the feature columns."""
    train = split.filter(F.col("split") == "train")
    row = train.agg(F.array(*(F.struct(F.lit(f).alias("feature"), F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd")) for f in features)).alias("s"))
    return row.select(F.inline("s"))


def _z(value, mean, sd):
    return F.when(sd == 0, value - mean).otherwise((value - mean) / sd)


def standardize_long(split: DataFrame, features: list[str]) -> DataFrame:
    """One row per (row, feature) with z from the train statistics; test rows too.

    The statistics table has one row per feature, a bound that does not grow
    with the data, so the join to it can be broadcast.
    """
    stats = train_statistics(split, features)
    long = split.select("symbol", "bar_date", "split", F.explode(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    )).alias("kv")).select("symbol", "bar_date", "split", "kv.*")
    joined = long.join(F.broadcast(stats), "feature")
    return joined.select("symbol", "bar_date", "split", "feature",
                         _z(F.col("value"), F.col("mean"), F.col("sd")).alias("z"))


def standardize_wide(split: DataFrame, features: list[str]) -> DataFrame:
    """The same z values as columns named after the features, for model fitting.

    The per-feature statistics (two numbers per feature) are fetched once and
    written into the projection as literals.
    """
    stats = {r["feature"]: (r["mean"], r["sd"]) for r in train_statistics(split, features).collect()}
    zs = [_z(F.col(f).cast("double"), F.lit(stats[f][0]), F.lit(stats[f][1])).alias(f) for f in features]
    return split.select("symbol", "bar_date", "split", "close", *zs)


# ------------------------------------------------------------------ metrics

def regression_summary(pred: DataFrame, label: str = "close", prediction: str = "prediction",
                       keys: list[str] | None = None, digits: int | None = None) -> DataFrame:
    """n, mse, rmse, mae and r2 = 1 - SSres / SStot (0 when SStot = 0), in one pass."""
    y, p = F.col(label), F.col(prediction)
    grouped = pred.groupBy(*(keys or []))
    agg = grouped.agg(F.count(F.lit(1)).alias("n"), F.avg((y - p) * (y - p)).alias("mse"),
                      F.avg(F.abs(y - p)).alias("mae"), F.sum((y - p) * (y - p)).alias("__ssr"),
                      (F.var_pop(y) * F.count(F.lit(1))).alias("__sst"))
    r2 = F.when(F.col("__sst") > 0, F.lit(1.0) - F.col("__ssr") / F.col("__sst")).otherwise(F.lit(0.0))
    cols = [*(keys or []), "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2")]
    out = agg.select(*cols)
    if digits is not None:
        out = out.select(*[F.round(c, digits).alias(c) if c in ("mse", "rmse", "mae", "r2") else F.col(c)
                           for c in out.columns])
    return out


def naive_forecast_pairs(bars: DataFrame) -> DataFrame:
    """(actual = close, predicted = previous close) for every bar after the first."""
    s = close_series(bars)
    return (s.select("symbol", "bar_date", F.col("close").alias("actual"),
                     F.lag("close").over(series_window()).alias("predicted"))
            .filter(F.col("predicted").isNotNull()))


def naive_regression_metrics(bars: DataFrame) -> DataFrame:
    m = regression_summary(naive_forecast_pairs(bars), "actual", "predicted", keys=["symbol"])
    return m.select("symbol", F.col("n").alias("n_pairs"), "mse", "rmse", "mae", "r2")


def directional_accuracy(pairs: DataFrame, key: str, order: str, actual: str, predicted: str) -> DataFrame:
    """Share of consecutive steps where actual and predicted move with the same sign."""
    w = Window.partitionBy(key).orderBy(order)
    da = F.signum(F.col(actual) - F.lag(actual).over(w))
    dp = F.signum(F.col(predicted) - F.lag(predicted).over(w))
    steps = pairs.select(key, (da == dp).alias("same"), da.isNotNull().alias("has"))
    return steps.groupBy(key).agg(
        F.avg(F.when(F.col("has"), F.col("same").cast("double"))).alias("directional_accuracy"))


def forecast_evaluation(bars: DataFrame) -> DataFrame:
    pairs = naive_forecast_pairs(bars)
    m = regression_summary(pairs, "actual", "predicted", keys=["symbol"])
    d = directional_accuracy(pairs, "symbol", "bar_date", "actual", "predicted")
    j = m.join(d, "symbol")
    return j.select("symbol", F.col("n").alias("n_pairs"),
                    *[F.round(c, 4).alias(c) for c in ("mse", "rmse", "mae", "r2", "directional_accuracy")])


# ------------------------------------------------------------------ models

def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def fit_least_squares(train: DataFrame, features: list[str], label: str = "close",
                      reg_param: float = 0.0, elastic_net: float = 0.0, solver: str = "normal",
                      max_iter: int = 100, tol: float = 1e-6) -> PipelineModel:
    """A fitted ``Pipeline`` of feature assembly and MLlib linear regression with
    an unpenalised intercept and no internal feature standardisation, so the
    penalty applies to the given features."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg_param, elasticNetParam=elastic_net, standardization=False,
                          fitIntercept=True, solver=solver, maxIter=max_iter, tol=tol)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, lr]).fit(train)


def model_stage(model):
    """The estimator stage of a fitted pipeline (the model itself otherwise)."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def fit_ridge(train: DataFrame, features: list[str], alpha: float = 1.0, label: str = "close"):
    """Minimise sum (y - b - x.w)^2 + alpha * |w|^2.

    MLlib minimises (1 / 2n) sum (...)^2 + lambda / 2 * |w|^2 on a label it
    scales by its sample sd, so lambda = alpha * sd(y) / n.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(label).alias("sd")).first()
    lam = alpha * float(stats["sd"] or 0.0) / float(stats["n"])
    return fit_least_squares(train, features, label, reg_param=lam, elastic_net=0.0, solver="normal")


class SparseLinearModel(NamedTuple):
    """A linear model given by its coefficients; scores rows like a fitted MLlib model."""
    features: list[str]
    coefficients: DenseVector
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        terms = (F.col(f) * float(c) for f, c in zip(self.features, self.coefficients.toArray()) if c)
        return rows.withColumn("prediction", sum(terms, F.lit(self.intercept)))


def second_moments(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """Mean products of all pairs of ``columns`` and a leading column of ones. Tasks
    send one row for each pair, however many rows they read."""
    width = len(columns) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch.to_numpy(dtype=float)])
            total += x.T @ x
        yield pd.DataFrame({"place": np.arange(width * width), "value": total.ravel()})

    sums = rows.select(*columns).mapInPandas(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    found = np.array([r["value"] for r in sums.collect()]).reshape(width, width)
    return found / max(found[0, 0], 1)


def lasso_minimum(gram: np.ndarray, cross: np.ndarray, alpha: float, rounds: int = 10_000) -> np.ndarray:
    """The w that minimises w.gram.w / 2 - cross.w + alpha * |w|_1. Coordinate descent
    finds the signs of w; with right signs the minimum is the solution of a linear system.
    With wrong ones, w moves towards that solution until a coefficient becomes 0."""
    w = np.zeros(len(cross))
    for _ in range(rounds):
        for j in np.flatnonzero(np.diag(gram) > 0):
            pull = cross[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - alpha, 0.0) / gram[j, j]
        on, exact = w != 0, np.zeros(len(w))
        exact[on] = np.linalg.lstsq(gram[np.ix_(on, on)], cross[on] - alpha * np.sign(w[on]), rcond=None)[0]
        if (np.sign(exact) == np.sign(w)).all() and (np.abs(cross - gram @ exact)[~on] <= alpha * (1 + 1e-9)).all():
            return exact
        turned = np.flatnonzero(np.sign(exact) != np.sign(w))
        share = w[turned] / (w[turned] - exact[turned])
        w += min(share, default=1.0) * (exact - w)
        if len(turned):
            w[turned[np.argmin(share)]] = 0.0
    return w


def fit_lasso(train: DataFrame, features: list[str], alpha: float = 0.01, label: str = "close") -> SparseLinearModel:
    """Minimise (1 / 2n) sum (y - b - x.w)^2 + alpha * |w|_1.

    One pass over the rows gives the products of all pairs of features, whose size
    doesn't depend on the rows; the minimum is found from them exactly. Lags of one
    series are so alike that a general-purpose optimiser stops far from it."""
    moments = second_moments(train, [*features, label])
    mean = moments[0, 1:]
    centred = moments[1:, 1:] - np.outer(mean, mean)
    w = lasso_minimum(centred[:-1, :-1], centred[:-1, -1], alpha)
    return SparseLinearModel(list(features), DenseVector(w), float(mean[-1] - mean[:-1] @ w))


def tree_memory_mb(spark) -> int:
    """Per-task histogram budget for tree learning, sized from the JVM heap.

    MLlib aggregates split statistics for a group of nodes in every task at
    once, up to ``maxMemoryInMB`` each; with several concurrent tasks in one
    JVM the default (256 MB) can exceed a small heap. A quarter of the heap is
    shared among the concurrent tasks, between 16 and 256 MB each.
    """
    heap_mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2 ** 20
    tasks = max(1, spark.sparkContext.defaultParallelism) if spark.sparkContext.master.startswith("local") else \
        max(1, int(spark.conf.get("spark.executor.cores", "1")))
    return int(min(256, max(16, heap_mb * 0.25 / tasks)))


def tree_rows(train: DataFrame, features: list[str]) -> DataFrame:
    """Assembled rows in as many partitions as tasks run at once. For each node of each
    tree, every partition sends its own table of split statistics, so further ones
    would only add to what is shuffled, and tasks to each of the many short jobs."""
    return assemble(train, features).coalesce(train.sparkSession.sparkContext.defaultParallelism)


def fit_random_forest(train: DataFrame, features: list[str], label: str = "close", num_trees: int = 100,
                      max_depth: int = 10, seed: int = 42):
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                               featureSubsetStrategy="all", seed=seed,
                               maxMemoryInMB=tree_memory_mb(train.sparkSession))
    return rf.fit(tree_rows(train, features))


def fit_boosted_trees(train: DataFrame, features: list[str], label: str = "close", rounds: int = 100,
                      step: float = 0.1, max_depth: int = 5, seed: int = 42):
    gbt = GBTRegressor(featuresCol="features", labelCol=label, maxIter=rounds, stepSize=step, maxDepth=max_depth,
                       lossType="squared", seed=seed, maxMemoryInMB=tree_memory_mb(train.sparkSession))
    return gbt.fit(tree_rows(train, features))


def predict(model, df: DataFrame, features: list[str]) -> DataFrame:
    """Score rows with a fitted model or pipeline; fails when no model is given."""
    if model is None:
        raise ValueError("no fitted model was supplied")
    if isinstance(model, PipelineModel):
        return model.transform(df).drop("features")
    return model.transform(assemble(df, features)).drop("features")


def hash_split(df: DataFrame, key_cols: list[str], seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """``split`` = train / test by a seeded hash of the row's key alone, so neither
    other rows nor the partitioning move a row to the other side."""
    share = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(10_000))
    return df.withColumn("split", F.when(share < round(train_fraction * 10_000), "train").otherwise("test"))
