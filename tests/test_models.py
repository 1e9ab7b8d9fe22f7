"""Features, splits and model fits: closed forms and objective optimality
against NumPy, and accuracy floors for the tree ensembles."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from finspark.operators import forecast as fc
from finspark.plans import forecasting
from finspark.sources.tables import PRICE_BARS
from support import sf_dir


def test_linear_example(spark):
    df = spark.createDataFrame([(2.0, 5.0, 7.0), (3.0, 6.0, 9.0), (4.0, 4.0, 8.0)], "a double, b double, close double")
    m = fc.model_stage(fc.fit_least_squares(df, ["a", "b"]))
    assert m.coefficients.toArray() == pytest.approx([1.0, 1.0], abs=1e-9)
    assert m.intercept == pytest.approx(0.0, abs=1e-9)


def _design(n=300, p=6, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) * rng.uniform(0.5, 3, p)
    y = 3 + x @ rng.normal(size=p) + rng.normal(scale=0.5, size=n)
    return x, y


def _frame(spark, x, y):
    cols = [f"f{i}" for i in range(x.shape[1])]
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", close double"), cols


def test_ridge_reaches_the_closed_form_minimum(spark):
    x, y = _design()
    df, cols = _frame(spark, x, y)
    m = fc.model_stage(fc.fit_ridge(df, cols, alpha=1.0))
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w

    def objective(w_, b_):
        return np.sum((y - b_ - x @ w_) ** 2) + np.sum(w_ ** 2)

    assert objective(m.coefficients.toArray(), m.intercept) <= objective(w, b) * (1 + 1e-6)


def test_lasso_reaches_the_coordinate_descent_minimum(spark):
    x, y = _design(seed=9)
    df, cols = _frame(spark, x, y)
    alpha = 0.01
    m = fc.model_stage(fc.fit_lasso(df, cols, alpha=alpha))
    n, p = x.shape
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.zeros(p)
    for _ in range(5000):
        for j in range(p):
            r = yc - xc @ w + xc[:, j] * w[j]
            z = xc[:, j] @ r / n
            w[j] = np.sign(z) * max(abs(z) - alpha, 0) / (xc[:, j] @ xc[:, j] / n)
    b = y.mean() - x.mean(0) @ w

    def objective(w_, b_):
        return np.sum((y - b_ - x @ w_) ** 2) / (2 * n) + alpha * np.sum(np.abs(w_))

    assert objective(m.coefficients.toArray(), m.intercept) <= objective(w, b) * (1 + 1e-4)


def test_split_standardisation_and_linear_fit(spark):
    data = sf_dir("sf0.01")
    split = forecasting._split(spark, data).toPandas()
    first_test = split[split["split"] == "test"].groupby("symbol")["bar_date"].min()
    last_train = split[split["split"] == "train"].groupby("symbol")["bar_date"].max()
    assert (last_train.reindex(first_test.index) < first_test).all()
    z = forecasting.standardize_features(spark, data).filter(F.col("split") == "train").toPandas()
    stats = z.groupby("feature")["z"].agg(["mean", "std"])
    assert np.allclose(stats["mean"], 0, atol=1e-9)
    wide = forecasting._standardized(spark, data).filter(F.col("split") == "train").toPandas()
    feats = fc.lag_feature_names()
    a = np.column_stack([np.ones(len(wide)), wide[feats].to_numpy()])
    coef, *_ = np.linalg.lstsq(a, wide["close"].to_numpy(), rcond=None)
    best = np.mean((wide["close"].to_numpy() - a @ coef) ** 2)
    got = forecasting.fit_linear(spark, data).first()
    assert got["n_train"] == len(wide)
    assert got["mse"] <= round(best * 1.0001, 4) + 1e-4


def test_holdout_split_share_and_fit(spark):
    data = sf_dir("sf0.01")
    rows = forecasting._price_rows(spark, data)
    a = fc.hash_split(rows, ["symbol", "bar_date"]).groupBy("split").count().collect()
    b = fc.hash_split(rows.repartition(5), ["symbol", "bar_date"]).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    counts = {r["split"]: r["count"] for r in a}
    assert 0.79 <= counts["train"] / (counts["train"] + counts["test"]) <= 0.81
    hold = forecasting.holdout_price_model(spark, data).first()
    full = forecasting.linear_price_model(spark, data).first()
    assert hold["r2"] >= full["r2"] - 0.01


def test_forest_accuracy_and_importances(spark):
    data = sf_dir("sf0.01")
    rf = forecasting.fit_random_forest(spark, data).first()
    assert rf["train_r2"] >= 0.9 and rf["test_r2"] >= 0.8
    imp = forecasting.feature_importance(spark, data).orderBy("rank").collect()
    assert len(imp) == 25 and sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert not imp[0]["feature"].startswith("volume")


def test_boosted_trees_accuracy(spark):
    gbt = forecasting.fit_boosted_trees(spark, sf_dir("sf0.01")).first()
    assert gbt["train_r2"] >= 0.9 and gbt["test_r2"] >= 0.8


def test_scoring_needs_a_model(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        fc.predict(None, df, ["x"])


def bars(spark, symbol, closes):
    start = dt.datetime(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(i), c - 1.0, c + 2.0, c - 2.0, float(c), 1000 + i) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, PRICE_BARS)


def test_lags_are_those_of_the_bars_before(spark):
    rows = fc.lag_features(bars(spark, "A", [10, 20, 30, 40, 50, 60, 70])).orderBy("bar_date").collect()
    assert [r.close for r in rows] == [60.0, 70.0]
    assert [rows[0][f"close_lag_{k}"] for k in range(1, 6)] == [50.0, 40.0, 30.0, 20.0, 10.0]
    assert (rows[1].open_lag_1, rows[1].high_lag_2, rows[1].low_lag_5, rows[1].volume_lag_1) == (59.0, 52.0, 18.0, 1005)


def test_predictions_of_an_exact_line(spark):
    rows = spark.createDataFrame([(float(x), 3.0 * x + 2) for x in range(6)], "x double, close double")
    scored = fc.predict(fc.fit_least_squares(rows, ["x"]), spark.createDataFrame([(10.0,), (-1.0,)], "x double"), ["x"]).collect()
    assert [r.prediction for r in scored] == pytest.approx([32.0, -1.0])


def test_lasso_is_exact_for_features_that_are_nearly_alike():
    rng = np.random.default_rng(2)
    walk = np.cumsum(rng.normal(size=3000))
    x = np.column_stack([np.roll(walk, k) for k in range(1, 13)])[20:]
    x, y = (x - x.mean(0)) / x.std(0), walk[20:] * 30
    w = fc.lasso_minimum(x.T @ x / len(x), x.T @ (y - y.mean()) / len(x), 0.01)
    slope = x.T @ (y - y.mean() - x @ w) / len(x)  # at the minimum: alpha with the sign of w, and less where w is 0
    assert np.allclose(slope[w != 0], 0.01 * np.sign(w[w != 0]), atol=1e-8) and (np.abs(slope) <= 0.01 + 1e-8).all() and (w != 0).any()


def test_new_prices_in_a_folder_give_a_new_fit(spark, scratch_dir):
    path = f"{scratch_dir}/price_bars.parquet"
    os.makedirs(path)
    table = pq.read_table(f"{sf_dir('sf0.001')}/price_bars.parquet")
    pq.write_table(table, f"{path}/part.parquet")
    before = [f(spark, scratch_dir).first() for f in (forecasting.linear_price_model, forecasting.holdout_price_model, forecasting.fit_linear)]
    pq.write_table(table.slice(0, len(table) // 2), f"{path}/part.parquet")  # replaced without Spark's knowledge
    after = [f(spark, scratch_dir).first() for f in (forecasting.linear_price_model, forecasting.holdout_price_model, forecasting.fit_linear)]
    assert before[0].n_rows > 1.8 * after[0].n_rows and before[1].n_train > 1.8 * after[1].n_train and before[2].n_train > 1.5 * after[2].n_train


def test_importances_are_those_of_the_reported_forest(spark, monkeypatch):
    fitted, fit = [], fc.fit_random_forest
    monkeypatch.setattr(fc, "fit_random_forest", lambda *args: fitted.append(fit(*args, num_trees=5)) or fitted[-1])
    forecasting.fit_random_forest(spark, sf_dir("sf0.001")).collect()
    ranked = forecasting.feature_importance(spark, sf_dir("sf0.001")).collect()
    reported = dict(zip(fc.lag_feature_names(), fitted[0].featureImportances.toArray()))
    assert {r.feature: r.importance for r in ranked} == pytest.approx(reported, abs=1e-9)


def test_models_are_compared_on_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(forecasting, "TREE_FITS", {"random_forest": lambda t, f: fc.fit_random_forest(t, f, num_trees=3, max_depth=4)})
    found = forecasting.forecast_model_comparison(spark, sf_dir("sf0.001")).orderBy("model_rank").collect()
    assert {r.model for r in found} == {"linear", "ridge", "lasso", "random_forest"} and [r.model_rank for r in found] == [1, 2, 3, 4]
    assert [r.mse for r in found] == sorted(r.mse for r in found) and len({r.n_test for r in found}) == 1
    feats, rows = fc.lag_feature_names(), forecasting._standardized(spark, sf_dir("sf0.001"))
    model = fc.fit_least_squares(rows.filter("split = 'train'"), feats)
    scored = fc.predict(model, rows.filter("split = 'test'"), feats).toPandas().sort_values(["symbol", "bar_date"])
    steps = scored.groupby("symbol")[["close", "prediction"]].diff().dropna()
    linear = next(r for r in found if r.model == "linear")
    assert linear.mse == pytest.approx(((scored["close"] - scored["prediction"]) ** 2).mean(), abs=1e-4)
    assert linear.directional_accuracy == pytest.approx((np.sign(steps["close"]) == np.sign(steps["prediction"])).mean(), abs=1e-4)


def test_trees_are_fitted_in_no_more_partitions_than_run_at_once(spark):
    train = spark.range(200).selectExpr("double(id) as x", "double(id) as close").repartition(50)
    rows = fc.tree_rows(train, ["x"])
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and rows.count() == 200
