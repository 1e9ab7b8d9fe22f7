"""Price-forecasting queries over a data folder: features, split,
standardisation, model fits with their error reports, scoring and the naive
previous-close benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.operators import forecast as fc
from finspark.sources.tables import read_table

PRICE_FEATURES = ["open", "high", "low", "volume"]
LINEAR_FITS = {"linear": fc.fit_least_squares, "ridge": fc.fit_ridge, "lasso": fc.fit_lasso}
TREE_FITS = {"random_forest": fc.fit_random_forest, "boosted_trees": fc.fit_boosted_trees}


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` in memory for the passes of a fit, and released after it: Spark finds
    cached rows by their source's path and would reuse them after the files changed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _fetched(report: DataFrame) -> DataFrame:
    """A report of a few rows, computed now."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.temporal_split(fc.lag_features(_bars(spark, data_dir)))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.standardize_wide(_split(spark, data_dir), fc.lag_feature_names())


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target close and 25 lagged price and volume features per symbol bar."""
    return fc.lag_features(_bars(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / test label of each feature row, earliest 80 % per symbol train."""
    return _split(spark, data_dir).select("symbol", "bar_date", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z of every lag feature of every row, from train-split statistics."""
    return fc.standardize_long(_split(spark, data_dir), fc.lag_feature_names())


def _price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_bars(spark, data_dir).na.drop(subset=["open", "high", "low", "close", "volume"])
            .distinct().withColumn("volume", F.col("volume").cast("double")))


def _model_row(model, metrics: DataFrame, coef_names: list[str]) -> DataFrame:
    lr = fc.model_stage(model)
    coefs = lr.coefficients.toArray().tolist()
    return metrics.select(F.lit(float(lr.intercept)).alias("intercept"),
                          *[F.lit(float(c)).alias(f"coef_{n}") for c, n in zip(coefs, coef_names)],
                          *metrics.columns)


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of close on open, high, low and volume over all distinct bars."""
    with _kept(_price_rows(spark, data_dir)) as rows:
        model = fc.fit_least_squares(rows, PRICE_FEATURES)
        m = fc.regression_summary(fc.predict(model, rows, PRICE_FEATURES))
        return _fetched(_model_row(model, m.select(F.col("n").alias("n_rows"), "rmse", "r2"), PRICE_FEATURES))


def holdout_price_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit on a hashed 80 % of bars; report test error on the rest."""
    with _kept(fc.hash_split(_price_rows(spark, data_dir), ["symbol", "bar_date"], seed)) as rows:
        train = rows.filter(F.col("split") == "train")
        model = fc.fit_least_squares(train, PRICE_FEATURES)
        test = fc.regression_summary(fc.predict(model, rows.filter(F.col("split") == "test"), PRICE_FEATURES))
        out = test.select(F.lit(train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "r2")
        return _fetched(_model_row(model, out, PRICE_FEATURES))


def _linear_report(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    feats = fc.lag_feature_names()
    with _kept(_standardized(spark, data_dir).filter(F.col("split") == "train")) as train:
        m = fc.regression_summary(fc.predict(fit(train, feats), train, feats), digits=4)
        return _fetched(m.select(F.col("n").alias("n_train"), "mse", "mae", "r2"))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares on the standardised lag features; training errors."""
    return _linear_report(spark, data_dir, fc.fit_least_squares)


def fit_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression (penalty ``alpha``) on the standardised lag features."""
    return _linear_report(spark, data_dir, lambda t, f: fc.fit_ridge(t, f, alpha))


def fit_lasso(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Lasso regression (penalty ``alpha``) on the standardised lag features."""
    return _linear_report(spark, data_dir, lambda t, f: fc.fit_lasso(t, f, alpha))


def _tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = fc.lag_feature_names()
    return _split(spark, data_dir).select("symbol", "bar_date", "split", "close",
                                          *[F.col(f).cast("double").alias(f) for f in feats])


def _tree_report(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    feats = fc.lag_feature_names()
    with _kept(_tree_rows(spark, data_dir)) as rows:
        pred = fc.predict(fit(rows.filter(F.col("split") == "train"), feats), rows, feats)
        y, p = F.col("close"), F.col("prediction")
        is_tr, is_te = F.col("split") == "train", F.col("split") == "test"
        err2 = (y - p) * (y - p)

        def r2(cond):
            n = F.count_if(cond)
            sst = F.sum(F.when(cond, y * y)) - F.pow(F.sum(F.when(cond, y)), 2) / n
            return F.when(sst > 0, F.lit(1.0) - F.sum(F.when(cond, err2)) / sst).otherwise(F.lit(0.0))

        return _fetched(pred.agg(F.count_if(is_tr).alias("n_train"), F.count_if(is_te).alias("n_test"),
                                 r2(is_tr).alias("train_r2"), r2(is_te).alias("test_r2"),
                                 F.avg(F.when(is_te, err2)).alias("test_mse"),
                                 F.avg(F.when(is_te, F.abs(y - p))).alias("test_mae")))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 10) on the lag features; train and test errors."""
    return _tree_report(spark, data_dir, fc.fit_random_forest)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, rate 0.1, depth 5); train and test errors."""
    return _tree_report(spark, data_dir, fc.fit_boosted_trees)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag features ranked by their importance in the random forest of
    :func:`fit_random_forest`, fitted on the same rows in the same layout."""
    feats = fc.lag_feature_names()
    with _kept(_tree_rows(spark, data_dir)) as rows:
        forest = fc.fit_random_forest(rows.filter(F.col("split") == "train"), feats)
    imp = forest.featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(feats, [float(x) for x in imp])), "feature string, importance double")
    # 25 rows, one per feature: a single-partition ranking window is fine here.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return table.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def linear_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag features ranked by the size of their coefficients in the linear, ridge and lasso models."""
    feats = fc.lag_feature_names()
    with _kept(_standardized(spark, data_dir).filter(F.col("split") == "train")) as train:
        rows = [(name, f, float(c)) for name, fit in LINEAR_FITS.items()
                for f, c in zip(feats, fc.model_stage(fit(train, feats)).coefficients.toArray())]
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (spark.createDataFrame(rows, "model string, feature string, coefficient double")
            .withColumn("importance", F.abs("coefficient")).withColumn("importance_rank", F.row_number().over(w).cast("int")))


def price_forecast_scoring(spark: SparkSession, data_dir: str, model) -> DataFrame:
    """Score held-out rows with a fitted linear model; fails when it is None."""
    feats = fc.lag_feature_names()
    test = _standardized(spark, data_dir).filter(F.col("split") == "test")
    return fc.predict(model, test, feats).select("symbol", "bar_date", "close", "prediction")


def held_out_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on the train rows and score the held-out ones with it."""
    train = _standardized(spark, data_dir).filter(F.col("split") == "train")
    return price_forecast_scoring(spark, data_dir, fc.fit_least_squares(train, fc.lag_feature_names()))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the naive previous-close forecast per symbol."""
    return fc.naive_regression_metrics(_bars(spark, data_dir))


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and directional accuracy of the naive previous-close forecast per symbol."""
    return fc.forecast_evaluation(_bars(spark, data_dir))


def _held_out_forecasts(rows: DataFrame, fits: dict) -> DataFrame:
    """Each model's forecast of every held-out row, after fitting it on the train rows."""
    feats = fc.lag_feature_names()
    with _kept(rows) as kept:
        train, scored = kept.filter(F.col("split") == "train"), kept.filter(F.col("split") == "test")
        for name, fit in fits.items():
            scored = fc.predict(fit(train, feats), scored, feats).withColumnRenamed("prediction", name)
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in fits)))
    return scored.select("symbol", "bar_date", "close", each.alias("m")).select("symbol", "bar_date", "close", "m.*")


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and directional accuracy of all five price models on the same held-out
    rows, and their rank by mean squared error. All forecasts are measured in one pass."""
    forecasts = _held_out_forecasts(_standardized(spark, data_dir), LINEAR_FITS).unionByName(
        _held_out_forecasts(_tree_rows(spark, data_dir), TREE_FITS))
    series = Window.partitionBy("model", "symbol").orderBy("bar_date")
    step = [F.signum(F.col(c) - F.lag(c).over(series)) for c in ("close", "prediction")]
    stepped = forecasts.withColumn("right", (step[0] == step[1]).cast("double"))
    right = stepped.groupBy("model").agg(F.avg("right").alias("directional_accuracy"))
    errors = fc.regression_summary(forecasts, keys=["model"]).join(right, "model")
    place = F.row_number().over(Window.orderBy("mse", "model")).cast("int")  # of five rows
    return errors.withColumn("model_rank", place).select("model", F.col("n").alias("n_test"), *[
        F.round(c, 4).alias(c) for c in ("mse", "rmse", "mae", "r2", "directional_accuracy")], "model_rank")
