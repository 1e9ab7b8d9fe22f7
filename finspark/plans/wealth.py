"""Holdings, market and risk queries over a data folder, and the per-portfolio
wealth report that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.operators import forecast as fc
from finspark.operators import market as mkt
from finspark.operators import portfolio as pf
from finspark.operators import risk
from finspark.plans import forecasting
from finspark.sources.tables import read_table


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.position_metrics(read_table(spark, data_dir, "holdings"))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return mkt.daily_returns(_bars(spark, data_dir))


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.portfolio_weights(read_table(spark, data_dir, "holdings"))


# ------------------------------------------------------------------ holdings

def position_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, cost, gain and gain % of every lot."""
    return _positions(spark, data_dir)


def sector_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and sector: value, gain, mean gain % and lot count."""
    return pf.sector_aggregate(_positions(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio: totals, return, lot count, best and worst symbol."""
    return pf.portfolio_summary(_positions(spark, data_dir))


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector totals and each sector's share of the portfolio value."""
    return pf.sector_allocation(_positions(spark, data_dir))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-weighted gain %, spread of lot gains, and their ratio."""
    return pf.weighted_metrics(_positions(spark, data_dir))


def performance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of lot gain % within each portfolio."""
    return pf.performance_distribution(_positions(spark, data_dir))


def portfolio_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based advice rows per portfolio."""
    pos = _positions(spark, data_dir)
    return pf.recommendations(pf.portfolio_summary(pos), pf.sector_allocation(pos), pos)


# ------------------------------------------------------------------ market

def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple daily return of every symbol's close."""
    return _returns(spark, data_dir)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar moving average of each symbol's close."""
    return mkt.moving_average(_bars(spark, data_dir), 20)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar rolling sd of each symbol's daily returns."""
    return mkt.rolling_volatility(_bars(spark, data_dir), 20)


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of one unit invested at each symbol's first close."""
    return mkt.cumulative_growth(_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str, include_first: bool = False) -> DataFrame:
    """Largest fall of each symbol's growth index from a running peak."""
    return mkt.max_drawdown(_bars(spark, data_dir), include_first)


def return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of each symbol's daily returns."""
    return mkt.return_statistics(_returns(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation of every pair of symbols held together."""
    return mkt.correlation_matrix(read_table(spark, data_dir, "holdings"), _returns(spark, data_dir))


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return covariance of held symbols with themselves and their co-held symbols."""
    return mkt.covariance_matrix(read_table(spark, data_dir, "holdings"), _returns(spark, data_dir))


def complete_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with every value present."""
    return mkt.complete_bars(_bars(spark, data_dir))


# ------------------------------------------------------------------ risk

def value_at_risk(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Historical VaR of each symbol as a loss fraction."""
    return risk.value_at_risk(_returns(spark, data_dir), confidence)


def expected_shortfall(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Mean loss beyond the VaR quantile per symbol."""
    return risk.expected_shortfall(_returns(spark, data_dir), confidence)


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR and CVaR per symbol as returns and as money on one million."""
    return risk.historical_var(_returns(spark, data_dir))


def parametric_var_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal-model VaR per symbol."""
    return risk.parametric_var_normal(_returns(spark, data_dir))


def parametric_var_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-t VaR per symbol from a maximum-likelihood fit."""
    return risk.parametric_var_t(_returns(spark, data_dir))


def scenario_var(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Simulated VaR of a one-million position in each symbol."""
    return risk.scenario_var(_returns(spark, data_dir), seed=seed)


def sharpe_ratio(spark: SparkSession, data_dir: str, risk_free_rate: float = 0.02) -> DataFrame:
    """Annualised Sharpe ratio per symbol."""
    return risk.sharpe_ratio(_returns(spark, data_dir), risk_free_rate)


def sortino_ratio(spark: SparkSession, data_dir: str, risk_free_rate: float = 0.02) -> DataFrame:
    """Annualised Sortino ratio per symbol."""
    return risk.sortino_ratio(_returns(spark, data_dir), risk_free_rate)


def approx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR per symbol from an approximate quantile sketch."""
    return risk.approx_value_at_risk(_returns(spark, data_dir))


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value-weighted return of each portfolio on its complete dates."""
    return risk.portfolio_returns(_weights(spark, data_dir), _returns(spark, data_dir))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, Sharpe, VaR and diversification ratio per portfolio."""
    return risk.portfolio_risk(_weights(spark, data_dir), _returns(spark, data_dir))


def portfolio_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fall of each portfolio's value-weighted growth index from its peak."""
    return risk.portfolio_drawdown(_weights(spark, data_dir), _returns(spark, data_dir))


def portfolio_selection(spark: SparkSession, data_dir: str, num_portfolios: int = 10000, seed: int = 42,
                        target_return: float | None = 0.10) -> DataFrame:
    """Max-Sharpe, min-volatility and nearest-to-target random weightings per portfolio."""
    return risk.portfolio_selection(_weights(spark, data_dir), _returns(spark, data_dir),
                                    num_portfolios=num_portfolios, seed=seed, target_return=target_return)


# ------------------------------------------------------------------ report

def _portfolio_fit(weights: DataFrame, scored: DataFrame) -> DataFrame:
    """How well the fitted price model forecasts the symbols of each portfolio on
    held-out bars: ``model_r2``, one less its squared errors over the squared
    deviations from each symbol's mean, and the share of steps whose direction it
    got right, each summed over the portfolio's symbols."""
    error = F.col("close") - F.col("prediction")
    steps = fc.directional_accuracy(scored, "symbol", "bar_date", "close", "prediction")
    per_symbol = scored.groupBy("symbol").agg(
        F.sum(error * error).alias("sse"), (F.var_pop("close") * F.count("*")).alias("sst"),
        (F.count("*") - 1).alias("steps")).join(steps, "symbol")
    return weights.select("portfolio_id", "symbol").join(per_symbol, "symbol").groupBy("portfolio_id").agg(
        (1 - F.try_divide(F.sum("sse"), F.sum("sst"))).alias("model_r2"),
        F.try_divide(F.sum(F.col("directional_accuracy") * F.col("steps")), F.sum("steps")).alias("directional_accuracy"))


def wealth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per portfolio: value, return, holdings, VaR, Sharpe, drawdown,
    held-out fit and directional accuracy of the price model, and the advice codes.

    Each part is its own grouped job keyed by portfolio; the report joins them
    on ``portfolio_id`` (one row per portfolio on every side).
    """
    holdings = read_table(spark, data_dir, "holdings")
    pos = pf.position_metrics(holdings)
    summary = pf.portfolio_summary(pos)
    advice = (pf.recommendations(summary, pf.sector_allocation(pos), pos)
              .groupBy("portfolio_id")
              .agg(F.array_sort(F.collect_list(F.struct("rule_order", "rule_code"))).alias("__r"))
              .select("portfolio_id", F.transform("__r", lambda x: x["rule_code"]).alias("recommendations")))
    weights = risk.portfolio_weights(holdings)
    profile = risk.portfolio_profile(weights, _returns(spark, data_dir))
    fit = _portfolio_fit(weights, forecasting.held_out_price_scores(spark, data_dir))
    report = (summary.join(profile, "portfolio_id", "left")
              .join(fit, "portfolio_id", "left").join(advice, "portfolio_id", "left"))
    return report.select(
        "portfolio_id", "total_value", "total_cost", "total_gain_loss", "total_return_pct", "num_holdings",
        "best_symbol", "worst_symbol", F.col("n_dates").alias("return_days"), "annual_volatility",
        F.col("var_amount").alias("var_amount_95"), "sharpe", "max_drawdown",
        F.round("model_r2", 4).alias("model_r2"), F.round("directional_accuracy", 4).alias("directional_accuracy"),
        "recommendations")




def performance_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each portfolio's choice of sectors, and of lots within them, puts it ahead of
    or behind all portfolios together."""
    return pf.performance_attribution(_positions(spark, data_dir))
