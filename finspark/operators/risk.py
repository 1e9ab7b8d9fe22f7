"""Risk measures over long return tables, one row per series key.

Value at risk, expected shortfall and the parametric, Student-t and scenario
variants; Sharpe and Sortino ratios; value-weighted portfolio returns, their
risk profile, and the random-weighting portfolio selection.

Per-symbol return series are bounded by the trading calendar, so exact
``percentile`` (which holds a group's values) is safe here; for series too
long to hold, :func:`approx_value_at_risk` uses a mergeable sketch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.studentt import fit_t, t_ppf
from finspark.operators.scan import spread_by
from finspark.session import ship_package

TRADING_DAYS = 252
DEFAULT_POSITION = 1000000.0
#: Portfolios that are judged before their rows are handed on.
TOGETHER = 500


def _alpha(confidence: float) -> float:
    if not 0.0 < confidence < 1.0:
        raise ValueError(f"confidence must lie strictly between 0 and 1, got {confidence}")
    return 1.0 - confidence


def _clean(returns: DataFrame, key: str, value: str) -> DataFrame:
    return returns.filter(F.col(value).isNotNull()).select(F.col(key), F.col(value).alias("r"))


def _with_quantile(returns: DataFrame, key: str, value: str, alpha: float) -> DataFrame:
    """Returns with their key's interpolated alpha-quantile attached.

    The quantile is an aggregate over the key's window, so attaching it costs
    no join; the following ``groupBy`` on the same key reuses the partitioning.
    """
    whole = Window.partitionBy(key)
    return _clean(returns, key, value).withColumn("q", F.percentile("r", alpha).over(whole))


def value_at_risk(returns: DataFrame, confidence: float = 0.95, key: str = "symbol",
                  value: str = "daily_return") -> DataFrame:
    """-q, q the interpolated (1 - confidence) quantile; negative when q is a gain."""
    alpha = _alpha(confidence)
    return (_clean(returns, key, value).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_returns"), (-F.percentile("r", alpha)).alias("value_at_risk")))


def expected_shortfall(returns: DataFrame, confidence: float = 0.95, key: str = "symbol",
                       value: str = "daily_return") -> DataFrame:
    """-(mean of returns at or below q); 0 for an empty tail."""
    q = _with_quantile(returns, key, value, _alpha(confidence))
    return q.groupBy(key).agg(
        F.coalesce(-F.avg(F.when(F.col("r") <= F.col("q"), F.col("r"))), F.lit(0.0)).alias("expected_shortfall"))


def historical_var(returns: DataFrame, position_value: float = DEFAULT_POSITION, confidence: float = 0.95,
                   key: str = "symbol", value: str = "daily_return", min_periods: int = 30) -> DataFrame:
    """VaR and CVaR as returns (4 dp) and as money on ``position_value`` (2 dp)."""
    q = _with_quantile(returns, key, value, _alpha(confidence))
    agg = q.groupBy(key).agg(F.first("q").alias("q"),
                             F.avg(F.when(F.col("r") <= F.col("q"), F.col("r"))).alias("tail"),
                             F.count(F.lit(1)).alias("periods"))
    v = F.lit(float(position_value))
    return agg.select(key, F.round("q", 4).alias("var_return"), F.round(v * F.abs("q"), 2).alias("var_amount"),
                      F.round("tail", 4).alias("cvar_return"), F.round(v * F.abs("tail"), 2).alias("cvar_amount"),
                      "periods", (F.col("periods") < min_periods).alias("short_history"))


def parametric_var_normal(returns: DataFrame, position_value: float = DEFAULT_POSITION,
                          confidence: float = 0.95, key: str = "symbol", value: str = "daily_return") -> DataFrame:
    """mean + z * sd with z the standard normal (1 - confidence) quantile."""
    z = NormalDist().inv_cdf(_alpha(confidence))
    agg = _clean(returns, key, value).groupBy(key).agg(F.avg("r").alias("m"), F.stddev_samp("r").alias("s"))
    var = F.col("m") + F.lit(z) * F.col("s")
    return agg.select(key, F.round("m", 4).alias("mean_return"), F.round("s", 4).alias("sd_return"),
                      F.round(var, 4).alias("var_return"),
                      F.round(F.lit(float(position_value)) * F.abs(var), 2).alias("var_amount"))


def sharpe_ratio(returns: DataFrame, risk_free_rate: float = 0.02, periods: int = TRADING_DAYS,
                 key: str = "symbol", value: str = "daily_return") -> DataFrame:
    """sqrt(periods) * mean(e) / sd(e), e = r - rf / periods; 0 below two returns or at zero sd."""
    e = F.col("r") - F.lit(risk_free_rate / periods)
    agg = _clean(returns, key, value).groupBy(key).agg(F.avg(e).alias("m"), F.stddev_samp(e).alias("s"))
    ratio = F.when(F.col("s") > 0, F.lit(math.sqrt(periods)) * F.col("m") / F.col("s")).otherwise(F.lit(0.0))
    return agg.select(key, ratio.alias("sharpe"))


def sortino_ratio(returns: DataFrame, risk_free_rate: float = 0.02, periods: int = TRADING_DAYS,
                  key: str = "symbol", value: str = "daily_return") -> DataFrame:
    """sqrt(periods) * mean(e) / sd of the negative e (about their own mean);
    0 with fewer than two negative values or zero spread."""
    e = F.col("r") - F.lit(risk_free_rate / periods)
    agg = _clean(returns, key, value).groupBy(key).agg(
        F.avg(e).alias("m"), F.stddev_samp(F.when(e < 0, e)).alias("d"))
    ratio = F.when(F.col("d") > 0, F.lit(math.sqrt(periods)) * F.col("m") / F.col("d")).otherwise(F.lit(0.0))
    return agg.select(key, ratio.alias("sortino"))


def approx_value_at_risk(returns: DataFrame, confidence: float = 0.95, accuracy: int = 10000,
                         key: str = "symbol", value: str = "daily_return") -> DataFrame:
    """VaR from ``percentile_approx``: a fixed-size, mergeable sketch per key whose
    rank error is about n / ``accuracy``, for series too long to hold."""
    alpha = _alpha(confidence)
    return (_clean(returns, key, value).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_returns"),
                 (-F.percentile_approx("r", alpha, accuracy)).alias("approx_var")))


# ------------------------------------------------------------------ scenarios

def normal_draw(seed: int, *keys: str) -> Column:
    """A standard normal number (Box-Muller over hashed uniforms) that depends only
    on the seed and the row's ``keys``, so on no partitioning."""
    def uniform(salt: int) -> Column:
        h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
        return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(float(2 ** 53))

    return F.sqrt(-2.0 * F.log(uniform(1))) * F.cos(F.lit(2.0 * math.pi) * uniform(2))


def scenario_var(returns: DataFrame, position_value: float = DEFAULT_POSITION, num_simulations: int = 10000,
                 seed: int = 42, confidence: float = 0.95, key: str = "symbol",
                 value: str = "daily_return") -> DataFrame:
    """Monte Carlo VaR of a position revalued at V * (1 + r), r ~ N(mean, sd), with
    ``num_simulations`` draws of its own for each series of two or more returns.

    The draws are made and summarised series by series, spread over tasks by key.
    """
    alpha, v = _alpha(confidence), float(position_value)
    moments = (_clean(returns, key, value).groupBy(key)
               .agg(F.avg("r").alias("m"), F.stddev_samp("r").alias("s"), F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") >= 2))
    draws = (spread_by(moments, key).select(key, "m", "s", F.explode(F.sequence(F.lit(1), F.lit(num_simulations))).alias("draw"))
             .select(key, "m", "s", (F.col("m") + F.col("s") * normal_draw(seed, key, "draw")).alias("r")))
    values = draws.groupBy(key, "m", "s").agg(F.array_sort(F.collect_list("r")).alias("r"))
    place = alpha * (num_simulations - 1)
    low = math.floor(place)
    cut = F.get("r", F.lit(low)) + (place - low) * (F.get("r", F.lit(min(low + 1, num_simulations - 1))) - F.get("r", F.lit(low)))
    tail = F.slice("r", 1, low + 1)  # all draws at or below the quantile
    return values.select(
        key, F.col("m").alias("mean_return"), F.col("s").alias("sd_return"), (-v * cut).alias("var_amount"),
        (-v * F.aggregate(tail, F.lit(0.0), lambda a, x: a + x) / F.lit(low + 1)).alias("cvar_amount"),
        (-v * F.array_min("r")).alias("worst_loss"), (v * F.array_max("r")).alias("best_gain"))


# ------------------------------------------------------------------ Student-t

T_VAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("n_returns", T.LongType()),
    T.StructField("distribution", T.StringType()),
    T.StructField("df", T.DoubleType()),
    T.StructField("loc", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("var_return", T.DoubleType()),
    T.StructField("var_amount", T.DoubleType()),
])


def parametric_var_t(returns: DataFrame, position_value: float = DEFAULT_POSITION, confidence: float = 0.95,
                     key: str = "symbol", value: str = "daily_return") -> DataFrame:
    """VaR from a maximum-likelihood Student-t fit of each series.

    One fit per series runs in a grouped ``applyInPandas`` task over that
    series' returns (bounded by the calendar). Series of two or fewer returns
    fall back to the normal model. var_return = loc + scale * t quantile (4 dp);
    var_amount = V * abs(var_return) (2 dp).
    """
    alpha = _alpha(confidence)
    v = float(position_value)
    z = NormalDist().inv_cdf(alpha)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf["r"].to_numpy(dtype=float)
        n = x.size
        if n > 2 and float(np.std(x)) > 0:
            df, loc, scale = fit_t(x)
            var = loc + scale * t_ppf(alpha, df)
            dist = "t"
        else:
            df, loc = float("nan"), float(np.mean(x))
            scale = float(np.std(x, ddof=1)) if n > 1 else float("nan")
            var = loc + z * scale if n > 1 else float("nan")
            dist = "normal"
        return pd.DataFrame({key: [pdf[key].iloc[0]], "n_returns": [n], "distribution": [dist],
                             "df": [df], "loc": [loc], "scale": [scale],
                             "var_return": [round(var, 4) if var == var else None],
                             "var_amount": [round(v * abs(var), 2) if var == var else None]})

    schema = T.StructType([T.StructField(key, returns.schema[key].dataType)] + T_VAR_SCHEMA.fields[1:])
    ship_package(returns.sparkSession)
    return spread_by(_clean(returns, key, value), key).groupBy(key).applyInPandas(fit, schema=schema)


# ------------------------------------------------------------------ portfolios

def portfolio_weights(holdings: DataFrame) -> DataFrame:
    """Value weight of each symbol in each portfolio (lots summed per symbol).

    Portfolios whose summed value is 0 get no weights.
    """
    value = F.col("shares") * F.col("current_price")
    lots = holdings.filter(F.col("symbol").isNotNull() & value.isNotNull())
    per_symbol = lots.groupBy("portfolio_id", "symbol").agg(F.sum(value).alias("__v"))
    total = F.sum("__v").over(Window.partitionBy("portfolio_id"))
    n_sym = F.count(F.lit(1)).over(Window.partitionBy("portfolio_id"))
    return (per_symbol.select("portfolio_id", "symbol", F.try_divide(F.col("__v"), total).alias("weight"),
                              n_sym.alias("n_symbols"), total.alias("__t"))
            .filter(F.col("__t") != 0).drop("__t"))


def _microseconds(date: str) -> Column:
    """Microseconds from 1970 to a date and time without a zone."""
    at = F.col(date).cast("timestamp_ntz")
    seconds = F.unix_date(F.to_date(at)).cast("bigint") * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("second"), at) * 1_000_000).cast("bigint")


class ReturnTable:
    """Return series as one table of symbols by dates."""

    def __init__(self, batches: list[pd.DataFrame]):
        self.dates = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *(np.unique(np.concatenate(list(x["dates"]))) for x in batches)]))
        self.place = {legs[0]["symbol"]: i for i, legs in enumerate(x for batch in batches for x in batch["legs"])}
        self.values = np.zeros((len(self.place), len(self.dates)))
        self.seen = np.zeros(self.values.shape, dtype=bool)
        for i, (dates, values) in enumerate((d, v) for x in batches for d, v in zip(x["dates"], x["values"])):
            at = np.searchsorted(self.dates, dates)
            self.values[i, at], self.seen[i, at] = values, True

    def complete(self, legs: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of a portfolio's ``legs``, the places of the dates on which all of
        them have a return, and these returns."""
        weights, own = np.array([x["weight"] for x in legs]), [self.place.get(x["symbol"]) for x in legs]
        if None in own:
            return weights, np.zeros(0, dtype=np.int64), np.zeros((len(own), 0))
        dates = np.flatnonzero(self.seen[own].all(axis=0))
        return weights, dates, self.values[own][:, dates]


def each_portfolio(weights: DataFrame, returns: DataFrame, judge: Callable[[pd.DataFrame, ReturnTable], pd.DataFrame],
                   schema: str | T.StructType) -> DataFrame:
    """The rows that ``judge`` makes of some portfolios (``portfolio_id`` and ``legs``,
    their symbols and weights by symbol) and a table of their symbols' returns.

    Portfolios are dealt into as many parts as tasks run at once. A part gets each series
    that it needs once, however many of its portfolios hold the symbol, so no row for
    each portfolio, symbol and date ever travels or lies on disk. A part of many portfolios
    needs nearly all series, so further parts would only add copies of them."""
    spark = weights.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    part = F.pmod(F.xxhash64("portfolio_id"), F.lit(parts)).cast("int").alias("part")
    leg = F.struct("symbol", "weight")
    none = F.array().cast("array<bigint>"), F.array().cast("array<double>")
    held = (weights.groupBy("portfolio_id").agg(F.array_sort(F.collect_list(leg)).alias("legs"))
            .select(part, F.lit(1).alias("turn"), "portfolio_id", "legs", none[0].alias("dates"), none[1].alias("values")))
    series = (returns.where("daily_return is not null").groupBy("symbol")
              .agg(F.collect_list(F.struct(_microseconds("bar_date").alias("date"), "daily_return")).alias("s")))
    needed = weights.select(part, "symbol").distinct().join(series, "symbol").select(
        "part", F.lit(0).alias("turn"), F.lit(0).cast(weights.schema["portfolio_id"].dataType).alias("portfolio_id"),
        F.array(F.struct("symbol", F.lit(0.0).alias("weight"))).alias("legs"), F.col("s.date").alias("dates"), F.col("s.daily_return").alias("values"))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, table = [], None
        for batch in batches:
            first = batch["turn"] == 0
            if first.any():
                read.append(batch[first])
            portfolios = batch[~first]
            if len(portfolios) and table is None:
                table, read = ReturnTable(read), []
            for i in range(0, len(portfolios), TOGETHER):
                yield judge(portfolios.iloc[i:i + TOGETHER], table)

    ship_package(spark)
    rows = needed.unionByName(held).repartitionById(parts, "part").sortWithinPartitions("turn")
    return rows.drop("part").mapInPandas(judged, schema)


def portfolio_returns(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """Value-weighted return per portfolio and date, on complete dates: those on which
    every weighted symbol of the portfolio has a return."""
    def daily(portfolios: pd.DataFrame, table: ReturnTable) -> pd.DataFrame:
        found = [table.complete(legs) for legs in portfolios["legs"]]
        return pd.DataFrame({
            "portfolio_id": np.repeat(portfolios["portfolio_id"].to_numpy(), [len(dates) for _, dates, _ in found]),
            "bar_date": table.dates[np.concatenate([dates for _, dates, _ in found])].astype("datetime64[us]"),
            "portfolio_return": np.concatenate([w @ x for w, _, x in found])})

    schema = T.StructType([weights.schema["portfolio_id"], returns.schema["bar_date"], T.StructField("portfolio_return", T.DoubleType())])
    return each_portfolio(weights, returns, daily, schema)


def deviation(values: np.ndarray) -> np.ndarray:
    """Sample deviation along the last axis, exactly 0 for equal values."""
    if values.shape[-1] < 2:
        return np.full(values.shape[:-1], np.nan)
    return np.where(np.ptp(values, axis=-1) == 0, 0.0, np.std(values, axis=-1, ddof=1))


def portfolio_profile(weights: DataFrame, returns: DataFrame, risk_free_rate: float = 0.02,
                      position_value: float = DEFAULT_POSITION, confidence: float = 0.95) -> DataFrame:
    """Risk and drawdown of each portfolio with complete dates, over these dates.

    Volatility, Sharpe ratio, historical VaR amount, and the diversification ratio: the
    portfolio's volatility over the weighted sum of its symbols' own. The drawdown is
    the largest fall of the running product of (1 + portfolio return) from its peak,
    starting from 1.0 before the first date, so a loss on the first date counts."""
    alpha = _alpha(confidence)

    def profile(portfolios: pd.DataFrame, table: ReturnTable) -> pd.DataFrame:
        out = []
        for pid, legs in zip(portfolios["portfolio_id"], portfolios["legs"]):
            w, dates, x = table.complete(legs)
            if len(dates):
                r = w @ x
                growth = np.cumprod(np.concatenate([[1.0], 1.0 + r]))
                peak = np.maximum.accumulate(growth)
                fall = np.divide(peak - growth, peak)
                low = int(np.argmax(fall))
                top = int(np.argmax(growth[:low + 1]))
                out.append((pid, len(r), float(deviation(r)), float(np.mean(r - risk_free_rate / TRADING_DAYS)), float(np.quantile(r, alpha)),
                            float(np.abs(w) @ deviation(x)), fall[low], growth[top], growth[low], low - top))
        return pd.DataFrame(out, columns=[x.split()[0] for x in columns.split(", ")])

    columns = ("portfolio_id bigint, n_dates bigint, sigma double, excess double, low double, spread double, "
               "fall double, peak double, trough double, recovery_period int")
    sigma = F.col("sigma")
    sharpe = F.when(sigma > 0, F.lit(math.sqrt(TRADING_DAYS)) * F.col("excess") / sigma).otherwise(F.lit(0.0))
    return each_portfolio(weights, returns, profile, columns).select(
        "portfolio_id", "n_dates", F.round(sigma * F.lit(math.sqrt(TRADING_DAYS)), 4).alias("annual_volatility"),
        F.round(sharpe, 2).alias("sharpe"), F.round(F.lit(float(position_value)) * F.abs("low"), 2).alias("var_amount"),
        F.round(F.when(F.col("spread") > 0, sigma / F.col("spread")), 4).alias("diversification_ratio"),
        F.round("fall", 4).alias("max_drawdown"), F.round("peak", 2).alias("peak_value"), F.round("trough", 2).alias("trough_value"),
        "recovery_period")


def portfolio_risk(weights: DataFrame, returns: DataFrame, risk_free_rate: float = 0.02,
                   position_value: float = DEFAULT_POSITION, confidence: float = 0.95) -> DataFrame:
    """Risk profile of each portfolio over its complete dates (see :func:`portfolio_profile`)."""
    return portfolio_profile(weights, returns, risk_free_rate, position_value, confidence).select(
        "portfolio_id", "n_dates", "annual_volatility", "sharpe", "var_amount", "diversification_ratio")


def portfolio_drawdown(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """Maximum drawdown of each portfolio's growth index (see :func:`portfolio_profile`)."""
    return portfolio_profile(weights, returns).select("portfolio_id", "max_drawdown", "peak_value", "trough_value", "recovery_period")


SELECTION_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("pick", T.StringType()),
    T.StructField("candidate", T.LongType()),
    T.StructField("symbols", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("expected_return", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
    T.StructField("sharpe", T.DoubleType()),
    T.StructField("unpriced", T.ArrayType(T.StringType())),
])


def portfolio_selection(weights: DataFrame, returns: DataFrame, num_portfolios: int = 10000, seed: int = 42,
                        risk_free_rate: float = 0.02, target_return: float | None = None) -> DataFrame:
    """Score random long-only weightings of each portfolio's symbols and pick the
    max-Sharpe, min-volatility and (with a target) nearest-return candidates.

    Candidates are scored with NumPy, from mean daily returns and sample covariances on
    pairwise common dates (0 for a pair with fewer than two). Symbols with fewer
    than two returns cannot be judged: they get no weight and are listed in
    ``unpriced``; a portfolio with no other symbols gets one row without a pick.
    Candidates come from a generator seeded by (seed, portfolio), so results do
    not depend on partitioning. Return and volatility are annualised with 252 days.
    """
    rf = float(risk_free_rate)

    def score(pid: int, legs: list, table: ReturnTable) -> list[tuple]:
        own = {x["symbol"]: table.place.get(x["symbol"]) for x in legs}
        syms = [x for x, i in own.items() if i is not None and table.seen[i].sum() > 1]
        unpriced = [x for x in own if x not in syms]
        if not syms:
            return [(pid, None, None, syms, [], None, None, None, unpriced)]
        rows = [own[x] for x in syms]
        x, seen = table.values[rows], table.seen[rows].astype(float)
        mu = x.sum(1) / seen.sum(1)
        x = (x - mu[:, None]) * seen
        common, sums = seen @ seen.T, x @ seen.T
        cov = np.where(common > 1, (x @ x.T - sums * sums.T / np.maximum(common, 1)) / np.maximum(common - 1, 1), 0.0)
        # Each weighting is a row of draws over its total; the full rows are never divided.
        draws = np.random.default_rng([seed, pid]).random((num_portfolios, len(syms)))
        products = draws @ np.column_stack([cov, mu, np.ones(len(syms))])
        total = products[:, -1]
        ret = products[:, -2] / total * TRADING_DAYS
        vol = np.sqrt(np.maximum(np.einsum("ij,ij->i", products[:, :-2], draws), 0.0) * TRADING_DAYS) / total
        sharpe = np.divide(ret - rf, vol, out=np.zeros_like(vol), where=vol > 0)
        picks = [("max_sharpe", int(np.argmax(sharpe))), ("min_volatility", int(np.argmin(vol)))]
        if target_return is not None:
            picks.append(("target_return", int(np.argmin(np.abs(ret - target_return)))))
        return [(pid, name, i, syms, (draws[i] / total[i]).tolist(), float(ret[i]), float(vol[i]), float(sharpe[i]), unpriced) for name, i in picks]

    def scored(portfolios: pd.DataFrame, table: ReturnTable) -> pd.DataFrame:
        found = [row for pid, legs in zip(portfolios["portfolio_id"], portfolios["legs"]) for row in score(int(pid), legs, table)]
        return pd.DataFrame(found, columns=SELECTION_SCHEMA.names)

    return each_portfolio(weights, returns, scored, SELECTION_SCHEMA)
