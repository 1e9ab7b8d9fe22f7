"""Market-data jobs over daily bars: the per-symbol close series, returns,
moving indicators, growth and drawdown, return moments and pairwise
co-movement.

A symbol's series holds at most one bar per trading day, so its length is
bounded by the calendar, not by the size of the feed. Windows partitioned by
symbol are therefore safe at any scale, and every job below shares one
``(symbol, bar_date)`` window specification so the sort is done once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finspark.session import ship_package

def series_window():
    """The per-symbol window in bar order shared by all series jobs."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def _running():
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def close_series(bars: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each symbol's bars with a non-NULL close, a repeated bar kept once.

    Copies are dropped inside the series window (a bar whose predecessor has
    the same date), so de-duplication costs no shuffle of its own.
    """
    cols = ["symbol", "bar_date", "close", *extra]
    base = bars.filter(F.col("close").isNotNull() & F.col("symbol").isNotNull()
                       & F.col("bar_date").isNotNull()).select(*cols)
    prev = F.lag("bar_date").over(series_window())
    return (base.withColumn("__prev_date", prev)
            .filter(F.col("__prev_date").isNull() | (F.col("__prev_date") != F.col("bar_date")))
            .drop("__prev_date"))


def with_daily_return(series: DataFrame) -> DataFrame:
    """(close - previous close) / previous close within the symbol; NULL first and
    after a zero close."""
    prev = F.lag("close").over(series_window())
    return series.withColumn("daily_return", F.when(prev != 0, (F.col("close") - prev) / prev))


def daily_returns(bars: DataFrame) -> DataFrame:
    return with_daily_return(close_series(bars)).select("symbol", "bar_date", "close", "daily_return")


def moving_average(bars: DataFrame, n: int = 20) -> DataFrame:
    """Mean close of the current and up to ``n - 1`` preceding bars."""
    return close_series(bars).select("symbol", "bar_date", "close",
                                     F.avg("close").over(series_window().rowsBetween(1 - n, 0)).alias(f"ma_{n}"))


def rolling_volatility(bars: DataFrame, n: int = 20) -> DataFrame:
    """Sample sd of the non-NULL returns among the current and ``n - 1`` preceding bars."""
    r = daily_returns(bars)
    return r.select("symbol", "bar_date", "daily_return",
                    F.stddev_samp("daily_return").over(series_window().rowsBetween(1 - n, 0)).alias(f"volatility_{n}"))


def cumulative_growth(bars: DataFrame) -> DataFrame:
    """Growth of one unit from the first close: close / first close, NULL from
    the step after the first zero close on (the product of 1 + return breaks there)."""
    s = close_series(bars)
    first = F.first("close").over(_running())
    zeros_before = F.count(F.when(F.col("close") == 0, 1)).over(
        series_window().rowsBetween(Window.unboundedPreceding, -1))
    pos = F.row_number().over(series_window())
    growth = (F.when(pos == 1, F.lit(1.0))
               .when(zeros_before == 0, F.col("close") / first))
    return s.select("symbol", "bar_date", growth.alias("growth_index"))


def drawdown(indexed: DataFrame, key: str, include_from: int = 1) -> DataFrame:
    """Largest fall of an index from its running peak, per key.

    ``indexed`` has ``key``, a 1-based ``pos`` and the index value ``idx``;
    positions before ``include_from`` are ignored. The running peak is a
    running ``max`` of ``(idx, -pos)``, which carries the first position of the
    peak; the worst row is then picked by ``min`` over ``(-drawdown, pos)``, so
    the first trough wins ties. Drawdown is 4 dp, index values 2 dp, and
    ``recovery_period`` counts positions from peak to trough; a key with no
    index value gets drawdown 0 and NULLs.
    """
    staged = indexed.withColumn("idx", F.when(F.col("pos") >= include_from, F.col("idx")))
    peak = F.max(F.when(F.col("idx").isNotNull(), F.struct(F.col("idx").alias("v"), (-F.col("pos")).alias("p")))
                 ).over(Window.partitionBy(key).orderBy("pos")
                        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_peak = staged.withColumn("__peak", peak)
    dd = F.try_divide(F.col("__peak.v") - F.col("idx"), F.col("__peak.v"))
    worst = F.min(F.when(F.col("idx").isNotNull(), F.struct(
        (-dd).alias("neg_dd"), F.col("pos").alias("pos"), F.col("__peak.v").alias("peak_v"),
        (-F.col("__peak.p")).alias("peak_pos"), F.col("idx").alias("trough_v"))))
    agg = with_peak.groupBy(key).agg(worst.alias("w"))
    has = F.col("w").isNotNull()
    return agg.select(
        key,
        F.when(has, F.round(-F.col("w.neg_dd"), 4)).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.round("w.peak_v", 2).alias("peak_value"),
        F.round("w.trough_v", 2).alias("trough_value"),
        (F.col("w.pos") - F.col("w.peak_pos")).cast("int").alias("recovery_period"))


def max_drawdown(bars: DataFrame, include_first: bool = False) -> DataFrame:
    """Largest fall of each symbol's growth index (close / first close) from its
    running peak. The index starts at the second bar unless ``include_first``."""
    s = close_series(bars)
    pos = F.row_number().over(series_window())
    first = F.first("close").over(_running())
    indexed = s.select("symbol", pos.alias("pos"), F.try_divide(F.col("close"), first).alias("idx"))
    return drawdown(indexed, "symbol", 1 if include_first else 2)


def return_statistics(returns: DataFrame, key: str = "symbol", value: str = "daily_return") -> DataFrame:
    """n, mean, sample variance and sd, population skewness and excess kurtosis."""
    r = F.col(value)
    return returns.filter(r.isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_returns"), F.avg(r).alias("mean"), F.var_samp(r).alias("variance"),
        F.stddev_samp(r).alias("sd"), F.skewness(r).alias("skewness"), F.kurtosis(r).alias("kurtosis"))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with no NULL in any column; repeated bars stay.

    Written as one ``IS NOT NULL`` test per column so the tests reach the
    Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for c in bars.columns:
        cond = cond & F.col(c).isNotNull()
    return bars.filter(cond)


# ------------------------------------------------------------------ pairs of held symbols

def held_pairs(holdings: DataFrame, include_self: bool = False) -> DataFrame:
    """Distinct symbol pairs (a < b, or a <= b with ``include_self``) held together
    in at least one portfolio.

    Lots are reduced to distinct (portfolio, symbol) first, so a ticker held in
    many lots of one portfolio adds one row, and pairs are de-duplicated with a
    shuffle on the pair.
    """
    held = holdings.filter(F.col("symbol").isNotNull()).select("portfolio_id", "symbol").distinct()
    a = held.select("portfolio_id", F.col("symbol").alias("symbol_a"))
    b = held.select("portfolio_id", F.col("symbol").alias("symbol_b"))
    cmp = (F.col("symbol_a") <= F.col("symbol_b")) if include_self else (F.col("symbol_a") < F.col("symbol_b"))
    return a.join(b, "portfolio_id").filter(cmp).select("symbol_a", "symbol_b").distinct()


def symbol_series(returns: DataFrame) -> DataFrame:
    """One row per symbol with its returns as arrays in date order: ``days`` (days
    since 1970) and ``values``. A series is bounded by the trading calendar, and
    one array row travels through joins instead of a row per date."""
    series = (returns.filter(F.col("daily_return").isNotNull()).groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct(F.unix_date(F.to_date("bar_date")).alias("day"), "daily_return"))).alias("s")))
    return series.select("symbol", F.col("s.day").alias("days"), F.col("s.daily_return").alias("values"))


def common_moments(days_a: pd.Series, values_a: pd.Series, days_b: pd.Series, values_b: pd.Series) -> pd.DataFrame:
    """Sample covariance and deviations of two series on their common dates."""
    out = []
    for da, va, db, vb in zip(days_a, values_a, days_b, values_b):
        if da is None or db is None:
            out.append((0, None, None, None))
            continue
        _, ia, ib = np.intersect1d(da, db, return_indices=True)
        n = len(ia)
        if n < 2:
            out.append((n, None, None, None))
            continue
        c = np.cov(np.asarray(va)[ia], np.asarray(vb)[ib])
        out.append((n, c[0, 1], np.sqrt(c[0, 0]), np.sqrt(c[1, 1])))
    return pd.DataFrame(out, columns=["n_dates", "cov", "sd_a", "sd_b"])


def block_moments(pairs: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """:func:`common_moments` of many pairs of a few symbols at once. Matrix products
    over the symbols' centred series give the sums; pairs that rounding could
    decide (constant or not finite on their common dates) are measured one by one."""
    place = {symbol: i for i, symbol in enumerate(series["symbol"])}
    a, b = (pairs[c].map(lambda x: place.get(x, len(place))).to_numpy(np.int64) for c in ("symbol_a", "symbol_b"))
    days = np.unique(np.concatenate([np.zeros(0, np.int64), *series["days"]]))
    x, has = np.zeros((2, len(series) + 1, len(days)))  # the last row stands for symbols without returns
    for i, (own, values) in enumerate(zip(series["days"], series["values"])):
        day, first = np.unique(own, return_index=True)
        at = np.searchsorted(days, day)
        x[i, at], has[i, at] = values[first] - np.mean(values), 1
    with np.errstate(invalid="ignore", divide="ignore"):
        n, sums, squares = (has @ has.T)[a, b], x @ has.T, (x * x) @ has.T
        gap_a, gap_b = squares[a, b] - sums[a, b] ** 2 / n, squares[b, a] - sums[b, a] ** 2 / n
        cov = ((x @ x.T)[a, b] - sums[a, b] * sums[b, a] / n) / (n - 1)
        sound = np.isfinite(cov) & (gap_a > 1e-6 * squares[a, b]) & (gap_b > 1e-6 * squares[b, a])
        out = pairs[["symbol_a", "symbol_b"]].assign(
            n_dates=n, cov=cov, sd_a=np.sqrt(gap_a / (n - 1)), sd_b=np.sqrt(gap_b / (n - 1)))
    out.loc[n < 2, ["cov", "sd_a", "sd_b"]] = np.nan
    again = np.flatnonzero(~sound & (n > 1))
    if len(again):
        sides = [series[c].iloc[at[again]] for at in (a, b) for c in ("days", "values")]
        out.iloc[again, 2:] = common_moments(*sides).to_numpy(dtype=np.float64)
    return out.astype({"n_dates": np.int64})


def _pair_moments(pairs: DataFrame, returns: DataFrame, block_symbols: int = 500) -> DataFrame:
    """Moments of each pair. Symbols are dealt into blocks, and every series travels
    once to each pair of blocks that has its own, not once for every pair."""
    spark = returns.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(math.sqrt(2 * tasks)), math.ceil(returns.select("symbol").distinct().count() / block_symbols))

    def block(symbol: str) -> Column:
        return F.pmod(F.xxhash64(symbol), F.lit(blocks)).cast("int")

    def cell(one: Column, other: Column) -> list[Column]:
        return [F.least(one, other).alias("low"), F.greatest(one, other).alias("high")]

    met = pairs.select("symbol_a", "symbol_b", *cell(block("symbol_a"), block("symbol_b")))
    series = (symbol_series(returns).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select("symbol", "days", "values", *cell(block("symbol"), F.col("other"))))
    return (met.groupBy("low", "high").cogroup(series.groupBy("low", "high"))
            .applyInPandas(block_moments, "symbol_a string, symbol_b string, n_dates bigint, cov double, sd_a double, sd_b double"))


def correlation_matrix(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Pearson correlation (3 dp) of returns on common dates for each held pair.

    NULL with fewer than two common dates or a constant column.
    """
    m = _pair_moments(held_pairs(holdings), returns)
    # A constant series may leave a deviation of rounding error.
    varies = (F.col("sd_a") > 1e-15) & (F.col("sd_b") > 1e-15)
    return m.select("symbol_a", "symbol_b", "n_dates",
                    F.round(F.when(varies, F.col("cov") / (F.col("sd_a") * F.col("sd_b"))), 3).alias("correlation"))


def covariance_matrix(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Sample covariance on pairwise common dates for held pairs and each held
    symbol with itself (its sample variance)."""
    m = _pair_moments(held_pairs(holdings, include_self=True), returns)
    return m.select("symbol_a", "symbol_b", "n_dates", F.col("cov").alias("covariance"))
