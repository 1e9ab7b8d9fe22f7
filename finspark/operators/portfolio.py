"""Holdings analytics: lot valuation and per-portfolio summaries, sector
allocation, value-weighted return, gain distribution and rule-based advice.

Every job returns one row per portfolio (or portfolio and sector) across all
portfolios at once. All of them are grouped aggregates with partial
aggregation before the shuffle, so a ticker or portfolio with many lots costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finspark.operators.scan import exact_percentiles


def position_metrics(holdings: DataFrame) -> DataFrame:
    """Value, cost, gain and gain % of every lot (lots are not merged)."""
    value = F.col("shares") * F.col("current_price")
    cost = F.col("shares") * F.col("purchase_price")
    gain = value - cost
    pct = F.when(cost != 0, gain / cost * 100.0)
    return holdings.select("portfolio_id", "symbol", "sector", "shares",
                           value.alias("position_value"), cost.alias("cost_basis"),
                           gain.alias("gain_loss"), pct.alias("gain_loss_pct"))


def sector_aggregate(positions: DataFrame) -> DataFrame:
    """Value, gain, unweighted mean gain % and lot count per portfolio and sector."""
    return positions.groupBy("portfolio_id", "sector").agg(
        F.sum("position_value").alias("total_value"),
        F.sum("gain_loss").alias("total_gain_loss"),
        F.avg("gain_loss_pct").alias("avg_gain_loss_pct"),
        F.count("symbol").alias("num_holdings"))


def portfolio_summary(positions: DataFrame) -> DataFrame:
    """Totals, return %, lot count and best / worst symbol per portfolio.

    Best and worst are ``min`` over a struct ordering key (gain % negated for
    the best, then NULL symbol last, then symbol), so ties go to the lowest
    symbol without a sort or a window.
    """
    pct = F.col("gain_loss_pct")
    has = pct.isNotNull()
    tail = [F.col("symbol").isNull().alias("n"), F.col("symbol").alias("s")]
    agg = positions.groupBy("portfolio_id").agg(
        F.sum("position_value").alias("__v"), F.sum("cost_basis").alias("__c"),
        F.sum("gain_loss").alias("__g"), F.count(F.lit(1)).alias("num_holdings"),
        F.min(F.when(has, F.struct((-pct).alias("p"), *tail))).alias("__best"),
        F.min(F.when(has, F.struct(pct.alias("p"), *tail))).alias("__worst"))
    ret = F.when(F.col("__c") != 0, F.col("__g") / F.col("__c") * 100.0)
    return agg.select("portfolio_id", F.round("__v", 2).alias("total_value"),
                      F.round("__c", 2).alias("total_cost"), F.round("__g", 2).alias("total_gain_loss"),
                      F.round(ret, 2).alias("total_return_pct"), "num_holdings",
                      F.col("__best.s").alias("best_symbol"), F.col("__worst.s").alias("worst_symbol"))


def sector_allocation(positions: DataFrame) -> DataFrame:
    """Sector value, cost, gain (2 dp) and share of the portfolio's rounded value.

    The portfolio total is a window sum over the already aggregated sector rows
    (a handful per portfolio), not over lots.
    """
    sec = (positions.filter(F.col("sector").isNotNull())
           .groupBy("portfolio_id", "sector")
           .agg(F.round(F.sum("position_value"), 2).alias("total_value"),
                F.round(F.sum("cost_basis"), 2).alias("total_cost"),
                F.round(F.sum("gain_loss"), 2).alias("total_gain_loss")))
    port = F.sum("total_value").over(Window.partitionBy("portfolio_id"))
    return sec.select("portfolio_id", "sector", "total_value", "total_cost", "total_gain_loss",
                      F.round(F.when(port != 0, F.col("total_value") / port * 100.0), 2).alias("allocation_pct"))


def weighted_metrics(positions: DataFrame) -> DataFrame:
    """Value-weighted mean gain %, sample sd of lot gain %, and their ratio (2 dp)."""
    v, g = F.col("position_value"), F.col("gain_loss_pct")
    agg = positions.groupBy("portfolio_id").agg(
        F.sum(F.when(v.isNotNull() & g.isNotNull(), v * g)).alias("__vg"),
        F.sum(v).alias("__v"), F.stddev_samp(g).alias("__sd"))
    wr = F.try_divide(F.col("__vg"), F.col("__v"))
    ratio = F.when(F.col("__sd") > 0, wr / F.col("__sd")).otherwise(F.lit(0.0))
    return agg.select("portfolio_id", F.round(wr, 2).alias("weighted_return"),
                      F.round("__sd", 2).alias("volatility"), F.round(ratio, 2).alias("ratio"))


def performance_distribution(positions: DataFrame) -> DataFrame:
    """Mean, median, sd, extremes, skewness, excess kurtosis and win / loss counts
    of lot gain % per portfolio (population moments for the shape).

    The moments are partial aggregates; the median comes from the parallel
    prefix scan (:func:`exact_percentiles`) rather than an aggregate that holds
    a portfolio's values in one task.
    """
    g = F.col("gain_loss_pct")
    valid = positions.filter(g.isNotNull())
    moments = valid.groupBy("portfolio_id").agg(
        F.avg(g).alias("mean_return"),
        F.stddev_samp(g).alias("std_return"), F.min(g).alias("min_return"), F.max(g).alias("max_return"),
        F.skewness(g).alias("skewness"), F.kurtosis(g).alias("kurtosis"),
        F.count_if(g > 0).alias("positive_count"), F.count_if(g < 0).alias("negative_count"))
    median = exact_percentiles(valid, ["portfolio_id"], "gain_loss_pct", {"median_return": 0.5}, count_name=None)
    agg = moments.join(median, "portfolio_id")
    return agg.select("portfolio_id", *[F.round(c, 2).alias(c) for c in
                      ("mean_return", "median_return", "std_return", "min_return", "max_return",
                       "skewness", "kurtosis")], "positive_count", "negative_count")


RULES = ("FEW_SECTORS", "CONCENTRATED_SECTOR", "NEGATIVE_RETURN", "FEW_HOLDINGS")


def recommendations(summary: DataFrame, allocation: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One row per rule a portfolio breaks, in rule order, or one ``BALANCED`` row.

    Rules: fewer than 3 sectors; a sector above 50 %; negative return; fewer
    than 5 lots. The rule codes of a portfolio are built as an array and
    exploded with their position.
    """
    alloc = allocation.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("__sectors"), F.max("allocation_pct").alias("__top"))
    base = (portfolios.select("portfolio_id").distinct()
            .join(summary.select("portfolio_id", "total_return_pct", "num_holdings"), "portfolio_id", "left")
            .join(alloc, "portfolio_id", "left"))
    codes = F.array_compact(F.array(
        F.when(F.coalesce(F.col("__sectors"), F.lit(0)) < 3, F.lit(RULES[0])),
        F.when(F.col("__top") > 50, F.lit(RULES[1])),
        F.when(F.col("total_return_pct") < 0, F.lit(RULES[2])),
        F.when(F.coalesce(F.col("num_holdings"), F.lit(0)) < 5, F.lit(RULES[3]))))
    codes = F.when(F.size(codes) == 0, F.array(F.lit("BALANCED"))).otherwise(codes)
    return (base.select("portfolio_id", F.posexplode(codes).alias("__pos", "rule_code"))
            .select("portfolio_id", (F.col("__pos") + 1).cast("int").alias("rule_order"), "rule_code"))


def performance_attribution(positions: DataFrame) -> DataFrame:
    """How far each portfolio is ahead of all portfolios together, by the sectors it
    chose (``allocation_effect``) and by its lots within them (``selection_effect``).

    Lots need a sector, a positive cost and a gain. Every portfolio gets a row for each
    sector that any portfolio holds. Lots are summed up by portfolio and sector first;
    only the list of sectors, one entry for each, reaches all rows."""
    gain, cost = F.col("gain_loss"), F.col("cost_basis")
    lots = positions.filter(F.col("sector").isNotNull() & (cost > 0) & ~F.isnan(cost) & gain.isNotNull() & ~F.isnan(gain))
    held = lots.groupBy("portfolio_id", "sector").agg(F.sum("cost_basis").alias("c"), F.sum("gain_loss").alias("g"))
    pooled = held.groupBy("sector").agg(F.sum("c").alias("c"), F.sum("g").alias("g"))
    sectors = pooled.agg(F.struct(F.sum("c").alias("c"), F.sum("g").alias("g"), F.collect_list(F.struct("sector", "c", "g")).alias("each"))).scalar()
    own = held.groupBy("portfolio_id").agg(F.sum("c").alias("total"), F.map_from_entries(F.collect_list(F.struct("sector", F.struct("c", "g")))).alias("held"))
    rows = own.withColumn("all", sectors).select("*", F.explode("all.each").alias("s")).withColumn("mine", F.try_element_at("held", F.col("s.sector")))
    out = rows.select(
        "portfolio_id", "s.sector", F.coalesce(F.col("mine.c") / F.col("total"), F.lit(0.0)).alias("weight"),
        (F.col("s.c") / F.col("all.c")).alias("benchmark_weight"), (F.col("mine.g") / F.col("mine.c")).alias("sector_return"),
        (F.col("s.g") / F.col("s.c")).alias("benchmark_return"), (F.col("all.g") / F.col("all.c")).alias("whole"))
    allocation = (F.col("weight") - F.col("benchmark_weight")) * (F.col("benchmark_return") - F.col("whole"))
    selection = F.coalesce(F.col("weight") * (F.col("sector_return") - F.col("benchmark_return")), F.lit(0.0))
    return out.withColumn("allocation_effect", allocation).withColumn("selection_effect", selection).drop("whole")
