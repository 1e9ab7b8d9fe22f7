WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, held AS (SELECT DISTINCT portfolio_id, symbol FROM holdings WHERE symbol IS NOT NULL),
pairs AS (SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b FROM held a JOIN held b USING (portfolio_id) WHERE a.symbol < b.symbol),
j AS (SELECT p.symbol_a, p.symbol_b, ra.daily_return AS ra, rb.daily_return AS rb FROM pairs p
  JOIN returns ra ON ra.symbol = p.symbol_a JOIN returns rb ON rb.symbol = p.symbol_b AND rb.bar_date = ra.bar_date
  WHERE ra.daily_return IS NOT NULL AND rb.daily_return IS NOT NULL),
agg AS (SELECT symbol_a, symbol_b, count(*) AS n, covar_samp(ra, rb) AS cov, stddev_samp(ra) AS sa, stddev_samp(rb) AS sb FROM j GROUP BY ALL)
SELECT p.symbol_a, p.symbol_b, coalesce(n, 0) AS n_dates,
  round(CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN cov / (sa * sb) END, 3) AS correlation
FROM pairs p LEFT JOIN agg USING (symbol_a, symbol_b)
