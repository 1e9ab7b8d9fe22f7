WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, q AS (SELECT symbol, quantile_cont(daily_return, 0.05) AS q, count(*) AS n FROM returns WHERE daily_return IS NOT NULL GROUP BY symbol),
t AS (SELECT r.symbol, avg(r.daily_return) AS tail FROM returns r JOIN q USING (symbol) WHERE r.daily_return <= q.q GROUP BY r.symbol)
SELECT q.symbol, coalesce(-t.tail, 0) AS expected_shortfall FROM q LEFT JOIN t USING (symbol)
