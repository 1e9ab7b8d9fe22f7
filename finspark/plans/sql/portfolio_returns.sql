WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, lots AS (SELECT portfolio_id, symbol, sum(shares * current_price) AS v FROM holdings
  WHERE symbol IS NOT NULL AND shares * current_price IS NOT NULL GROUP BY ALL),
w AS (SELECT portfolio_id, symbol, v / sum(v) OVER (PARTITION BY portfolio_id) AS w, count(*) OVER (PARTITION BY portfolio_id) AS k,
  sum(v) OVER (PARTITION BY portfolio_id) AS tot FROM lots),
j AS (SELECT w.portfolio_id, r.bar_date, count(*) AS c, max(w.k) AS k, sum(w.w * r.daily_return) AS pr
  FROM w JOIN returns r USING (symbol) WHERE r.daily_return IS NOT NULL AND w.tot <> 0 GROUP BY ALL)
SELECT portfolio_id, bar_date, pr AS portfolio_return FROM j WHERE c = k
