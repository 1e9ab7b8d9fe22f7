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
  FROM w JOIN returns r USING (symbol) WHERE r.daily_return IS NOT NULL AND w.tot <> 0 GROUP BY ALL),
pr AS (SELECT portfolio_id, bar_date, pr AS r FROM j WHERE c = k),
g AS (
  SELECT portfolio_id, CAST(row_number() OVER w + 1 AS BIGINT) AS pos,
         product(1 + r) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
  FROM pr WINDOW w AS (PARTITION BY portfolio_id ORDER BY bar_date)
  UNION ALL SELECT DISTINCT portfolio_id, 1, 1.0 FROM pr
),
pk AS (SELECT *, max(idx) OVER (PARTITION BY portfolio_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM g),
dd AS (SELECT *, (peak - idx) / peak AS d FROM pk),
tr AS (SELECT portfolio_id, arg_min(pos, (-d, pos)) AS tpos, max(d) AS md FROM dd GROUP BY portfolio_id),
pp AS (SELECT tr.portfolio_id, tr.tpos, tr.md, t.idx AS tv, t.peak AS pv,
  (SELECT min(p.pos) FROM dd p WHERE p.portfolio_id = tr.portfolio_id AND p.pos <= tr.tpos AND p.idx = t.peak) AS ppos
  FROM tr JOIN dd t ON t.portfolio_id = tr.portfolio_id AND t.pos = tr.tpos)
SELECT portfolio_id, round(md, 4) AS max_drawdown, round(pv, 2) AS peak_value, round(tv, 2) AS trough_value,
  CAST(tpos - ppos AS INTEGER) AS recovery_period FROM pp
