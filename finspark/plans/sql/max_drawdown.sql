WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, s AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS pos,
  first_value(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS c1 FROM series),
i AS (SELECT symbol, pos, CASE WHEN c1 <> 0 THEN close / c1 END AS idx FROM s WHERE pos >= 2),
pk AS (SELECT *, max(idx) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM i WHERE idx IS NOT NULL),
dd AS (SELECT *, (peak - idx) / peak AS d FROM pk),
tr AS (SELECT symbol, arg_min(pos, (-d, pos)) AS tpos, max(d) AS md FROM dd GROUP BY symbol),
pp AS (SELECT tr.symbol, tr.tpos, tr.md, t.idx AS tv, t.peak AS pv,
  (SELECT min(p.pos) FROM dd p WHERE p.symbol = tr.symbol AND p.pos <= tr.tpos AND p.idx = t.peak) AS ppos
  FROM tr JOIN dd t ON t.symbol = tr.symbol AND t.pos = tr.tpos)
SELECT x.symbol, coalesce(round(pp.md, 4), 0) AS max_drawdown, round(pp.pv, 2) AS peak_value, round(pp.tv, 2) AS trough_value,
  CAST(pp.tpos - pp.ppos AS INTEGER) AS recovery_period
FROM (SELECT DISTINCT symbol FROM series) x LEFT JOIN pp USING (symbol)
