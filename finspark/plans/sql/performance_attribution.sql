WITH lots AS (
  SELECT portfolio_id, sector, shares * purchase_price AS c, shares * current_price - shares * purchase_price AS g FROM holdings
), good AS (SELECT * FROM lots WHERE sector IS NOT NULL AND c > 0 AND NOT isnan(c) AND g IS NOT NULL AND NOT isnan(g)
), sectors AS (SELECT sector, sum(c) / (SELECT sum(c) FROM good) AS weight, sum(g) / sum(c) AS ret FROM good GROUP BY sector
), own AS (SELECT portfolio_id, sector, sum(c) AS c, sum(g) AS g FROM good GROUP BY ALL
), totals AS (SELECT portfolio_id, sum(c) AS total FROM good GROUP BY ALL
), joined AS (
  SELECT t.portfolio_id, s.sector, coalesce(o.c / t.total, 0) AS weight, s.weight AS benchmark_weight, o.g / o.c AS sector_return, s.ret AS benchmark_return
  FROM totals t CROSS JOIN sectors s LEFT JOIN own o ON o.portfolio_id = t.portfolio_id AND o.sector = s.sector
)
SELECT *, (weight - benchmark_weight) * (benchmark_return - (SELECT sum(g) / sum(c) FROM good)) AS allocation_effect,
  coalesce(weight * (sector_return - benchmark_return), 0) AS selection_effect
FROM joined
