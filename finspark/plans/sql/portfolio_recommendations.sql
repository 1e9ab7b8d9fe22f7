WITH pos AS (
  SELECT portfolio_id, symbol, sector, shares,
         shares * current_price AS position_value, shares * purchase_price AS cost_basis,
         shares * current_price - shares * purchase_price AS gain_loss,
         CASE WHEN shares * purchase_price <> 0
              THEN (shares * current_price - shares * purchase_price) / (shares * purchase_price) * 100 END AS gain_loss_pct
  FROM holdings
)
, sec AS (
  SELECT portfolio_id, sector, round(sum(position_value), 2) AS total_value, round(sum(cost_basis), 2) AS total_cost,
         round(sum(gain_loss), 2) AS total_gain_loss
  FROM pos WHERE sector IS NOT NULL GROUP BY ALL
), alloc AS (
  SELECT *, round(CASE WHEN sum(total_value) OVER (PARTITION BY portfolio_id) <> 0
    THEN total_value / sum(total_value) OVER (PARTITION BY portfolio_id) * 100 END, 2) AS allocation_pct
  FROM sec
)
, summ AS (
  SELECT portfolio_id, round(CASE WHEN sum(cost_basis) <> 0 THEN sum(gain_loss) / sum(cost_basis) * 100 END, 2) AS ret,
         count(*) AS n FROM pos GROUP BY portfolio_id),
al AS (SELECT portfolio_id, count(*) AS sectors, max(allocation_pct) AS top FROM alloc GROUP BY portfolio_id),
rules AS (
  SELECT s.portfolio_id, 1 AS o, 'FEW_SECTORS' AS code FROM summ s LEFT JOIN al a USING (portfolio_id) WHERE coalesce(a.sectors, 0) < 3
  UNION ALL SELECT s.portfolio_id, 2, 'CONCENTRATED_SECTOR' FROM summ s JOIN al a USING (portfolio_id) WHERE a.top > 50
  UNION ALL SELECT portfolio_id, 3, 'NEGATIVE_RETURN' FROM summ WHERE ret < 0
  UNION ALL SELECT portfolio_id, 4, 'FEW_HOLDINGS' FROM summ WHERE n < 5),
allr AS (SELECT * FROM rules UNION ALL
  SELECT portfolio_id, 9, 'BALANCED' FROM summ WHERE portfolio_id NOT IN (SELECT portfolio_id FROM rules))
SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY o) AS INTEGER) AS rule_order, code AS rule_code FROM allr
