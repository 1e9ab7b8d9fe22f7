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
SELECT * FROM alloc
