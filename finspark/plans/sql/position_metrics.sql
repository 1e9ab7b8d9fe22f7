WITH pos AS (
  SELECT portfolio_id, symbol, sector, shares,
         shares * current_price AS position_value, shares * purchase_price AS cost_basis,
         shares * current_price - shares * purchase_price AS gain_loss,
         CASE WHEN shares * purchase_price <> 0
              THEN (shares * current_price - shares * purchase_price) / (shares * purchase_price) * 100 END AS gain_loss_pct
  FROM holdings
)
SELECT * FROM pos
