WITH pos AS (
  SELECT portfolio_id, symbol, sector, shares,
         shares * current_price AS position_value, shares * purchase_price AS cost_basis,
         shares * current_price - shares * purchase_price AS gain_loss,
         CASE WHEN shares * purchase_price <> 0
              THEN (shares * current_price - shares * purchase_price) / (shares * purchase_price) * 100 END AS gain_loss_pct
  FROM holdings
)
, agg AS (
  SELECT portfolio_id, sum(position_value * gain_loss_pct) / sum(position_value) AS wr, stddev_samp(gain_loss_pct) AS sd
  FROM pos GROUP BY portfolio_id)
SELECT portfolio_id, round(wr, 2) AS weighted_return, round(sd, 2) AS volatility,
  round(CASE WHEN sd > 0 THEN wr / sd ELSE 0 END, 2) AS ratio FROM agg
