WITH pos AS (
  SELECT portfolio_id, symbol, sector, shares,
         shares * current_price AS position_value, shares * purchase_price AS cost_basis,
         shares * current_price - shares * purchase_price AS gain_loss,
         CASE WHEN shares * purchase_price <> 0
              THEN (shares * current_price - shares * purchase_price) / (shares * purchase_price) * 100 END AS gain_loss_pct
  FROM holdings
)
SELECT portfolio_id, round(sum(position_value), 2) AS total_value, round(sum(cost_basis), 2) AS total_cost,
  round(sum(gain_loss), 2) AS total_gain_loss,
  round(CASE WHEN sum(cost_basis) <> 0 THEN sum(gain_loss) / sum(cost_basis) * 100 END, 2) AS total_return_pct,
  count(*) AS num_holdings,
  arg_min_null(symbol, (-gain_loss_pct, symbol IS NULL, symbol)) FILTER (WHERE gain_loss_pct IS NOT NULL) AS best_symbol,
  arg_min_null(symbol, (gain_loss_pct, symbol IS NULL, symbol)) FILTER (WHERE gain_loss_pct IS NOT NULL) AS worst_symbol
FROM pos GROUP BY portfolio_id
