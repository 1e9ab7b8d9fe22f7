SELECT *, CASE WHEN txn_amount > 100000 OR isnan(txn_amount) THEN 'HIGH' ELSE 'NORMAL' END AS txn_flag,
  CAST(CASE WHEN txn_amount IS NULL OR isnan(txn_amount) THEN 0 ELSE 1 END AS INTEGER) AS valid_txn FROM card_txns
