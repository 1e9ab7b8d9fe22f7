WITH book AS (SELECT account_id, coalesce(balance, 0) AS opening FROM bank_accounts),
req AS (
  SELECT t.*, f.opening,
    CASE WHEN t.amount IS NULL OR t.amount <= 0 THEN 'REJECTED_AMOUNT'
         WHEN t.from_account IS NULL OR t.to_account IS NULL OR f.account_id IS NULL OR o.account_id IS NULL
         THEN 'REJECTED_ACCOUNT' END AS status0
  FROM transfer_requests t LEFT JOIN book f ON t.from_account = f.account_id
  LEFT JOIN book o ON t.to_account = o.account_id
), run AS (
  SELECT *, sum(CAST(amount AS DECIMAL(38, 9))) OVER (PARTITION BY from_account ORDER BY transfer_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM req WHERE status0 IS NULL
)
SELECT transfer_id, from_account, to_account, amount,
       CASE WHEN running <= CAST(opening AS DECIMAL(38, 9)) THEN 'ACCEPTED' ELSE 'REJECTED_FUNDS' END AS status
FROM run
UNION ALL
SELECT transfer_id, from_account, to_account, amount, status0 FROM req WHERE status0 IS NOT NULL
