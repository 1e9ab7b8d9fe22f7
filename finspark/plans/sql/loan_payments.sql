WITH r AS (SELECT *, annual_rate / 12 AS i, CASE WHEN term_months IS NULL OR term_months <= 0 THEN 'BAD_TERM'
  WHEN annual_rate IS NULL THEN 'MISSING' END AS reason FROM loan_book),
p AS (SELECT loan_id, account_id, CASE WHEN reason IS NULL THEN CASE WHEN i = 0 THEN principal / term_months
  ELSE principal * i * pow(1 + i, term_months) / (pow(1 + i, term_months) - 1) END END AS payment, reason FROM r)
SELECT * FROM p
