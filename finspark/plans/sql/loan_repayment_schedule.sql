WITH RECURSIVE loans AS (
  SELECT loan_id, opened_on, term_months, annual_rate / 12 AS i, principal,
    CASE WHEN annual_rate = 0 THEN principal / term_months
         ELSE principal * (annual_rate / 12) / (1 - pow(1 + annual_rate / 12, -term_months)) END AS payment
  FROM loan_book WHERE term_months > 0 AND annual_rate IS NOT NULL
), months AS (
  SELECT *, 1 AS month_no, principal AS balance FROM loans WHERE isfinite(payment)
  UNION ALL
  SELECT * REPLACE (month_no + 1 AS month_no, balance - (payment - balance * i) AS balance) FROM months WHERE month_no < term_months
)
SELECT loan_id, month_no, CAST(opened_on + to_months(month_no) AS DATE) AS due_date, balance AS opening_balance, balance * i AS interest,
  payment - balance * i AS principal_paid
FROM months
