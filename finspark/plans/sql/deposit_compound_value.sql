WITH r AS (SELECT *, CASE WHEN principal IS NULL OR annual_rate_pct IS NULL OR years IS NULL THEN 'MISSING'
  WHEN times_per_year IS NULL OR times_per_year <= 0 THEN 'BAD_FREQUENCY'
  WHEN principal < 0 OR annual_rate_pct < 0 OR years < 0 THEN 'NEGATIVE_ARGUMENT' END AS reason FROM deposit_book)
SELECT deposit_id, CASE WHEN reason IS NULL THEN principal * pow(1 + annual_rate_pct / 100 / times_per_year, times_per_year * years) END AS value, reason FROM r
