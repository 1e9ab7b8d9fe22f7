SELECT deposit_id,
  CASE WHEN principal IS NULL OR annual_rate_pct IS NULL OR years IS NULL OR principal < 0 OR annual_rate_pct < 0 OR years < 0 THEN NULL
       ELSE principal * annual_rate_pct * years / 100 END AS interest,
  CASE WHEN principal IS NULL OR annual_rate_pct IS NULL OR years IS NULL THEN 'MISSING'
       WHEN principal < 0 OR annual_rate_pct < 0 OR years < 0 THEN 'NEGATIVE_ARGUMENT' END AS reason FROM deposit_book
