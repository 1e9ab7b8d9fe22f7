WITH checked AS (
  SELECT *,
    CASE WHEN ssn IS NULL OR length(ssn) <> 9 THEN 'BAD_ID'
         WHEN NOT coalesce(regexp_full_match(pp_end_date, '[0-9]{8}'), false)
              OR try_strptime(pp_end_date, '%Y%m%d') IS NULL
              OR NOT coalesce(regexp_full_match(daily_date_earned, '[0-9]{8}'), false)
              OR try_strptime(daily_date_earned, '%Y%m%d') IS NULL THEN 'BAD_DATE' END AS reject_reason
  FROM comp_time_rows
)
SELECT count(*) AS rows_read, count(*) FILTER (WHERE reject_reason IS NULL) AS rows_valid,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rows_rejected, count(*) FILTER (WHERE reject_reason IS NULL) AS rows_loaded,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) * 100.0 / greatest(count(*), 1) AS rejection_rate_pct FROM checked
