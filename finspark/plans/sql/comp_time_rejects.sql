WITH checked AS (
  SELECT *,
    CASE WHEN ssn IS NULL OR length(ssn) <> 9 THEN 'BAD_ID'
         WHEN NOT coalesce(regexp_full_match(pp_end_date, '[0-9]{8}'), false)
              OR try_strptime(pp_end_date, '%Y%m%d') IS NULL
              OR NOT coalesce(regexp_full_match(daily_date_earned, '[0-9]{8}'), false)
              OR try_strptime(daily_date_earned, '%Y%m%d') IS NULL THEN 'BAD_DATE' END AS reject_reason
  FROM comp_time_rows
)
SELECT ssn, emp_name, current_acct, current_org, flsa_status, comp_time_cur_bal, comp_time_year_earned,
  pp_end_date, daily_date_earned, comp_time_rate, comp_time_hours, comp_time_undef, reject_reason FROM checked WHERE reject_reason IS NOT NULL
