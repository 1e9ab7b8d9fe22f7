WITH checked AS (
  SELECT *,
    CASE WHEN ssn IS NULL OR length(ssn) <> 9 THEN 'BAD_ID'
         WHEN NOT coalesce(regexp_full_match(pp_end_date, '[0-9]{8}'), false)
              OR try_strptime(pp_end_date, '%Y%m%d') IS NULL
              OR NOT coalesce(regexp_full_match(daily_date_earned, '[0-9]{8}'), false)
              OR try_strptime(daily_date_earned, '%Y%m%d') IS NULL THEN 'BAD_DATE' END AS reject_reason
  FROM comp_time_rows
)
, p AS (SELECT pp_end_year, pp_num FROM pay_periods WHERE curr_pp_flag = 'Y'
  ORDER BY pp_end_dte DESC, pp_end_year DESC, pp_num DESC LIMIT 1)
SELECT p.pp_end_year, p.pp_num, CAST(p.pp_end_year * 100 + p.pp_num AS INTEGER) AS pp_year_num, ssn, emp_name, current_acct, current_org,
  flsa_status, comp_time_cur_bal, comp_time_year_earned, CAST(strptime(pp_end_date, '%Y%m%d') AS DATE) AS pp_end_date,
  CAST(strptime(daily_date_earned, '%Y%m%d') AS DATE) AS daily_date_earned, comp_time_rate, comp_time_hours, comp_time_undef
FROM checked, p WHERE reject_reason IS NULL
