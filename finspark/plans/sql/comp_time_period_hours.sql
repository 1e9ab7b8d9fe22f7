WITH accepted AS (
  SELECT *, row_number() OVER () AS row_id, CAST(try_strptime(daily_date_earned, '%Y%m%d') AS DATE) AS earned FROM comp_time_rows
  WHERE length(ssn) = 9 AND regexp_full_match(pp_end_date, '[0-9]{8}') AND try_strptime(pp_end_date, '%Y%m%d') IS NOT NULL
    AND regexp_full_match(daily_date_earned, '[0-9]{8}') AND try_strptime(daily_date_earned, '%Y%m%d') IS NOT NULL
), placed AS (
  SELECT a.*, p.pp_end_year, p.pp_num FROM accepted a
  LEFT JOIN pay_periods p ON a.earned BETWEEN CAST(p.pp_start_dte AS DATE) AND CAST(p.pp_end_dte AS DATE)
  QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY p.pp_end_year DESC, p.pp_num DESC) = 1
)
SELECT ssn, pp_end_year, pp_num, count(*) AS row_count, sum(comp_time_hours) AS hours, sum(comp_time_hours * comp_time_rate) AS value
FROM placed GROUP BY ALL
