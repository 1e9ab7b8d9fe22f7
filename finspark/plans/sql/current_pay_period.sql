SELECT pp_end_year, pp_num, CAST(pp_end_year * 100 + pp_num AS INTEGER) AS pp_year_num, pp_start_dte, pp_end_dte, pay_dte
FROM pay_periods WHERE curr_pp_flag = 'Y' ORDER BY pp_end_dte DESC, pp_end_year DESC, pp_num DESC LIMIT 1
