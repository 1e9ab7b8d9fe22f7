SELECT ssn, emp_name, CAST(CASE WHEN length(ssn) = 9 THEN 1 ELSE 0 END AS INTEGER) AS valid_record_flag FROM comp_time_rows
