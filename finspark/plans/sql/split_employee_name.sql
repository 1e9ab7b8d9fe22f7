SELECT ssn, emp_name, string_split(emp_name, ',')[1] AS name_1,
  CASE WHEN len(string_split(emp_name, ',')) >= 2 THEN string_split(emp_name, ',')[2] END AS name_2 FROM comp_time_rows
