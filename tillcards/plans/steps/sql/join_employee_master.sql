-- uses: join_employee_periods, employee_roster, code_texts
SELECT totals.*, empname, wtspnumber
FROM join_employee_periods AS totals
LEFT JOIN code_texts ON text = totals.empcode
LEFT JOIN employee_roster AS roster ON roster.empcode = number
