-- uses: employee_period_history
SELECT * FROM employee_period_history WHERE report_date = DATE '2024-03-15'
