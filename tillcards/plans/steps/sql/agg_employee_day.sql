-- uses: employee_day_sales
SELECT * EXCLUDE (reported) FROM employee_day_sales WHERE reported AND billdate = DATE '2024-03-15'
