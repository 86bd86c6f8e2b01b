-- uses: employee_scorecard_history
SELECT * EXCLUDE (store_entry) FROM employee_scorecard_history
