-- uses: employee_scorecard_history, code_texts
SELECT 'employee' AS kind, coalesce(number::VARCHAR, empcode) AS card_key, history.*
FROM employee_scorecard_history AS history
LEFT JOIN code_texts ON text = empcode
