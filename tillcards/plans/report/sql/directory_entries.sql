-- uses: store_directory, employee_directory
SELECT * FROM store_directory ANTI JOIN employee_directory USING (card_key)
UNION ALL
SELECT * FROM employee_directory
