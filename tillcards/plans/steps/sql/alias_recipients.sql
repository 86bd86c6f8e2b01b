-- uses: employee_directory
SELECT * FROM employee_directory
