-- uses: join_employee_periods, store_entries
SELECT * FROM join_employee_periods JOIN store_entries USING (store)
