SELECT * FROM employeedata QUALIFY row_number() OVER (PARTITION BY empcode ORDER BY src_order) = 1
