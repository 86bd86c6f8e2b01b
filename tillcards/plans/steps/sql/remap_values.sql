SELECT * REPLACE (if(empcode = 'E107', '107', empcode) AS empcode) FROM employeedata
