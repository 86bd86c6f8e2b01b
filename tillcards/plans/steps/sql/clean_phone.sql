SELECT src_order, empcode, TRY_CAST(trunc(wtspnumber) AS HUGEINT)::VARCHAR AS phone
FROM employeedata
