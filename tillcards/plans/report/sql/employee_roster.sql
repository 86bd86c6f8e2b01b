-- uses: code_texts
SELECT number AS empcode, src_order, empname,
       TRY_CAST(trunc(wtspnumber) AS HUGEINT)::VARCHAR AS wtspnumber,
       count(*) OVER (PARTITION BY number) AS entries
FROM employeedata AS e
JOIN code_texts ON text = if(e.empcode = 'E107', '107', e.empcode)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY src_order) = 1
