-- uses: code_texts
WITH RECURSIVE entries AS (
    SELECT src_order, empcode, number, TRY_CAST(trunc(wtspnumber) AS HUGEINT) AS phone
    FROM employeedata
    LEFT JOIN code_texts ON text = if(empcode = 'E107', '107', empcode)
    WHERE empcode <> ''
), links AS (
    SELECT a.empcode, b.empcode AS other FROM entries AS a JOIN entries AS b USING (number)
    UNION
    SELECT a.empcode, b.empcode FROM entries AS a JOIN entries AS b USING (phone)
), reach AS (
    SELECT empcode, min(src_order) AS origin FROM entries GROUP BY empcode
    UNION
    SELECT other, origin FROM reach JOIN links USING (empcode)
)
SELECT empcode, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY empcode
