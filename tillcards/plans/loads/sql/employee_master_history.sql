WITH entries AS (
    SELECT empcode, src_order, empname, TRY_CAST(trunc(wtspnumber) AS HUGEINT)::VARCHAR AS phone,
           row_number() OVER (PARTITION BY empcode ORDER BY src_order)
               - row_number() OVER (PARTITION BY empcode, empname, phone ORDER BY src_order) AS run
    FROM employeedata
    WHERE empcode <> ''
), versions AS (
    SELECT empcode, empname, phone, min(src_order) AS from_order, count(*) AS entries
    FROM entries
    GROUP BY empcode, empname, phone, run
)
SELECT *, (row_number() OVER history)::INTEGER AS version_no,
       lead(from_order) OVER history AS to_order, to_order IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY empcode ORDER BY from_order)
