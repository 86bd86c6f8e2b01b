-- uses: code_texts
WITH entries AS (
    SELECT number AS store, src_order, branch, asms,
           TRY_CAST(trunc(phonenumber) AS HUGEINT)::VARCHAR AS phone,
           row_number() OVER (PARTITION BY store ORDER BY src_order)
               - row_number() OVER (PARTITION BY store, branch, asms, phone ORDER BY src_order)
               AS run
    FROM store_master
    JOIN code_texts ON text = storecode
), versions AS (
    SELECT store, branch, asms, phone, min(src_order) AS from_order, count(*) AS entries
    FROM entries
    GROUP BY store, branch, asms, phone, run
)
SELECT *, (row_number() OVER history)::INTEGER AS version_no,
       lead(from_order) OVER history AS to_order, to_order IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY store ORDER BY from_order)
