WITH latest AS (
    SELECT empcode AS card_key, 'employee' AS kind,
           coalesce(TRY_CAST(trunc(wtspnumber) AS HUGEINT)::VARCHAR, '2025550199') AS phone,
           src_order
    FROM employeedata
    WHERE empcode <> ''
    QUALIFY row_number() OVER (PARTITION BY empcode ORDER BY src_order DESC) = 1
), aliased AS (
    SELECT * REPLACE ('107' AS card_key) FROM latest WHERE latest.card_key = 'E107'
)
SELECT * FROM latest ANTI JOIN aliased USING (card_key)
UNION ALL
SELECT * FROM aliased
