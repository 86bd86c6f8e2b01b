-- uses: date_texts, code_texts
-- Every value as text, with the name and type of its column.
WITH cells AS (
    SELECT 'sales_details' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM sales_details)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'offer_otc_sale' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM offer_otc_sale)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'target_till_dec' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM target_till_dec)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'offer_otc_target' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM offer_otc_target)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fofo_targets' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM fofo_targets)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_master' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM store_master)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employeedata' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), value: COLUMNS(*)::VARCHAR} FROM employeedata)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT *,
           CASE WHEN cell.kind = 'DOUBLE' THEN NOT isfinite(TRY_CAST(cell.value AS DOUBLE))
                WHEN cell.kind <> 'VARCHAR' THEN false
                WHEN column_name IN ('target_date', 'billdate')
                    THEN cell.value NOT IN (SELECT text FROM date_texts)
                WHEN column_name IN ('productcode', 'storecode', 'empcode')
                    THEN cell.value NOT IN (SELECT text FROM code_texts)
                ELSE regexp_full_match(cell.value, ' *')
           END AS unusable
    FROM cells
)
SELECT table_name, column_name, count(cell.kind) AS row_count,
       count(cell.kind) - count(cell.value) AS null_count,
       count(cell.value) FILTER (unusable) AS unusable_count
FROM information_schema.columns
LEFT JOIN judged USING (table_name, column_name)
WHERE table_name IN (
    'sales_details', 'offer_otc_sale', 'target_till_dec', 'offer_otc_target', 'fofo_targets',
    'store_master', 'employeedata'
)
GROUP BY table_name, column_name
