-- uses: clean_sales
SELECT billdate, store, empcode, store < 100 AS reported,
       sum(COLUMNS(* EXCLUDE (billdate, store, empcode, loaded_at, newcustsale, newcustbill)))
           ::BIGINT AS "\0"
FROM clean_sales
WHERE empcode IS NOT NULL
GROUP BY billdate, store, empcode
