-- uses: filter_store_range
SELECT empcode, sum(COLUMNS(* EXCLUDE (billdate, store, empcode, loaded_at)))::BIGINT AS "\0"
FROM filter_store_range
WHERE billdate BETWEEN DATE '2024-02-01' AND DATE '2024-02-15'
GROUP BY empcode
