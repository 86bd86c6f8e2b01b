-- uses: clean_sales
SELECT billdate, store,
       sum(COLUMNS(* EXCLUDE (billdate, store, empcode, loaded_at)))::BIGINT AS "\0"
FROM clean_sales
GROUP BY billdate, store
