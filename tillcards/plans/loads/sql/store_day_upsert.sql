-- uses: clean_sales, store_day_sales
SELECT *
FROM store_day_sales
JOIN (
    SELECT billdate, store, count(*) AS row_count,
           count(DISTINCT date_trunc('month', loaded_at)) AS batches,
           max(loaded_at) AS last_loaded_at
    FROM clean_sales
    GROUP BY ALL
) USING (billdate, store)
