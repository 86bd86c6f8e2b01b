-- uses: clean_sales
WITH every_row AS (
    SELECT billdate, store, count(*) AS row_count, sum(amount)::BIGINT AS amount
    FROM clean_sales
    GROUP BY ALL
), each_once AS (
    SELECT billdate, alternatestorecode AS store, count(*) AS sessions,
           coalesce(sum(TRY_CAST(trunc(amount) AS BIGINT)), 0)::BIGINT AS amount_once
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM sales_details)
    GROUP BY ALL
)
SELECT billdate, store, row_count, row_count - sessions AS extra_rows, amount, amount_once
FROM every_row
JOIN each_once USING (billdate, store)
WHERE row_count > sessions
