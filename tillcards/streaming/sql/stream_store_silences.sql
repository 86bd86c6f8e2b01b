WITH loads AS (
    SELECT DISTINCT alternatestorecode AS store, loaded_at AS silent_from
    FROM sales_details
    WHERE alternatestorecode IS NOT NULL AND loaded_at < TIMESTAMP '2024-04-01'
), gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY store ORDER BY silent_from) AS resumed_at,
           coalesce(resumed_at, TIMESTAMP '2024-04-01') AS until
    FROM loads
)
SELECT store, silent_from, resumed_at, date_sub('second', silent_from, until) AS silent_seconds
FROM gaps
WHERE until > silent_from + INTERVAL 48 HOUR
