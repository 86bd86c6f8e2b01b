-- uses: store_day_sales, day_targets
WITH scored AS (
    SELECT store, billdate, target - amount AS short,
           max(billdate) OVER (PARTITION BY store) AS last_scored,
           row_number() OVER (PARTITION BY store ORDER BY billdate)
               - row_number() OVER (PARTITION BY store, amount < target ORDER BY billdate) AS run
    FROM store_day_sales
    JOIN day_targets USING (billdate, store)
    WHERE target > 0
)
SELECT store, min(billdate) AS start_date, max(billdate) AS end_date, count(*) AS miss_days,
       sum(short)::BIGINT AS shortfall, end_date = last_scored AS ongoing
FROM scored
WHERE short > 0
GROUP BY store, run, last_scored
HAVING count(*) >= 3
