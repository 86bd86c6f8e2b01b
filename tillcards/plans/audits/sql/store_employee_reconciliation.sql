-- uses: clean_sales, unified_targets
WITH sales AS (
    SELECT *, store < 100 AND empcode IS NOT NULL AS attributed,
           (SELECT count(*) FROM unified_targets AS t
            WHERE t.target_date = s.billdate AND t.store = s.store) AS times
    FROM clean_sales AS s
)
SELECT store, date_trunc('month', billdate)::DATE AS month_start,
       sum(amount)::BIGINT AS amount,
       sum(amount * times)::BIGINT AS store_side,
       sum(if(attributed, amount, 0))::BIGINT AS employee_side,
       sum(if(times = 0, amount, 0))::BIGINT AS untargeted,
       sum(if(times = 0, 0, amount * (times - 1)))::BIGINT AS overcounted,
       sum(if(attributed, 0, amount))::BIGINT AS unattributed
FROM sales
GROUP BY ALL
