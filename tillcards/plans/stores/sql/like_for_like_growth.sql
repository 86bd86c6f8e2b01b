-- uses: store_day_sales
WITH bases AS (SELECT billdate + 28 AS billdate, store, amount AS base FROM store_day_sales),
days AS (
    SELECT billdate, count(amount + base) AS comparable_stores,
           count(*) - count(base) AS added_stores, count(*) - count(amount) AS lost_stores,
           sum(amount)::BIGINT AS amount, sum(base)::BIGINT AS base_amount,
           coalesce(sum(amount) FILTER (base IS NOT NULL), 0)::BIGINT AS comparable_amount,
           coalesce(sum(base) FILTER (amount IS NOT NULL), 0)::BIGINT AS comparable_base
    FROM store_day_sales
    FULL JOIN bases USING (billdate, store)
    GROUP BY billdate
)
SELECT *, CASE WHEN base_amount > 0 THEN 100 * (amount - base_amount) / base_amount END AS growth,
       CASE WHEN comparable_base > 0
            THEN 100 * (comparable_amount - comparable_base) / comparable_base
       END AS comparable_growth
FROM days
WHERE amount IS NOT NULL AND base_amount IS NOT NULL
