-- uses: clean_products, tracked_codes
WITH sold AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, productcode,
           sum(quantity) AS quantity
    FROM clean_products
    GROUP BY ALL
)
SELECT *, quantity / sum(quantity) OVER (PARTITION BY store, month_start) AS unit_share,
       productcode IN (SELECT productcode FROM tracked_codes) AS tracked,
       row_number() OVER (PARTITION BY store, month_start ORDER BY quantity DESC, productcode)
           ::INTEGER AS place
FROM sold
WHERE quantity > 0
QUALIFY place <= 5
