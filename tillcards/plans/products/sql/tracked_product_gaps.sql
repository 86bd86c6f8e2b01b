-- uses: store_day_sales, clean_products, tracked_codes
WITH sold AS (
    SELECT store, productcode, max(billdate) AS last_sold, count(DISTINCT billdate) AS days
    FROM clean_products
    WHERE quantity > 0 AND billdate <= DATE '2024-03-15'
    GROUP BY ALL
), trading AS (
    SELECT store, billdate, unnest((SELECT list(productcode) FROM tracked_codes)) AS productcode
    FROM store_day_sales
    WHERE billdate <= DATE '2024-03-15'
)
SELECT store, productcode, last_sold, coalesce(days, 0) AS days_sold, count(*) AS dry_days
FROM trading
LEFT JOIN sold USING (store, productcode)
WHERE last_sold IS NULL OR billdate > last_sold
GROUP BY ALL
HAVING count(*) >= 14
