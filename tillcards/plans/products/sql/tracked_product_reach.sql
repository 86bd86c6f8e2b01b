-- uses: clean_sales, clean_products, tracked_codes
WITH trading AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, sum(billnumber) AS bills
    FROM clean_sales
    GROUP BY ALL
), sold AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, productcode,
           sum(quantity) AS units
    FROM clean_products
    GROUP BY ALL
)
SELECT month_start, productcode, count(*) AS trading_stores,
       count(*) FILTER (units > 0) AS selling_stores, coalesce(sum(units), 0) AS quantity,
       selling_stores / trading_stores AS reach,
       1000 * quantity / nullif(sum(bills), 0) AS units_per_1000_bills
FROM (SELECT *, unnest((SELECT list(productcode) FROM tracked_codes)) AS productcode FROM trading)
LEFT JOIN sold USING (store, month_start, productcode)
GROUP BY month_start, productcode
