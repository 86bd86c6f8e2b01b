-- uses: dated_products
WITH sales AS (
    SELECT billdate, alternatestorecode AS store,
           sum(if(isfinite(offerqty), offerqty, 0) + if(isfinite(otcqty), otcqty, 0)) AS sales_units
    FROM sales_details
    GROUP BY ALL
), products AS (
    SELECT billdate, store, sum(quantity) AS product_units FROM dated_products GROUP BY ALL
)
SELECT billdate, store, sales_units, product_units,
       CASE WHEN product_units IS NULL THEN 'no_product_rows'
            WHEN sales_units IS NULL THEN 'no_sales_rows'
            ELSE 'differs'
       END AS status
FROM sales
FULL JOIN products USING (billdate, store)
WHERE billdate IS NOT NULL AND store IS NOT NULL
  AND abs(coalesce(sales_units, 0) - coalesce(product_units, 0)) > 0.001
