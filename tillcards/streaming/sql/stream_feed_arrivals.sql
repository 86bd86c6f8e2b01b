-- uses: clean_sales, dated_products
WITH sales AS (
    SELECT billdate, store, count(*) AS n, min(loaded_at) AS earliest, max(loaded_at) AS latest
    FROM clean_sales
    GROUP BY ALL
), products AS (
    SELECT billdate, store, count(*) AS n, min(loaded_at) AS earliest, max(loaded_at) AS latest
    FROM dated_products
    WHERE store IS NOT NULL
    GROUP BY ALL
)
SELECT billdate, store, coalesce(sales.n, 0) AS sales_rows, coalesce(products.n, 0) AS product_rows,
       CASE WHEN products.n IS NULL THEN 'sales_only'
            WHEN sales.n IS NULL THEN 'products_only'
            ELSE 'both'
       END AS status,
       if(status = 'both', greatest(sales.earliest, products.earliest), NULL) AS ready_at,
       greatest(sales.latest, products.latest) AS last_loaded_at
FROM sales
FULL JOIN products USING (billdate, store)
