-- uses: dated_products
SELECT billdate, store, productname, sum(quantity) AS quantity, count(*) AS row_count
FROM dated_products
WHERE store IS NOT NULL
GROUP BY ALL
