-- uses: dated_products
SELECT * FROM dated_products WHERE store IS NOT NULL AND productcode IS NOT NULL
