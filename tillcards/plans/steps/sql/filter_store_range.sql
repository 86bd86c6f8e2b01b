-- uses: clean_sales
SELECT * EXCLUDE (newcustsale, newcustbill)
FROM clean_sales
WHERE store < 100 AND empcode IS NOT NULL
