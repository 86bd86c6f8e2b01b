-- uses: clean_sales
SELECT * FROM clean_sales WHERE billdate = DATE '2024-03-15'
