-- uses: clean_sales
SELECT * FROM clean_sales WHERE billdate BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
