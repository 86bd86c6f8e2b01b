-- uses: clean_sales
SELECT * FROM clean_sales WHERE billdate BETWEEN DATE '2024-02-01' AND DATE '2024-02-15'
