-- uses: clean_sales
SELECT DISTINCT billdate, month(billdate)::INTEGER AS month, day(billdate)::INTEGER AS day
FROM clean_sales
