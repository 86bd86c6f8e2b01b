-- uses: clean_sales
SELECT strftime(billdate, '%Y-%m') AS year_month, count(*) AS count FROM clean_sales GROUP BY ALL
