-- uses: clean_sales, staff_sales, employee_roster
WITH sellers AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, empcode,
           sum(amount)::BIGINT AS amount, sum(billnumber)::BIGINT AS billnumber
    FROM staff_sales
    GROUP BY ALL
), stores AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, sum(amount) AS total
    FROM clean_sales
    GROUP BY ALL
)
SELECT sellers.*, empname, if(total > 0, 100 * amount / total, NULL) AS store_share,
       row_number() OVER (PARTITION BY store, month_start ORDER BY amount DESC, empcode)::INTEGER
           AS place
FROM sellers
JOIN stores USING (store, month_start)
LEFT JOIN employee_roster USING (empcode)
QUALIFY place <= 3
