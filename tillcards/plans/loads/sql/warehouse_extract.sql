-- uses: date_texts
SELECT table_name, year_month, count(*) AS row_count
FROM (
    SELECT 'sales_details' AS table_name, strftime(billdate, '%Y-%m') AS year_month
    FROM sales_details WHERE billdate >= DATE '2024-02-01'
    UNION ALL
    SELECT 'offer_otc_sale', left(billdate, 7)
    FROM offer_otc_sale WHERE left(billdate, 7) IN ('2024-02', '2024-03')
    UNION ALL
    SELECT 'target_till_dec', strftime(day, '%Y-%m')
    FROM target_till_dec JOIN date_texts ON text = target_date WHERE day >= DATE '2024-02-01'
    UNION ALL
    SELECT 'offer_otc_target', strftime(day, '%Y-%m')
    FROM offer_otc_target JOIN date_texts ON text = target_date WHERE day >= DATE '2024-02-01'
    UNION ALL
    SELECT 'fofo_targets', strftime(day, '%Y-%m')
    FROM fofo_targets JOIN date_texts ON text = target_date
    WHERE day >= DATE '2024-02-01' AND day < DATE '2024-04-01'
    UNION ALL
    SELECT 'store_master', 'all' FROM store_master
    UNION ALL
    SELECT 'employeedata', 'all' FROM employeedata
)
GROUP BY ALL
