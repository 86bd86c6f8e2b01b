-- uses: clean_sales, report_periods
SELECT empcode,
       sum(if(period = 'day', COLUMNS(['amount', 'billnumber', 'quantity']), 0))::BIGINT AS "\0",
       sum(if(period = 'mtd', COLUMNS(['amount', 'billnumber', 'quantity']), 0))::BIGINT
           AS "\0_mtd",
       sum(if(period = 'lmtd', COLUMNS(['amount', 'billnumber', 'quantity']), 0))::BIGINT
           AS "\0_lmtd"
FROM clean_sales
JOIN report_periods ON billdate BETWEEN first_day AND last_day
WHERE store < 100 AND empcode IS NOT NULL
GROUP BY empcode
