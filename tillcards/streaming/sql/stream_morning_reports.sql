-- uses: clean_sales
WITH days AS (SELECT DISTINCT billdate AS report_date, store FROM clean_sales),
seen AS (
    SELECT report_date, store, amount, billnumber, billdate = report_date AS in_day,
           billdate BETWEEN date_trunc('month', report_date) AND report_date AS in_mtd,
           billdate BETWEEN date_trunc('month', report_date - INTERVAL 1 MONTH)
                        AND report_date - INTERVAL 1 MONTH AS in_lmtd
    FROM days
    JOIN clean_sales USING (store)
    WHERE loaded_at < report_date + INTERVAL 30 HOUR
)
FROM (
    SELECT report_date, store,
           sum(if(in_day, COLUMNS(['amount', 'billnumber']), 0))::BIGINT AS "\0",
           sum(if(in_mtd, COLUMNS(['amount', 'billnumber']), 0))::BIGINT AS "\0_mtd",
           sum(if(in_lmtd, COLUMNS(['amount', 'billnumber']), 0))::BIGINT AS "\0_lmtd"
    FROM seen
    GROUP BY report_date, store
)
WHERE amount > 0
