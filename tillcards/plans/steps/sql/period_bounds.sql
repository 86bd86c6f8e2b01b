SELECT DISTINCT loaded_at::DATE AS run_date, run_date - 1 AS report_date,
       date_trunc('month', report_date)::DATE AS mtd_start,
       (mtd_start - INTERVAL 1 MONTH)::DATE AS lmtd_start,
       (report_date - INTERVAL 1 MONTH)::DATE AS lmtd_end,
       last_day(report_date) + 1 AS next_month_start
FROM sales_details
