WITH days AS (
    SELECT billdate, count(*) AS sessions FROM sales_details WHERE billdate IS NOT NULL GROUP BY ALL
), bounds AS (
    SELECT billdate AS report_date, billdate + 1 AS run_date,
           date_trunc('month', billdate)::DATE AS mtd_start,
           date_trunc('month', billdate - INTERVAL 1 MONTH)::DATE AS lmtd_start,
           (billdate - INTERVAL 1 MONTH)::DATE AS lmtd_end,
           last_day(billdate) + 1 AS next_month_start,
           strftime(billdate, '%Y-%m') AS year_month,
           strftime(billdate, '%d-%B-%Y') AS date_text,
           sessions AS rows_day
    FROM days
)
SELECT *,
       (SELECT sum(sessions) FROM days WHERE billdate BETWEEN mtd_start AND report_date)
           ::BIGINT AS rows_mtd,
       coalesce((SELECT sum(sessions) FROM days WHERE billdate BETWEEN lmtd_start AND lmtd_end), 0)
           ::BIGINT AS rows_lmtd
FROM bounds
