-- uses: employee_day_sales, report_calendar
-- Every reported employee-day with the employee's period totals as of its date.
WITH days AS (
    SELECT * EXCLUDE (reported) FROM employee_day_sales WHERE reported
), spans AS (
    SELECT report_date, days.* EXCLUDE (billdate, store),
           billdate >= mtd_start AS in_mtd, billdate <= lmtd_end AS in_lmtd
    FROM report_calendar
    JOIN days ON billdate BETWEEN lmtd_start AND report_date
), totals AS (
    SELECT report_date, empcode,
           sum(if(in_mtd, COLUMNS(* EXCLUDE (report_date, empcode, in_mtd, in_lmtd)), 0))
               ::BIGINT AS "\0_mtd",
           sum(if(in_lmtd, COLUMNS(* EXCLUDE (report_date, empcode, in_mtd, in_lmtd)), 0))
               ::BIGINT AS "\0_lmtd"
    FROM spans
    GROUP BY report_date, empcode
)
SELECT totals.*, days.* EXCLUDE (billdate, empcode)
FROM days
JOIN totals ON totals.report_date = days.billdate AND totals.empcode = days.empcode
