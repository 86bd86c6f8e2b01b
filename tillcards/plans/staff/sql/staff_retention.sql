-- uses: staff_sales
WITH sales AS (
    SELECT *, date_trunc('month', min(billdate) OVER (PARTITION BY empcode))::DATE AS cohort_month
    FROM staff_sales
    WHERE billdate <= DATE '2024-03-31'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT empcode) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, billdate)::INTEGER AS months_since,
       cohort_size, count(DISTINCT empcode) AS active_staff,
       active_staff / cohort_size AS retention, sum(amount) / active_staff AS amount_per_employee
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
