-- uses: staff_sales
WITH own AS (
    SELECT billdate, store, empcode, count(*) AS sessions, sum(amount) AS amount
    FROM staff_sales
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sessions * avg(other.amount) AS expected
    FROM own
    JOIN staff_sales AS other USING (billdate, store)
    WHERE other.empcode <> own.empcode
    GROUP BY own.billdate, own.store, own.empcode, sessions, own.amount
)
SELECT empcode, date_trunc('month', billdate)::DATE AS month_start, count(*) AS store_days,
       sum(sessions)::BIGINT AS sessions, sum(amount)::BIGINT AS amount,
       sum(expected) AS expected_amount,
       CASE WHEN sum(expected) >= 1e-6 THEN 100 * sum(amount) / sum(expected) END AS peer_index
FROM compared
GROUP BY empcode, month_start
