-- uses: store_day_sales
SELECT today.billdate, today.store, today.amount,
       sum(past.amount) FILTER (past.billdate > today.billdate - 7)::BIGINT AS amount_7d,
       sum(past.amount)::BIGINT AS amount_28d,
       count(*) AS trading_days_28d,
       sum(past.amount) / nullif(sum(past.billnumber), 0) AS aov_28d,
       max(past.amount) FILTER (past.billdate = today.billdate - 7) AS amount_week_ago
FROM store_day_sales AS today
JOIN store_day_sales AS past
  ON past.store = today.store AND past.billdate BETWEEN today.billdate - 27 AND today.billdate
GROUP BY today.billdate, today.store, today.amount
