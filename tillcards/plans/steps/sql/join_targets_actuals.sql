-- uses: unified_targets, store_day_sales
SELECT s.*, t.* EXCLUDE (target_date, store)
FROM unified_targets AS t
JOIN store_day_sales AS s ON s.billdate = t.target_date AND s.store = t.store
