-- uses: unified_targets, store_day_sales, tracked_product_days
SELECT s.*, feed, daytargetmultiplier, coalesce(COLUMNS('^(.+target|qty_.+)$'), 0) AS "\0"
FROM unified_targets AS t
JOIN store_day_sales AS s ON s.billdate = t.target_date AND s.store = t.store
LEFT JOIN tracked_product_days AS p ON p.billdate = s.billdate AND p.store = s.store
