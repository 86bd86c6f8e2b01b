-- uses: store_day_sales, tracked_product_days
SELECT store_day_sales.*, coalesce(COLUMNS('qty_.+'), 0) AS "\0"
FROM store_day_sales
LEFT JOIN tracked_product_days USING (billdate, store)
