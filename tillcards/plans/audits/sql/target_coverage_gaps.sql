-- uses: store_day_sales, day_targets
SELECT store, date_trunc('month', billdate)::DATE AS month_start,
       count(*) FILTER (amount IS NOT NULL AND target IS NOT NULL) AS matched_days,
       count(*) FILTER (target IS NULL) AS days_without_target,
       coalesce(sum(amount) FILTER (target IS NULL), 0)::BIGINT AS dropped_amount,
       count(*) FILTER (amount IS NULL) AS days_without_sales,
       coalesce(sum(target) FILTER (amount IS NULL), 0)::BIGINT AS dropped_target
FROM store_day_sales
FULL JOIN day_targets USING (billdate, store)
WHERE billdate <= DATE '2024-03-31'
GROUP BY store, month_start
HAVING count(*) > matched_days
