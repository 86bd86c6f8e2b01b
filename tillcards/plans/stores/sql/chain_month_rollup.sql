-- uses: store_day_facts, store_managers
SELECT CASE grouping(month_start, feed, asms)
           WHEN 0 THEN 'manager' WHEN 1 THEN 'feed' WHEN 3 THEN 'month' ELSE 'total'
       END AS grain,
       month_start, feed, asms, count(DISTINCT store) AS stores,
       sum(daytargetmultiplier)::BIGINT AS target, sum(amount)::BIGINT AS amount,
       100 * sum(amount) / nullif(sum(daytargetmultiplier), 0) AS achievement
FROM (SELECT *, date_trunc('month', billdate)::DATE AS month_start FROM store_day_facts)
LEFT JOIN store_managers USING (store)
GROUP BY ROLLUP (month_start, feed, asms)
HAVING count(*) > 0
