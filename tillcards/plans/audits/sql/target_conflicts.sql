-- uses: unified_targets, company_targets, category_targets, store_day_sales
SELECT t.target_date, t.store,
       (SELECT count(*) FROM company_targets AS c
        WHERE c.target_date = t.target_date AND c.store = t.store) AS company_rows,
       (SELECT count(*) FROM category_targets AS c
        WHERE c.target_date = t.target_date AND c.store = t.store) AS category_rows,
       count(*) FILTER (feed = 'fofo') AS franchise_rows,
       count(*) AS times_counted,
       min(daytargetmultiplier) AS min_target, max(daytargetmultiplier) AS max_target,
       coalesce(sum(amount) - max(amount), 0)::BIGINT AS overcounted_amount
FROM unified_targets AS t
LEFT JOIN store_day_sales AS s ON s.billdate = t.target_date AND s.store = t.store
GROUP BY t.target_date, t.store
HAVING count(*) > 1
