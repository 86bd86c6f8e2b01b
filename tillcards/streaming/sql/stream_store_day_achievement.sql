-- uses: store_day_sales, day_targets
SELECT billdate, store, amount, billnumber, target,
       if(target > 0, 100 * amount / target, NULL) AS achievement
FROM store_day_sales
LEFT JOIN day_targets USING (billdate, store)
