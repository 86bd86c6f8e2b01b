-- uses: store_day_sales
SELECT billdate, store, amount, quantity,
       if(amount = 0 AND quantity = 0, 0, amount / nullif(quantity, 0)) AS ratio
FROM store_day_sales
