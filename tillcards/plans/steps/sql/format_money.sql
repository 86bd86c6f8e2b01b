-- uses: store_day_sales
SELECT billdate, store, amount, format('{:,}', amount) AS amount_text FROM store_day_sales
