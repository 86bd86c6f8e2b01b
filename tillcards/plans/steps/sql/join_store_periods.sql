-- uses: store_period_history
SELECT * FROM store_period_history WHERE report_date = DATE '2024-03-15'
