-- uses: store_indicator_history
SELECT store, COLUMNS('^(amount|quantity|asp)')
FROM store_indicator_history
WHERE report_date = DATE '2024-03-15'
