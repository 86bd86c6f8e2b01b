-- uses: store_scorecard_backfill
SELECT * FROM store_scorecard_backfill WHERE report_date = DATE '2024-03-15'
