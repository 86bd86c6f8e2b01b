-- uses: published_card_history
SELECT * EXCLUDE (report_date) FROM published_card_history WHERE report_date = DATE '2024-03-15'
