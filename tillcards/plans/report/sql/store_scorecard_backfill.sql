-- uses: store_scorecard_history
SELECT * EXCLUDE (store_entry) FROM store_scorecard_history
