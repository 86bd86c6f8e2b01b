-- uses: store_indicator_history, store_entries
SELECT * FROM store_indicator_history LEFT JOIN store_entries USING (store) WHERE amount > 0
