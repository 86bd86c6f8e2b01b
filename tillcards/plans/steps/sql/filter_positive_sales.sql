-- uses: join_store_periods
SELECT * FROM join_store_periods WHERE amount > 0
