-- uses: store_period_sums
SELECT * EXCLUDE (period) FROM store_period_sums WHERE period = 'lmtd'
