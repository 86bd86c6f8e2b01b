-- uses: store_scorecard
SELECT store, format('{:,}', COLUMNS('.*(amount|sale|multiplier).*')) AS "\0" FROM store_scorecard
