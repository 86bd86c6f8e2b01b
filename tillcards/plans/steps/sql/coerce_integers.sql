-- uses: join_store_periods
SELECT store, COLUMNS('^(offertarget|otctarget|qty_)') FROM join_store_periods
