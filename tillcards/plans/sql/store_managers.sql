-- uses: store_entries
SELECT store, asms
FROM store_entries
QUALIFY row_number() OVER (PARTITION BY store ORDER BY store_entry DESC) = 1
