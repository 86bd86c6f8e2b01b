-- uses: store_entries
SELECT store, branch, asms, store_entry FROM store_entries
