-- uses: filter_positive_sales, store_entries
SELECT store, amount, amount_mtd, amount_lmtd, branch, asms, store_entry
FROM filter_positive_sales
LEFT JOIN store_entries USING (store)
