-- uses: code_texts
SELECT number AS store, branch, asms, src_order AS store_entry
FROM store_master
JOIN code_texts ON text = storecode
