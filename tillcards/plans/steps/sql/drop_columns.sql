-- uses: join_store_master
SELECT * EXCLUDE (store_entry) FROM join_store_master
