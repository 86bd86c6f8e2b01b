-- uses: clean_sales
SELECT * EXCLUDE (empcode, loaded_at) FROM clean_sales
