-- uses: franchise_rows
SELECT * FROM franchise_rows WHERE target_date IS NOT NULL AND store IS NOT NULL
