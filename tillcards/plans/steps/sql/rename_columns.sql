-- uses: franchise_rows
SELECT * FROM franchise_rows
