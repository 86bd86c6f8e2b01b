-- uses: store_directory
SELECT * FROM store_directory
