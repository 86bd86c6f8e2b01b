-- uses: directory_entries
SELECT * FROM directory_entries
