-- uses: directory_entries
SELECT card_key, kind, phone FROM directory_entries
