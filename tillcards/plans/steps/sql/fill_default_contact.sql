-- uses: store_contacts
SELECT *, 0 AS priority FROM store_contacts
