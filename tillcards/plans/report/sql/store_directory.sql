-- uses: store_contacts
SELECT *
FROM store_contacts
QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY src_order DESC) = 1
