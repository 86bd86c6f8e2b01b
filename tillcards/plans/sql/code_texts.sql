-- The number of every code text in the warehouse that reads as an integer.
SELECT text,
       TRY_CAST(regexp_extract(text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
           AS number
FROM (
    SELECT split_part(username, '_', 1) AS text FROM sales_details
    UNION SELECT productcode FROM offer_otc_sale
    UNION SELECT storecode FROM store_master
    UNION SELECT empcode FROM employeedata
    UNION SELECT '107'
)
WHERE number IS NOT NULL
