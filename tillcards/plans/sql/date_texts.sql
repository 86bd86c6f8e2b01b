-- The date of every valid date text in the warehouse.
SELECT text, TRY_CAST(text AS DATE) AS day
FROM (
    SELECT billdate AS text FROM offer_otc_sale
    UNION SELECT target_date FROM target_till_dec
    UNION SELECT target_date FROM offer_otc_target
    UNION SELECT target_date FROM fofo_targets
)
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND text NOT LIKE '0000%'
  AND TRY_CAST(text AS DATE) IS NOT NULL
