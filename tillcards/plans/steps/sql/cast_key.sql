-- uses: code_texts
SELECT productcode, count(*) AS count, number AS code
FROM offer_otc_sale
LEFT JOIN code_texts ON text = productcode
GROUP BY ALL
