-- uses: date_texts, code_texts
SELECT d.day AS billdate, alternatestorecode AS store, c.number AS productcode, productname,
       if(isfinite(quantity), quantity, 0) AS quantity, loaded_at
FROM offer_otc_sale AS p
JOIN date_texts AS d ON d.text = p.billdate
LEFT JOIN code_texts AS c ON c.text = p.productcode
