-- uses: clean_sales, code_texts
SELECT s.* REPLACE (c.number AS empcode)
FROM clean_sales AS s
JOIN code_texts AS c ON c.text = s.empcode
