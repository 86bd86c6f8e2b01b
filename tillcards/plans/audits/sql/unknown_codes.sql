-- uses: clean_sales, store_entries, employee_roster, code_texts
SELECT kind, code, count(*) AS row_count, sum(amount)::BIGINT AS amount,
       min(billdate) AS first_date, max(billdate) AS last_date
FROM (
    SELECT 'store' AS kind, store::VARCHAR AS code, amount, billdate
    FROM clean_sales
    WHERE store NOT IN (SELECT store FROM store_entries)
    UNION ALL
    SELECT 'employee', empcode, amount, billdate
    FROM clean_sales
    WHERE empcode IS NOT NULL AND empcode NOT IN (
        SELECT text FROM code_texts JOIN employee_roster AS roster ON roster.empcode = number
    )
)
GROUP BY ALL
