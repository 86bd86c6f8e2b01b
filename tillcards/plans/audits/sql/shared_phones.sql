-- uses: recipient_directory
SELECT phone,
       count(*) FILTER (kind = 'store') AS store_entries,
       count(*) FILTER (kind = 'employee') AS employee_entries,
       min(card_key) AS first_key, max(card_key) AS last_key,
       CASE WHEN phone = '2025550199' THEN 'fallback'
            WHEN NOT regexp_full_match(phone, '[0-9]{10}') THEN 'malformed'
            ELSE 'shared'
       END AS problem
FROM recipient_directory
WHERE NOT (kind = 'employee' AND card_key = 'E107')
GROUP BY phone
HAVING count(*) > 1 OR problem <> 'shared'
