-- uses: code_texts, employee_roster
WITH leavers AS (
    SELECT number AS empcode, max(billdate) AS last_date, count(*) AS sales_rows,
           count(*) FILTER (username <> text) AS logins_cut
    FROM sales_details
    JOIN code_texts ON text = split_part(username, '_', 1)
    GROUP BY number
    HAVING last_date < DATE '2024-02-01'
)
SELECT empcode, last_date, coalesce(entries, 0) AS entries_removed, sales_rows, logins_cut
FROM leavers
LEFT JOIN employee_roster USING (empcode)
