SELECT username, count(*) AS count, nullif(split_part(username, '_', 1), '') AS empcode
FROM sales_details
GROUP BY ALL
