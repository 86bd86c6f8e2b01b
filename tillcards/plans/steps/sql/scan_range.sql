-- uses: date_texts
SELECT fofo_targets.*
FROM fofo_targets
JOIN date_texts ON text = target_date
WHERE day >= DATE '2024-02-01' AND day < DATE '2024-04-01'
