-- uses: date_texts
SELECT target_date, count(*) AS count, day AS parsed
FROM target_till_dec
LEFT JOIN date_texts ON text = target_date
GROUP BY ALL
