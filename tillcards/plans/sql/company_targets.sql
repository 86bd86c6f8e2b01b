-- uses: date_texts
SELECT day AS target_date, store,
       coalesce(TRY_CAST(trunc(daytargetmultiplier) AS BIGINT), 0) AS daytargetmultiplier
FROM target_till_dec AS t
JOIN date_texts ON text = t.target_date
WHERE store IS NOT NULL
