-- uses: date_texts
SELECT day AS target_date, TRY_CAST(trunc(t.store) AS BIGINT) AS store,
       coalesce(TRY_CAST(trunc(COLUMNS('.+target$')) AS BIGINT), 0) AS "\0"
FROM offer_otc_target AS t
JOIN date_texts ON text = t.target_date
WHERE isfinite(t.store)
