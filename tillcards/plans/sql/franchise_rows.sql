-- uses: date_texts
SELECT day AS target_date, store,
       coalesce(TRY_CAST(trunc(sale_ext) AS BIGINT), 0) AS daytargetmultiplier,
       if(isfinite(offer_ext), offer_ext, NULL) AS offertarget,
       if(isfinite(otc_ext), otc_ext, NULL) AS otctarget
FROM fofo_targets AS t
LEFT JOIN date_texts ON text = t.target_date
