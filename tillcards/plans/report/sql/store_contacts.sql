SELECT branch AS card_key, 'store' AS kind,
       coalesce(TRY_CAST(trunc(phonenumber) AS HUGEINT)::VARCHAR, '2025550199') AS phone, src_order
FROM store_master
WHERE branch <> ''
