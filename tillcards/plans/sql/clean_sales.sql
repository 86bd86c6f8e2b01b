SELECT billdate, alternatestorecode AS store,
       nullif(split_part(username, '_', 1), '') AS empcode, loaded_at,
       coalesce(TRY_CAST(trunc(COLUMNS([
           'amount', 'billnumber', 'quantity', 'offerqty', 'offersale',
           'gensale', 'otcqty', 'otcsale', 'newcustsale', 'newcustbill'
       ])) AS BIGINT), 0) AS "\0"
FROM sales_details
WHERE billdate IS NOT NULL AND alternatestorecode IS NOT NULL
