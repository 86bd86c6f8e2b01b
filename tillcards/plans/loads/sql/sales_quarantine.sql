WITH finite AS (
    SELECT billdate, alternatestorecode AS store, username, loaded_at,
           if(isfinite(COLUMNS('amount|quantity|billnumber|.+sale')),
              COLUMNS('amount|quantity|billnumber|.+sale'), NULL) AS "\0"
    FROM sales_details
)
SELECT billdate, store, username, amount, loaded_at,
       concat_ws(',',
           if(billdate IS NULL, 'no_date', NULL),
           if(billdate > loaded_at::DATE, 'future_date', NULL),
           if(store IS NULL, 'no_store', NULL),
           if(username IS NULL OR username = '' OR starts_with(username, '_'), 'no_employee', NULL),
           if(amount IS NULL OR quantity IS NULL OR billnumber IS NULL, 'missing_measure', NULL),
           if(abs(gensale) > abs(amount) OR abs(offersale) > abs(amount)
              OR abs(otcsale) > abs(amount) OR abs(newcustsale) > abs(amount),
              'part_over_total', NULL)
       ) AS reasons
FROM finite
WHERE reasons <> ''
