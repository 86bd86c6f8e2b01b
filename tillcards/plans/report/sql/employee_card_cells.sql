-- uses: employee_card_history
WITH numbers AS (
    SELECT card_key, trunc(COLUMNS(* EXCLUDE (
        kind, card_key, report_date, store, empcode, empname, wtspnumber, branch, asms, store_entry
    )))::BIGINT AS "\0"
    FROM employee_card_history
    WHERE report_date = DATE '2024-03-15'
), texts AS (
    SELECT card_key, name, regexp_replace(name, '_l?mtd$', '') AS metric,
           if(metric = 'amount' OR metric LIKE '%sale', format('{:,}', value), value::VARCHAR)
               AS text
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (card_key))))
)
SELECT card_key, metric,
       coalesce(max(text) FILTER (name = metric), '') AS day_text,
       coalesce(max(text) FILTER (name = metric || '_mtd'), '') AS mtd_text,
       coalesce(max(text) FILTER (name = metric || '_lmtd'), '') AS lmtd_text
FROM texts
WHERE metric <> 'quantity'
GROUP BY card_key, metric
