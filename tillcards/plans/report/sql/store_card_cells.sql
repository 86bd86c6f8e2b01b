-- uses: store_card_history
WITH numbers AS (
    SELECT card_key, COLUMNS(* EXCLUDE (
        kind, card_key, report_date, store, hdtarget, generictarget, branch, asms, store_entry
    ))::DECIMAL(38, 2) AS "\0"
    FROM store_card_history
    WHERE report_date = DATE '2024-03-15'
), texts AS (
    SELECT card_key, name, regexp_replace(name, '_l?mtd$', '') AS metric,
           CASE WHEN metric IN ('amount', 'daytargetmultiplier', 'salesdelta')
                     OR metric LIKE '%sale'
                    THEN format('{:,}', value::BIGINT)
                WHEN metric IN ('asp', 'basketsize')
                    THEN regexp_replace(value::VARCHAR, '0$', '')
                WHEN metric = 'achievement' OR metric LIKE '%contri'
                    THEN regexp_replace(value::VARCHAR, '0$', '') || ' %'
                ELSE value::BIGINT::VARCHAR
           END AS text
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (card_key))))
)
SELECT card_key, metric,
       coalesce(max(text) FILTER (name = metric), '') AS day_text,
       coalesce(max(text) FILTER (name = metric || '_mtd'), '') AS mtd_text,
       coalesce(max(text) FILTER (name = metric || '_lmtd'), '') AS lmtd_text
FROM texts
WHERE metric <> 'quantity'
GROUP BY card_key, metric
