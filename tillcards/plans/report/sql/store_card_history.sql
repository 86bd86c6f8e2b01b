-- uses: store_scorecard_history
-- The scorecard row behind each store card, for every report date.
SELECT 'store' AS kind, coalesce(nullif(branch, ''), store::VARCHAR) AS card_key, *
FROM store_scorecard_history
QUALIFY row_number() OVER (
    PARTITION BY report_date, card_key
    ORDER BY store DESC, store_entry DESC,
             daytargetmultiplier DESC, offertarget DESC, otctarget DESC
) = 1
