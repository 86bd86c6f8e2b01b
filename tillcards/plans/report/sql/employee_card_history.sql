-- uses: employee_claim_history
-- The scorecard row behind each employee card, for every report date.
SELECT *
FROM employee_claim_history
QUALIFY row_number() OVER (
    PARTITION BY report_date, card_key ORDER BY store DESC, empcode DESC, store_entry DESC
) = 1
